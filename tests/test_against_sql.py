"""Every job with a DuckDB statement of its result agrees with it, on the
smallest scale and on the table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark, same
from rnaspark.plans import preparation as P
from rnaspark.plans import preparation_sql as PS
from rnaspark.plans import scoring_jobs as S
from rnaspark.plans import scoring_sql as SS
from rnaspark.plans import training_data as T
from rnaspark.plans import training_data_sql as TS
from rnaspark.plans import training_runs as R
from rnaspark.plans import training_runs_sql as RS

PAIRS = {
    "prepare_examples": (P.prepare_examples, PS.EXAMPLES_SQL),
    "parse_residues": (P.parse_residues, PS.RESIDUES_SQL),
    "pack_profiles": (P.pack_profiles, PS.PACKED_PROFILES_SQL),
    "profile_quality_summary": (P.profile_quality_summary, PS.QUALITY_SUMMARY_SQL),
    "quarantine_unknown_experiments": (P.quarantine_unknown_experiments, PS.QUARANTINE_REPORT_SQL),
    "invalid_sequences": (P.invalid_sequences, PS.INVALID_SEQUENCES_SQL),
    "duplicate_profiles": (P.duplicate_profiles, PS.DUPLICATE_PROFILES_SQL),
    "experiment_coverage": (P.experiment_coverage, PS.EXPERIMENT_COVERAGE_SQL),
    "choose_structure": (P.choose_structure, PS.CHOSEN_STRUCTURES_SQL),
    "structure_conflicts": (P.structure_conflicts, PS.STRUCTURE_CONFLICTS_SQL),
    "structure_length_mismatch": (P.structure_length_mismatch, PS.MALFORMED_STRUCTURES_SQL),
    "pairing_class_counts": (P.pairing_class_counts, PS.PAIRING_CLASS_COUNTS_SQL),
    "unmatched_profiles": (P.unmatched_profiles, PS.UNMATCHED_PROFILES_SQL),
    "rank_structure_sources": (P.rank_structure_sources, PS.STRUCTURE_SOURCE_RANKS_SQL),
    "complete_submission": (S.complete_submission, SS.COMPLETE_SUBMISSION_SQL),
    "split_assignment": (T.split_assignment, TS.SPLIT_ASSIGNMENT_SQL),
    "length_histogram": (T.length_histogram, TS.LENGTH_HISTOGRAM_SQL),
    "max_length": (T.max_length, TS.MAX_LENGTH_SQL),
    "compare_lengths": (T.compare_lengths, TS.COMPARE_LENGTHS_SQL),
    "count_examples": (T.count_examples, TS.COUNT_EXAMPLES_SQL),
    "reactivity_quartiles": (T.reactivity_quartiles, TS.REACTIVITY_QUARTILES_SQL),
    "outlier_fence": (T.outlier_fence, TS.OUTLIER_FENCE_SQL),
    "reactivity_by_context": (T.reactivity_by_context, TS.REACTIVITY_BY_CONTEXT_SQL),
    "position_reactivity_profile": (T.position_reactivity_profile, TS.POSITION_PROFILE_SQL),
    "preview_examples": (T.preview_examples, TS.PREVIEW_EXAMPLES_SQL),
    "rows_at": (T.rows_at, TS.ROWS_AT_SQL),
    "split_exact": (T.split_exact, TS.SPLIT_EXACT_SQL),
    "shuffle_examples": (T.shuffle_examples, TS.SHUFFLE_EXAMPLES_SQL),
    "assign_batches": (T.assign_batches, TS.ASSIGN_BATCHES_SQL),
    "load_training_set": (T.load_training_set, TS.LOAD_TRAINING_SET_SQL),
    "two_channel_batches": (T.two_channel_batches, TS.TWO_CHANNEL_BATCHES_SQL),
    "attention_mask": (T.attention_mask, TS.ATTENTION_MASK_SQL),
    "latest_scores": (S.latest_scores, SS.LATEST_SCORES_SQL),
    "flatten_predictions": (S.flatten_predictions, SS.FLATTEN_PREDICTIONS_SQL),
    "build_submission": (S.build_submission, SS.SUBMISSION_SQL),
    "union_shard_outputs": (S.union_shard_outputs, SS.SHARDED_SUBMISSION_SQL),
    "merge_scores": (S.merge_scores, SS.MERGED_SCORES_SQL),
    "assign_shards": (S.assign_shards, SS.ASSIGN_SHARDS_SQL),
    "expand_output_ids": (S.expand_output_ids, SS.EXPAND_OUTPUT_IDS_SQL),
    "rescore_missing": (S.rescore_missing, SS.RESCORE_MISSING_SQL),
    "scoring_audit": (S.scoring_audit, SS.SCORING_AUDIT_SQL),
    "submission_coverage": (S.submission_coverage, SS.SUBMISSION_COVERAGE_SQL),
    "test_length_histogram": (S.test_length_histogram, SS.TEST_LENGTH_HISTOGRAM_SQL),
    "validate_test_sequences": (S.validate_test_sequences, SS.VALIDATE_TEST_SEQUENCES_SQL),
    "purine_pyrimidine": (S.purine_pyrimidine, SS.PURINE_PYRIMIDINE_SQL),
    "clean_run_metrics": (R.clean_run_metrics, RS.CLEAN_RUN_METRICS_SQL),
    "epoch_loss": (R.epoch_loss, RS.EPOCH_LOSS_SQL),
    "best_epoch": (R.best_epoch, RS.BEST_EPOCH_SQL),
    "early_stop_epoch": (R.early_stop_epoch, RS.EARLY_STOP_SQL),
    "diverged_runs": (R.diverged_runs, RS.DIVERGED_RUNS_SQL),
    "hyperparameter_comparison": (R.hyperparameter_comparison, RS.HYPERPARAMETER_COMPARISON_SQL),
    "resumed_runs": (R.resumed_runs, RS.RESUMED_RUNS_SQL),
    "late_metric_arrivals": (R.late_metric_arrivals, RS.LATE_METRIC_ARRIVALS_SQL),
    "training_run_summary": (R.training_run_summary, RS.TRAINING_RUN_SUMMARY_SQL),
    "experiment_agreement": (T.experiment_agreement, TS.EXPERIMENT_AGREEMENT_SQL),
    "replicate_spread": (T.replicate_spread, TS.REPLICATE_SPREAD_SQL),
}


def _check(spark, data_dir, name):
    job, sql = PAIRS[name]
    df = job(spark, data_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(data_dir), sql, df.columns)
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small_scale(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
