"""Readers round-trip through real files, and plans stay in the JVM where
they should."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rnaspark import cli
from rnaspark.operators import profiles as prof
from rnaspark.operators.inference import PositionwiseLinear
from rnaspark.plans import preparation, scoring_jobs, training_data, training_runs
from rnaspark.session import list_names, materialize, path_exists, temporary_tables
from rnaspark.sources.profiles import read_profiles, read_profiles_csv


def test_csv_profiles_read_with_header_schema(spark, small_dir):
    parquet = read_profiles(spark, os.path.join(small_dir, "profiles.parquet"))
    folder = tempfile.mkdtemp(prefix="rnaspark-csv-")
    csv_path = os.path.join(folder, "profiles.csv")
    parquet.coalesce(1).write.option("header", True).csv(csv_path)
    from_csv = read_profiles_csv(spark, csv_path)
    assert dict(from_csv.dtypes)["reactivity_0100"] == "float"
    assert dict(from_csv.dtypes)["SN_filter"] == "int"
    a = prof.pack_profiles(parquet).select("sequence_id", "experiment_type", "reactivity")
    b = prof.pack_profiles(from_csv).select("sequence_id", "experiment_type", "reactivity")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_examples_read_one_partition(spark, small_dir):
    df = training_data.stored_training_examples(spark, small_dir)
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # show the filters whole
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    filters = plan[plan.index("PartitionFilters: ["):].split("]")[0]
    assert "2A3_MaP" in filters and "train" in filters
    # The read is the one the training set is ranked from.
    loaded = training_data.load_training_set(spark, small_dir)
    assert sorted(r.sequence_id for r in loaded.collect()) == sorted(r.sequence_id for r in df.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sql_jobs_run_no_python(spark, small_dir):
    jobs = [preparation.parse_residues, preparation.duplicate_profiles, training_data.pad_batch,
            training_data.reactivity_quartiles, scoring_jobs.latest_scores, training_runs.training_run_summary]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_packing_prunes_error_columns(spark, small_dir):
    df = preparation.pack_profiles(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "reactivity_error_" not in plan


def test_quality_filter_reaches_the_scan(spark, small_dir):
    df = preparation.residues(spark, small_dir).where(F.col("position") > 0)
    plan = _plan(df)
    assert "PushedFilters" in plan and "SN_filter" in plan


def test_structure_csvs_union_with_either_column_name(spark, small_dir):
    from rnaspark.sources.structures import read_structure_csvs

    structures = spark.read.parquet(os.path.join(small_dir, "structures.parquet"))
    folder = tempfile.mkdtemp(prefix="rnaspark-structures-")
    paths = {}
    for source in ["fold_a", "fold_b", "fold_c", "fold_d"]:
        part = structures.where(F.col("source") == source).select("sequence", "hotknots", "mfe")
        if source in ("fold_a", "fold_b"):
            part = part.withColumnRenamed("hotknots", "hotknots_mfe")
        paths[source] = os.path.join(folder, f"{source}.csv")
        part.coalesce(1).write.option("header", True).csv(paths[source])
    unioned = read_structure_csvs(spark, paths)
    original = structures.select("sequence", "hotknots", "source")
    assert unioned.exceptAll(original).count() == 0 and original.exceptAll(unioned).count() == 0


def test_test_sequences_csv_keeps_long_ids(spark, small_dir):
    from rnaspark.sources.test_sequences import read_test_sequences

    parquet = spark.read.parquet(os.path.join(small_dir, "test_sequences.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="rnaspark-tests-csv-"), "test.csv")
    parquet.coalesce(1).write.option("header", True).csv(path)
    back = read_test_sequences(spark, path)
    assert dict(back.dtypes)["id_min"] == "bigint"
    assert back.exceptAll(parquet.select(*back.columns)).count() == 0


def test_padding_mask_marks_real_positions(spark):
    from rnaspark.functions.arrays import padding_mask

    df = spark.createDataFrame([([[0.0, 1.0], [-5.0, -5.0], [float("nan"), 0.0]],)], "x array<array<float>>")
    assert df.select(padding_mask("x").alias("m")).first().m == [True, False, False]


def test_command_line_runs_a_job(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="rnaspark-cli-"), "counts")
    cli.main(["count_examples", small_dir, out])
    assert spark.read.parquet(out).count() == training_data.count_examples(spark, small_dir).count()
    assert "prepare_examples" in cli._jobs() and "store_examples" not in cli._jobs()
    # These need more than a data folder.
    assert not {"bucket_inputs", "prepare_from_csv", "score_with_saved_models"} & cli._jobs().keys()


def test_intermediate_tables_go_once_the_result_is_written(spark, small_dir, tmp_path):
    kept = materialize(spark, spark.range(3), "kept")
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        failed = materialize(spark, spark.range(3), "failed")
        1 / 0
    before = set(list_names(spark, os.path.dirname(kept.inputFiles()[0]) + "/.."))
    cli.main(["assign_batches", small_dir, str(tmp_path / "batches")])
    assert set(list_names(spark, os.path.dirname(kept.inputFiles()[0]) + "/..")) == before
    assert spark.read.parquet(str(tmp_path / "batches")).count() > 0 and kept.count() == 3
    assert not path_exists(spark, failed.inputFiles()[0])


def test_one_model_per_experiment_scores_every_base(spark, small_dir):
    """Purines and pyrimidines get the weights of the model of each experiment."""
    out = {r.id: (r.reactivity_DMS_MaP, r.reactivity_2A3_MaP) for r in scoring_jobs.score_per_experiment(
        spark, small_dir, lambda: PositionwiseLinear(((0.5,), (0.25,)), (1.0,)),
        lambda: PositionwiseLinear(((2.0,), (4.0,)), (0.0,)), batch_size=3).collect()}
    want = {}
    for r in scoring_jobs.load_test_sequences(spark, small_dir).collect():
        for i, base in enumerate(r.sequence):
            want[r.id_min + i] = (1.5, 2.0) if base in "AG" else (1.25, 4.0) if base in "CU" else (1.0, 0.0)
    assert out == want


def test_fitted_models_score_every_output_id(spark, small_dir):
    from rnaspark.plans import modeling

    folder = tempfile.mkdtemp(prefix="rnaspark-models-")
    scored = modeling.score_with_fitted_models(spark, small_dir, f"{folder}/first")
    test = spark.read.parquet(os.path.join(small_dir, "test_sequences.parquet"))
    expected = test.agg(F.sum(F.length("sequence"))).first()[0]
    rows = scored.collect()
    assert len(rows) == expected == len({r.id for r in rows})
    assert all(r.reactivity_DMS_MaP is not None and r.reactivity_2A3_MaP is not None for r in rows)
    # Equal bases at equal positions get equal predictions.
    again = {r.id: r for r in modeling.score_with_fitted_models(spark, small_dir, f"{folder}/second").collect()}
    assert all(abs(again[r.id].reactivity_DMS_MaP - r.reactivity_DMS_MaP) < 1e-6 for r in rows)


def test_salted_join_salt_is_not_evaluated_in_a_filter(spark, small_dir):
    # A nullable salt would get an inferred IS NOT NULL filter below the
    # projection, evaluating the hash over the packed values a second time.
    plan = _plan(preparation.prepare_examples_literal(spark, small_dir))
    filters = [line for line in plan.split("\n") if line.strip().lstrip("+-: ").startswith("Filter")]
    assert filters and not any("xxhash64" in line for line in filters)


def test_csv_flags_and_unreadable_fields(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        "reactivity_0002,note,sequence_id,SN_filter,reactivity_0001\n0.5,x,a,1,0.1\n,x,b,1.0,\n1e-3,x,c,,0.2\n0.5,x,d,yes,0.1\n0.5,x,e,1,?\n")
    from rnaspark.sources.profiles import split_profiles_csv

    rows, unreadable = split_profiles_csv(spark, str(tmp_path / "p.csv"))
    assert [(r.sequence_id, r.SN_filter) for r in rows.collect()] == [("a", 1), ("b", 1), ("c", None)]
    assert [(r.sequence_id, r.SN_filter, r.reactivity_0001) for r in unreadable.collect()] == [("d", "yes", "0.1"), ("e", "1", "?")]
    with pytest.raises(ValueError, match="unreadable"):
        read_profiles_csv(spark, str(tmp_path / "p.csv"))


def test_scoring_models_use_the_base(spark, small_dir, tmp_path):
    """Different bases at one position differ; values stay plausible; errors stay below the baseline."""
    from rnaspark.plans import modeling

    report = modeling.fit_scoring_models(spark, small_dir, str(tmp_path)).collect()
    assert all(r.val_mse <= r.baseline_mse for r in report)
    test = spark.createDataFrame([(b, b * 400, i * 1000, i * 1000 + 399) for i, b in enumerate("ACGU")] + [("e", "", 9000, 8999)],
                                 "sequence_id string, sequence string, id_min bigint, id_max bigint")
    rows = {r.id: (r.reactivity_DMS_MaP, r.reactivity_2A3_MaP) for r in modeling.score_with_saved_models(test, str(tmp_path)).collect()}
    assert len(rows) == 1600 and all(0 <= v <= 3 for pair in rows.values() for v in pair)
    assert len({rows[i * 1000 + 50] for i in range(4)}) == 4


def test_submission_files_from_csv_and_a_saved_model(spark, small_dir, tmp_path):
    """Files of every shard hold ascending ids and what the weights say."""
    import glob

    from compare import diff, duck, rows_of_duck, rows_of_spark, same
    from rnaspark.operators.base_weights import save_base_weights
    from rnaspark.plans import scoring_jobs, scoring_sql

    test = scoring_jobs.load_test_sequences(spark, small_dir)
    test.write.option("header", True).csv(str(tmp_path / "csv"))
    save_base_weights(spark, str(tmp_path / "model"))
    out = scoring_jobs.predict_submission(spark, str(tmp_path / "csv"), str(tmp_path / "model"), str(tmp_path / "out"))
    got, expected = rows_of_spark(out), rows_of_duck(duck(small_dir), scoring_sql.PREDICTED_SUBMISSION_SQL, out.columns)
    assert same(got, expected), diff(got, expected)
    files = glob.glob(str(tmp_path / "out" / "shard=*" / "*.csv"))
    assert len({os.path.dirname(f) for f in files}) == min(24, test.count())
    for name in files:
        with open(name) as f:
            ids = [int(line.split(",")[0]) for line in f.read().splitlines()[1:]]
        assert ids and ids == sorted(ids)


def test_completed_scores_need_no_second_scoring(spark, small_dir, tmp_path):
    from rnaspark.operators.base_weights import BaseWeights
    from rnaspark.plans import scoring_jobs

    test, outputs = scoring_jobs.load_test_sequences(spark, small_dir), scoring_jobs.load_model_outputs(spark, small_dir)
    first = scoring_jobs.complete_scores(spark, test, outputs.where("experiment_type = 'DMS_MaP'"), BaseWeights)
    again = scoring_jobs.complete_scores(spark, test, first, BaseWeights)
    assert first.where("new").count() >= test.count() and again.where("new").count() == 0
    rows = [scoring_jobs.submit_scores(test, s, str(tmp_path / str(i))).drop("new_DMS_MaP", "new_2A3_MaP") for i, s in enumerate((first, again))]
    assert rows[0].exceptAll(rows[1]).count() == 0 and rows[0].count() == rows[1].count()


def test_training_stops_resumes_and_learns(spark, small_dir, tmp_path):
    import glob

    from rnaspark.operators import epoch_training as et
    from rnaspark.operators.profiles import EXPERIMENTS
    from rnaspark.plans import modeling, preparation

    store = preparation.store_examples(spark, small_dir)
    rows = et.training_residues(preparation.read_examples(spark, store).where("length > 15")).cache()
    for experiment in EXPERIMENTS:
        et.train(spark, rows, experiment, str(tmp_path / "model"), max_epochs=2)
    half = {(r.experiment_type, r.epoch): r.val_loss for r in et.read_epochs(spark, str(tmp_path / "model")).collect()}
    assert len(half) == 4
    found = modeling.train_on_stored_examples(spark, store, str(tmp_path / "model")).collect()
    assert all(r.val_loss == half.get((r.experiment_type, r.epoch), r.val_loss) for r in found)
    for experiment in EXPERIMENTS:
        epochs = sorted((r for r in found if r.experiment_type == experiment), key=lambda r: r.epoch)
        losses = [r.val_loss for r in epochs]
        assert [r.epoch for r in epochs] == list(range(len(epochs)))
        assert len(losses) == 25 or et.should_stop(losses)
        assert not any(et.should_stop(losses[:i]) for i in range(len(losses)))
        best = [r for r in epochs if r.is_best]
        assert [r.val_loss for r in best] == [min(losses)] and best[0].val_loss < best[0].baseline_mse
    assert glob.glob(str(tmp_path / "model" / "experiment_type=*" / "epoch=0"))


def test_jobs_read_stored_examples_alone(spark, small_dir, tmp_path):
    from rnaspark.plans import preparation

    store = preparation.store_examples(spark, small_dir, str(tmp_path / "out"))
    files = sorted(p for p in tmp_path.rglob("*"))
    for job in (training_data.load_training_set, training_data.count_examples, training_data.assign_batches):
        stored = job(spark, "/no/tables/here", store=store)
        assert sorted(map(str, stored.collect())) == sorted(map(str, job(spark, small_dir).collect()))
    assert files == sorted(p for p in tmp_path.rglob("*"))


def test_row_lookup_opens_only_the_files_it_needs(spark, small_dir, tmp_path):
    from rnaspark.sources.examples_store import read_rows_at

    examples = preparation.examples(spark, small_dir)
    ordered = training_data.order_examples(spark, small_dir, str(tmp_path / "ordered rows"))
    expected = [tuple(r) for r in examples.orderBy("length", "sequence_id", "experiment_type").select("sequence_id", "length").collect()]
    found = training_data.rows_at(spark, "/no/tables/here", [3, 40, 3, 10_000], ordered=ordered)
    assert {r.idx: (r.sequence_id, r.length) for r in found.collect()} == {i: expected[i] for i in (3, 40)}
    every = training_data.rows_at(spark, "", range(len(expected)), ordered=ordered)
    assert {r.idx: (r.sequence_id, r.length) for r in every.collect()} == dict(enumerate(expected))
    files = read_rows_at(spark, ordered, [3]).inputFiles()
    assert len(files) == 1 < len(every.inputFiles()) and read_rows_at(spark, ordered, [10_000]).count() == 0


def test_bucketed_inputs_join_without_an_exchange(spark, small_dir, tmp_path):
    name = f"bucketed_{tmp_path.name.replace('-', '_')}_{os.getpid()}"
    preparation.bucket_inputs(spark, small_dir, name, buckets=4, out_path=str(tmp_path / "tables"))
    try:
        again = preparation.examples_from_buckets(spark, name)
        assert "Exchange" not in _plan(again) and "SortMergeJoin" in _plan(again)
        first = preparation.examples(spark, small_dir).select(again.columns)
        assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    finally:
        for table in ("profiles", "structures"):
            spark.sql(f"DROP TABLE {name}_{table}")
