"""Scoring jobs: test-sequence checks, shards, features, scorer output
reduction, submissions and model inference.

Each job takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnaspark.operators import inference as inf
from rnaspark.operators import scoring as sc
from rnaspark.operators.base_weights import BaseWeights, load_base_weights, predict_bases
from rnaspark.session import materialize, move_path, path_exists, ship_package, work_path
from rnaspark.sources.test_sequences import read_test_sequences
from rnaspark.sources.tables import MODEL_OUTPUTS, TEST_SEQUENCES, read_table

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("reactivity_DMS_MaP", T.FloatType(), True),
    T.StructField("reactivity_2A3_MaP", T.FloatType(), True),
])


def load_test_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEST_SEQUENCES)


def load_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_OUTPUTS)


def write_submission(rows_with_shard: DataFrame, path: str) -> None:
    """CSV with header, one folder per shard (``shard=K``), ids ascending in
    each file. Rows come in the order of ``scoring.in_id_order``; each task
    sorts its own."""
    (rows_with_shard.sortWithinPartitions("shard", "id")
     .write.partitionBy("shard").option("header", True).csv(path))


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """All shard folders of a written submission as one input, with ``shard``."""
    return spark.read.schema(SUBMISSION_SCHEMA).option("header", True).csv(path)


def _shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.assign_shards(load_test_sequences(spark, data_dir))


def build_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission rows from the latest scoring attempts, written as CSV per
    shard and returned as read back."""
    test = load_test_sequences(spark, data_dir)
    sc.require_valid_test_sequences(test)
    rows = sc.submission(test, load_model_outputs(spark, data_dir), with_shard=sc.assign_shards(test))
    path = work_path(spark, "submission")
    write_submission(rows, path)
    return read_submission(spark, path).select(*sc.SUBMISSION_COLUMNS)


def union_shard_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shard's submission written to its own folder, read back as one
    input and reduced to one row per id."""
    test = load_test_sequences(spark, data_dir)
    outputs = load_model_outputs(spark, data_dir)
    shards = sc.assign_shards(test)
    path = work_path(spark, "shard-submissions")
    write_submission(sc.submission(test, outputs, with_shard=shards), path)
    combined = read_submission(spark, path)
    one = combined.groupBy("id").agg(F.min(F.struct("shard", "reactivity_DMS_MaP", "reactivity_2A3_MaP")).alias("_r"))
    return one.select("id", F.col("_r.shard").cast("int").alias("shard"),
                      F.col("_r.reactivity_DMS_MaP").alias("reactivity_DMS_MaP"),
                      F.col("_r.reactivity_2A3_MaP").alias("reactivity_2A3_MaP"))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.latest_scores(load_test_sequences(spark, data_dir), load_model_outputs(spark, data_dir))


def flatten_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.flatten_predictions(load_test_sequences(spark, data_dir), load_model_outputs(spark, data_dir))


def merge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring attempt merged into an empty kept table."""
    return sc.merge_scores(None, load_model_outputs(spark, data_dir), load_test_sequences(spark, data_dir))


def rescore_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.rescore_missing(load_test_sequences(spark, data_dir), load_model_outputs(spark, data_dir))


def scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.scoring_audit(load_test_sequences(spark, data_dir), load_model_outputs(spark, data_dir))


def submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    test = load_test_sequences(spark, data_dir)
    return sc.submission_coverage(test, sc.submission(test, load_model_outputs(spark, data_dir)))


def validate_test_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.validate_test_sequences(load_test_sequences(spark, data_dir))


def assign_shards(spark: SparkSession, data_dir: str, literal: bool = False) -> DataFrame:
    """24 contiguous shards of the test sequences by first output id; the
    last takes the remainder (``literal=True``: the remainder gets none)."""
    shards = sc.assign_shards(load_test_sequences(spark, data_dir), literal=literal)
    return shards.select("sequence_id", "idx", "shard")


def expand_output_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.expand_output_ids(load_test_sequences(spark, data_dir))


def purine_pyrimidine(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.purine_pyrimidine_features(load_test_sequences(spark, data_dir))


def scoring_batches(spark: SparkSession, data_dir: str, batch_size: int = 2) -> DataFrame:
    return sc.scoring_batches(load_test_sequences(spark, data_dir), batch_size)


def placeholder_targets(spark: SparkSession, data_dir: str, fill_dms: float = 1.0,
                        fill_2a3: float = 0.0) -> DataFrame:
    return sc.placeholder_targets(load_test_sequences(spark, data_dir), fill_dms, fill_2a3)


def test_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.test_length_histogram(load_test_sequences(spark, data_dir))


def score_sequences(spark: SparkSession, data_dir: str, model_factory: inf.ModelFactory = inf.default_model,
                    batch_size: int = 32) -> DataFrame:
    """Submission rows from a two-channel model applied to padded batches."""
    ship_package(spark)
    test = load_test_sequences(spark, data_dir)
    sc.require_valid_test_sequences(test)
    return inf.score_sequences(test, model_factory, batch_size)


def score_per_experiment(spark: SparkSession, data_dir: str, dms_factory: inf.ModelFactory = inf.dms_model,
                         a2a3_factory: inf.ModelFactory = inf.a2a3_model, batch_size: int = 32) -> DataFrame:
    """Submission rows from one one-channel model per experiment."""
    ship_package(spark)
    test = load_test_sequences(spark, data_dir)
    sc.require_valid_test_sequences(test)
    return inf.score_per_experiment(test, dms_factory, a2a3_factory, batch_size)


def predict_submission(spark: SparkSession, sequences_path: str, model_path: str, out_path: str | None = None,
                       load_model: Callable[[SparkSession, str], inf.ModelFactory] = load_base_weights,
                       batch_size: int = 32) -> DataFrame:
    """Scores a CSV of test sequences with a saved model and writes the
    submission files, one folder per shard, to ``out_path``, which must be new.
    ``load_model`` reads the model: any that takes one-hot bases and gives a DMS
    and a 2A3 value for each. Stops if id ranges overlap or don't fit."""
    ship_package(spark)
    test = read_test_sequences(spark, sequences_path, "csv")
    sc.require_valid_test_sequences(test)
    shards = sc.assign_shards(test).withColumn("length", F.length("sequence"))
    predicted = predict_bases(shards, load_model(spark, model_path), ("shard", "id_min", "length"), batch_size)
    # Stored, since dealing rows out by range reads them twice.
    stored = materialize(spark, predicted, "predictions")
    path = out_path or work_path(spark, "predicted-submission")
    write_submission(sc.base_rows(sc.in_id_order(stored), ("shard",)), path)
    return read_submission(spark, path).select(*sc.SUBMISSION_COLUMNS)


def _id_summary(rows: DataFrame) -> DataFrame:
    """Per shard, how many ids there are and a hash of which."""
    return rows.groupBy("shard").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("which"))


def shard_states(spark: SparkSession, shards: DataFrame, path: str) -> dict[int, str]:
    """What a stopped job left of each shard under ``path``: ``finished`` if its
    files hold every id once with both predictions, ``partial`` or ``missing``."""
    wanted = {r["shard"]: r for r in _id_summary(shards.select("shard", F.explode(sc.positions(F.col("length"))).alias("p"),
                                                               "id_min").select("shard", (F.col("id_min") + F.col("p") - 1).alias("id"))).collect()}
    numbers = [r["shard"] for r in shards.select("shard").distinct().collect()]
    there = [k for k in numbers if path_exists(spark, f"{path}/shard={k}")]
    left = {}
    if there:
        rows = read_submission(spark, path)
        whole = rows.where(F.col("reactivity_DMS_MaP").isNotNull() & F.col("reactivity_2A3_MaP").isNotNull())
        counts = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
        left = {r["shard"]: r for r in _id_summary(whole.select("shard", "id")).collect() if r["n"] == counts[r["shard"]]}
    same = lambda k: k not in wanted or k in left and tuple(left[k]) == tuple(wanted[k])
    return {k: "missing" if k not in there and k in wanted else "finished" if same(k) else "partial" for k in numbers}


def resume_submission(spark: SparkSession, test: DataFrame, model: inf.ModelFactory, path: str,
                      batch_size: int = 32) -> DataFrame:
    """Finishes the submission files that a stopped job left under ``path``.

    Finished shards stay untouched. The others are scored whole, written beside
    the rest and moved into place; what there was of them is kept in a folder
    ``_partial-...``, which readers pass over. A stop at any time leaves files
    that the next call can resume from. Returns, for each shard, what was
    ``found``, whether it was ``written`` now, and its ids and mean predictions as
    read back.
    """
    ship_package(spark)
    path = path.rstrip("/")
    shards = materialize(spark, sc.assign_shards(test).withColumn("length", F.length("sequence")), "shards-to-resume")
    states = shard_states(spark, shards, path)
    redo = [k for k, state in states.items() if state != "finished"]
    if redo:
        mark = uuid.uuid4().hex[:12]
        predicted = predict_bases(shards.where(F.col("shard").isin(redo)), model, ("shard", "id_min", "length"), batch_size)
        stored = materialize(spark, predicted, "predictions")
        write_submission(sc.base_rows(sc.in_id_order(stored), ("shard",)), f"{path}/_resumed-{mark}")
        for k in redo:
            if states[k] == "partial":
                move_path(spark, f"{path}/shard={k}", f"{path}/_partial-{mark}/shard={k}")
            move_path(spark, f"{path}/_resumed-{mark}/shard={k}", f"{path}/shard={k}")
    report = spark.createDataFrame([(k, state, k in redo) for k, state in states.items()], "shard int, found string, written boolean")
    if not any(path_exists(spark, f"{path}/shard={k}") for k in states):
        rows = spark.createDataFrame([], SUBMISSION_SCHEMA).withColumn("shard", F.lit(0))
    else:
        rows = read_submission(spark, path)
    return report.join(rows.groupBy("shard").agg(
        F.count("id").alias("ids"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.avg("reactivity_DMS_MaP").alias("mean_DMS_MaP"), F.avg("reactivity_2A3_MaP").alias("mean_2A3_MaP")), "shard", "left"
    ).withColumn("ids", F.coalesce("ids", F.lit(0).cast("bigint")))


def complete_scores(spark: SparkSession, test: DataFrame, model_outputs: DataFrame, model: inf.ModelFactory) -> DataFrame:
    """One whole prediction per test sequence and experiment: the kept one, or
    one that ``model`` makes now (``new``). Stored, and readable as scorer output."""
    ship_package(spark)
    keys = ["sequence_id", "experiment_type"]
    kept = materialize(spark, sc.complete_attempts(test, model_outputs), "kept-predictions")
    missing = (test.select("sequence_id", "sequence", sc.experiments_column()).join(kept.select(*keys), keys, "left_anti")
               .groupBy("sequence_id", "sequence").agg(F.collect_set("experiment_type").alias("experiments")))
    made = predict_bases(missing, model, ("sequence_id", "experiments"))
    both = F.array(*[F.struct(F.lit(e).alias("experiment_type"), F.col(c).alias("prediction"))
                     for e, c in ((sc.DMS, "pred_dms"), (sc.A2A3, "pred_2a3"))])
    fresh = made.select("sequence_id", "experiments", F.inline(both)).where(F.array_contains("experiments", F.col("experiment_type")))
    merged = kept.withColumn("new", F.lit(False)).unionByName(fresh.select(
        *keys, F.localtimestamp().alias("scored_at"), "prediction", F.lit(True).alias("new")))
    return materialize(spark, merged, "complete-predictions")


def complete_submission(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Finishes an interrupted scoring: keeps whole predictions, scores the
    rest with the saved model (the default weights without one) and writes the
    submission. Returns its rows with a mark on values predicted now."""
    test = load_test_sequences(spark, data_dir)
    model = load_base_weights(spark, model_path) if model_path else BaseWeights
    scores = complete_scores(spark, test, load_model_outputs(spark, data_dir), model)
    return submit_scores(test, scores, out_path or work_path(spark, "complete-submission"))


def submit_scores(test: DataFrame, scores: DataFrame, path: str) -> DataFrame:
    """Writes the submission of ``complete_scores`` and returns its rows."""
    def of(experiment: str, column: str) -> Column:
        return F.max(F.when(F.col("experiment_type") == experiment, F.col(column)))

    per_sequence = scores.groupBy("sequence_id").agg(
        of(sc.DMS, "prediction").alias("pred_dms"), of(sc.A2A3, "prediction").alias("pred_2a3"),
        of(sc.DMS, "new").alias("new_DMS_MaP"), of(sc.A2A3, "new").alias("new_2A3_MaP"))
    predicted = sc.assign_shards(test).withColumn("length", F.length("sequence")).join(per_sequence, "sequence_id")
    write_submission(sc.base_rows(sc.in_id_order(predicted), ("shard",)), path)
    return sc.base_rows(predicted, ("new_DMS_MaP", "new_2A3_MaP")).select(*sc.SUBMISSION_COLUMNS, "new_DMS_MaP", "new_2A3_MaP")
