"""Structured Streaming jobs over the training log.

``epoch_losses``: per (run, epoch) training and validation losses, kept
current as log rows arrive. A late or resumed row can change any epoch of its
run, so each micro-batch is first added to a kept copy of the log, and then
the runs it touches are recomputed from that copy by the batch definition. The
copy has a folder for every few hundred neighbouring runs, and a batch reads
those of its own runs only, so it costs the same however long the log is. No
watermark drops late rows. Rows and losses are versions of two tables, named by
batch id; readers count rows that a replay after a restart adds again once.

``divergence_alerts``: one alert per run whose log holds a NaN value, from a
built-in streaming aggregation (update mode); a run's first appearance is
also written to a separate log of raised alerts, exactly once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnaspark.operators.training_log import epoch_losses
from rnaspark.streaming.keyed_table import VERSION, compact_versions, read_latest, write_version

RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LOSS_FIELDS = ("train_loss", "train_loss_weighted", "train_loss_epoch", "val_loss")

EPOCH_LOSS_KEYS = ("run_id", "epoch")
EPOCH_LOSS_SCHEMA = ", ".join(["run_id bigint", "epoch int", *[f"{name} double" for name in LOSS_FIELDS]])

# Folders of the kept log: runs whose ids are neighbours log at about the same time.
RUN_GROUP = "run_group"
RUNS_PER_FOLDER = 256

# Log files taken per micro-batch: bounds a batch's size when a backlog of
# many small files is caught up, without one batch per file.
FILES_PER_TRIGGER = 1000


def keep_log(spark: SparkSession, batch: DataFrame, log: str, batch_id: int) -> DataFrame | None:
    """Adds a batch to the kept log and returns all rows so far of its runs;
    None if it has none. Only the folders that hold those runs are listed and read."""
    group = F.coalesce(F.floor(F.col("run_id") / RUNS_PER_FOLDER), F.lit(-1)).cast("bigint")
    batch.withColumns({RUN_GROUP: group, VERSION: F.lit(batch_id)}).write.mode("append").partitionBy(RUN_GROUP, VERSION).parquet(log)
    groups = [r[0] for r in batch.select(group).distinct().collect()]
    if not groups:
        return None
    schema = T.StructType([*RUN_METRICS_SCHEMA, T.StructField(RUN_GROUP, T.LongType()), T.StructField(VERSION, T.LongType())])
    kept = spark.read.schema(schema).option("basePath", log).parquet(*[f"{log}/{RUN_GROUP}={g}" for g in groups])
    runs = kept.where(F.col(VERSION) == batch_id).select("run_id").distinct()
    return kept.where(F.col(VERSION) <= batch_id).join(runs, "run_id", "left_semi").drop(RUN_GROUP)


def run_epoch_losses(spark: SparkSession, source: str, checkpoint: str, table: str,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Process every log file now in ``source`` and stop; rerun with the same
    ``checkpoint`` to continue after a stop or with newly arrived files."""
    stream = (spark.readStream.schema(RUN_METRICS_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = keep_log(session, batch, f"{table}/log", batch_id)
        if seen is not None:
            write_version(epoch_losses(seen), f"{table}/losses", batch_id)
            compact_versions(session, f"{table}/losses", EPOCH_LOSS_KEYS, EPOCH_LOSS_SCHEMA, before=batch_id)

    query = (stream.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def read_epoch_losses(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, f"{table}/losses", EPOCH_LOSS_KEYS, EPOCH_LOSS_SCHEMA)


ALERT_SCHEMA = "run_id bigint, first_epoch int, first_metric string, alerted_on timestamp_ntz"


def divergence_alerts(log_stream: DataFrame) -> DataFrame:
    """Streaming per-run alert: first NaN epoch and metric, earliest NaN arrival."""
    nan_rows = log_stream.where(F.isnan("value"))
    agg = nan_rows.groupBy("run_id").agg(
        F.min(F.struct("epoch", "metric")).alias("_first"),
        F.min("received_at").alias("alerted_on"))
    return agg.select("run_id", F.col("_first.epoch").cast("int").alias("first_epoch"),
                      F.col("_first.metric").alias("first_metric"), "alerted_on")


def run_divergence_alerts(spark: SparkSession, source: str, checkpoint: str, table: str, raised: str,
                          max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Keep ``table`` (one current alert per run) and ``raised`` (each run's
    first alert, written once) up to date with every file in ``source``."""
    stream = (spark.readStream.schema(RUN_METRICS_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = read_latest(spark, table, ["run_id"], ALERT_SCHEMA, up_to=batch_id - 1)
        write_version(batch.join(known.select("run_id"), "run_id", "left_anti"), raised, batch_id)
        write_version(batch, table, batch_id)
        compact_versions(spark, table, ["run_id"], ALERT_SCHEMA, before=batch_id)

    query = (divergence_alerts(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["run_id"], ALERT_SCHEMA)


def read_raised(spark: SparkSession, raised: str) -> DataFrame:
    """Every run's first alert, once per run."""
    return read_latest(spark, raised, ["run_id"], ALERT_SCHEMA)
