"""Incremental preparation: merge measurement rows that arrive in batches (one
sequencing library at a time) into one kept table of examples.

A merge reduces its batch to one profile per (sequence_id, experiment_type) and
writes them to a new folder of the table; only then is that folder recorded in
``<table>/_merged`` as the batch's data. A stop before that point leaves the
earlier record, and the data it names, as they were. Batches are merged level
by level (see ``compaction``), each merge keeping the best profile of a key, so
reading costs about the same after many merges as after a few. Reading takes
the best profile of each key over what is left and then attaches structures,
in the order of a full rebuild.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rnaspark.operators.examples import EXAMPLE_COLUMNS, attach_structure, build_examples
from rnaspark.operators.profiles import kept_profiles, select_best_profile
from rnaspark.streaming.compaction import FAN_IN, compact, live_pieces

MERGE_LOG = "_merged"
MERGE_LOG_COLUMNS = "batch string, folder string, merged_at timestamp"


def record_batch(spark: SparkSession, table: str, batch_name: str, rows: DataFrame) -> None:
    """Write a batch's rows to a new folder of ``table``, then record that folder
    as the batch's data."""
    root, folder = table.rstrip("/"), f"batch-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{folder}")
    record = spark.createDataFrame([(batch_name, folder)], "batch string, folder string").select(
        "batch", "folder", F.current_timestamp().alias("merged_at"))
    record.write.mode("append").parquet(f"{root}/{MERGE_LOG}")


def _best_profiles(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    return select_best_profile(spark.read.parquet(*[f"{table.rstrip('/')}/{folder}" for folder in folders]))


def merge_batch(spark: SparkSession, table: str, batch_name: str, profiles_batch: DataFrame, fan_in: int = FAN_IN) -> None:
    """Merge one batch of raw measurement rows into ``table``; a batch merged
    again replaces its earlier data."""
    record_batch(spark, table, batch_name, kept_profiles(profiles_batch))
    compact(spark, table, merged_folders(spark, table).values(), lambda folders: _best_profiles(spark, table, folders), fan_in)


def merged_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder that holds each merged batch."""
    try:
        log = spark.read.schema(MERGE_LOG_COLUMNS).parquet(f"{table.rstrip('/')}/{MERGE_LOG}")
    except AnalysisException:
        return {}
    # One short row per merge. Times are compared as numbers, since local ones repeat when clocks go back.
    merges = log.select("batch", "folder", F.unix_micros("merged_at").alias("at")).collect()
    return {r["batch"]: r["folder"] for r in sorted(merges, key=lambda r: r["at"])}


def merged_batches(spark: SparkSession, table: str) -> set[str]:
    """Names of batches whose merge completed."""
    return set(merged_folders(spark, table))


def read_merged(spark: SparkSession, table: str, structures: DataFrame) -> DataFrame:
    """One example per key from every completed batch."""
    folders = sorted(live_pieces(spark, table, merged_folders(spark, table).values()))
    if not folders:
        return spark.createDataFrame([], "sequence_id string, experiment_type string, "
                                         "tokens array<struct<nucleotide:int,pairing:int>>, "
                                         "reactivity array<float>, length int, split string")
    return build_examples(attach_structure(_best_profiles(spark, table, folders), structures)).select(*EXAMPLE_COLUMNS)
