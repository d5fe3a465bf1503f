"""Stored examples: a Parquet table partitioned by experiment and split.

Readers that ask for one experiment and split touch only that partition
folder (partition pruning), so a training job never scans the others.

An ordered copy of a store serves lookups by row number: its files follow each
other in length order, and an index of one row per file tells where each starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_TYPE = T.StructType([
    T.StructField("nucleotide", T.IntegerType(), True),
    T.StructField("pairing", T.IntegerType(), True),
])

EXAMPLES_SCHEMA = T.StructType([
    T.StructField("sequence_id", T.StringType(), True),
    T.StructField("tokens", T.ArrayType(TOKEN_TYPE, True), True),
    T.StructField("reactivity", T.ArrayType(T.FloatType(), True), True),
    T.StructField("length", T.IntegerType(), True),
    T.StructField("experiment_type", T.StringType(), True),
    T.StructField("split", T.StringType(), True),
])

PARTITION_COLUMNS = ("experiment_type", "split")


def write_examples(examples: DataFrame, path: str) -> None:
    """Write examples partitioned by experiment and split; ``path`` must not exist yet."""
    (examples.select(*[f.name for f in EXAMPLES_SCHEMA.fields])
     .write
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def read_examples(spark: SparkSession, path: str, experiment: str | None = None,
                  split: str | None = None) -> DataFrame:
    """Read stored examples, optionally one experiment and split (pruned)."""
    df = spark.read.schema(EXAMPLES_SCHEMA).parquet(path)
    if experiment is not None:
        df = df.where(F.col("experiment_type") == experiment)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df


ROW_ORDER = ("length", "sequence_id", "experiment_type")


def write_ordered_examples(examples: DataFrame, path: str, files: int | None = None) -> None:
    """Write examples in the order of ``ROW_ORDER`` with their index. ``path`` must
    not exist yet; ``files`` is the number of files (default: the session's
    shuffle partitions)."""
    spark = examples.sparkSession
    ranges = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    examples.repartitionByRange(ranges, *ROW_ORDER).sortWithinPartitions(*ROW_ORDER).write.parquet(f"{path}/rows")
    per_file = spark.read.schema(examples.schema).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min(F.struct(*ROW_ORDER)).alias("first"))
    # One row per file, so a window without partitions is no burden.
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    per_file.select("file", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")).coalesce(1).write.parquet(f"{path}/index")


def read_rows_at(spark: SparkSession, path: str, indices: Sequence[int]) -> DataFrame:
    """Rows of an ordered copy at 0-based row numbers, with ``idx``. Opens only the
    files that hold them; numbers beyond the last row give nothing."""
    wanted = sorted({int(i) for i in indices})
    rows = spark.read.parquet(f"{path}/index")
    holds = F.exists(F.lit(wanted).cast("array<bigint>"), lambda i: (i >= F.col("start")) & (i < F.col("start") + F.col("rows")))
    found = {r["file"]: r["start"] for r in rows.where(holds).collect()}
    if not found:
        return spark.read.parquet(f"{path}/rows").withColumn("idx", F.lit(None).cast("bigint")).where(F.lit(False))
    starts = spark.createDataFrame(list(found.items()), "_file string, _start bigint")
    files = spark.read.parquet(*[unquote(f) for f in found]).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    numbered = files.join(starts, "_file").withColumn("idx", F.col("_start") + F.col("_row"))
    return numbered.where(F.col("idx").isin(wanted)).drop("_file", "_row", "_start")
