"""Reading the sequences to score, with output ids as 64-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.sources.csv_files import read_by_name, require_whole_lines

TEST_SEQUENCE_SCHEMA = "sequence_id string, sequence string, id_min bigint, id_max bigint"


def read_test_sequences(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Test sequences from Parquet or CSV, read by column name. Rows without
    ``sequence_id`` get one derived from ``id_min``, so every sequence has a
    key; a damaged line is an error."""
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt != "csv":
        return spark.read.parquet(path)
    raw = require_whole_lines(read_by_name(spark, path))
    derived = F.concat(F.lit("id_"), F.col("id_min").cast("bigint").cast("string"))
    sequence_id = F.coalesce("sequence_id", derived) if "sequence_id" in raw.columns else derived
    return raw.select(sequence_id.cast("string").alias("sequence_id"), F.col("sequence").cast("string"),
                      F.col("id_min").cast("bigint"), F.col("id_max").cast("bigint"))
