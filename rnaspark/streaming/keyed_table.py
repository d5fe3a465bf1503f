"""An upserted table on plain Parquet: merge on read.

Each write adds the rows that changed to a version folder
``<table>/version=<n>``. Nothing written is ever removed: a micro-batch that is
replayed after a restart adds its rows to the same version once more, and
readers count equal rows of a version once. They keep, per key, the row of the
highest version, optionally only versions up to a bound (what was known before
a batch). ``compact_versions`` keeps the number of folders to read small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.session import list_names
from rnaspark.streaming.compaction import FAN_IN, compact, live_pieces

VERSION = "version"


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION}={int(version)}"


def write_version(rows: DataFrame, table: str, version: int) -> None:
    """Add changed rows to one version."""
    rows.write.mode("append").parquet(version_path(table, version))


def _versions(spark: SparkSession, table: str, up_to: int | None) -> list[str]:
    """Version folders, up to and including ``up_to``."""
    names = [n for n in list_names(spark, table) if n.startswith(f"{VERSION}=")]
    return [n for n in names if up_to is None or int(n.partition("=")[2]) <= up_to]


def _read(spark: SparkSession, table: str, folders: Sequence[str], schema: str) -> DataFrame:
    """Rows of version and merged folders, with their version."""
    reader = spark.read.schema(f"{schema}, {VERSION} bigint").option("basePath", table)
    plain = [f for f in folders if f.startswith(f"{VERSION}=")]
    frames = [reader.parquet(*[f"{table.rstrip('/')}/{f}" for f in plain])] if plain else []
    frames += [spark.read.schema(f"{schema}, {VERSION} bigint").parquet(f"{table.rstrip('/')}/{f}") for f in folders if f not in plain]
    return reduce(DataFrame.union, frames)


def _latest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in (*keys, VERSION)]
    latest = versions.groupBy(*keys).agg(F.max(F.struct(VERSION, *values)).alias("_r"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in versions.columns])


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], schema: str, up_to: int | None = None) -> DataFrame:
    """Current rows: per key, the row of the highest version (``<= up_to``)."""
    folders = sorted(live_pieces(spark, table, _versions(spark, table, up_to)))
    if not folders:
        return spark.createDataFrame([], schema)
    return _latest(_read(spark, table, folders, schema), keys).drop(VERSION)


def compact_versions(spark: SparkSession, table: str, keys: Sequence[str], schema: str, before: int, fan_in: int = FAN_IN) -> None:
    """Merges versions below ``before``, which no replay changes any more."""
    compact(spark, table, _versions(spark, table, before - 1), lambda folders: _latest(_read(spark, table, folders, schema), keys), fan_in)
