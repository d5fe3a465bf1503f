"""Reading predicted structures from per-source CSV exports.

Each folding source exports its own CSV, and two of them name the structure
column ``hotknots_mfe`` instead of ``hotknots``. Every file is read by its own
header, normalised to (sequence, hotknots, source) and the sources are
unioned with repeated rows kept, giving the same table as ``structures``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.sources.csv_files import DAMAGED_LINE, SOURCE_FILE, read_by_name, require_whole_lines

# Structure column names used by the exports, in order of preference.
STRUCTURE_COLUMNS = ("hotknots", "hotknots_mfe")


def normalize_structures(df: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(sequence, hotknots, source) from one export, whichever structure columns its files have."""
    columns = [F.col(c).cast("string") for c in STRUCTURE_COLUMNS if c in df.columns]
    if not columns:
        raise ValueError(f"no structure column in {df.columns}")
    return df.select(F.col("sequence").cast("string"), F.coalesce(*columns).alias("hotknots"),
                     F.lit(source).alias("source"), *keep)


def _read(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    marks = (DAMAGED_LINE, SOURCE_FILE)
    frames = [normalize_structures(read_by_name(spark, path), source, marks) for source, path in paths.items()]
    none = f"sequence string, hotknots string, source string, {DAMAGED_LINE} string, {SOURCE_FILE} string"
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], none)


def split_structure_csvs(spark: SparkSession, paths: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Union of per-source structure CSVs, and the lines that don't fit the
    header of their file. ``paths`` maps source name to path."""
    rows = _read(spark, paths)
    damaged = F.col(DAMAGED_LINE).isNotNull()
    return rows.where(~damaged).drop(DAMAGED_LINE, SOURCE_FILE), rows.where(damaged).select("source", SOURCE_FILE, DAMAGED_LINE)


def read_structure_csvs(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union of per-source structure CSVs; a damaged line is an error."""
    return require_whole_lines(_read(spark, paths))
