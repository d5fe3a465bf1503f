"""Reading wide measurement rows.

A measurement row carries one ``reactivity_NNNN`` column per 1-based base
position and matching ``reactivity_error_NNNN`` columns. The width varies
between exports, as may their order, so CSV files are read by column name and
get their types from it (no inference pass over the data); Parquet files carry
their own schema.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnaspark.session import materialize
from rnaspark.sources.csv_files import DAMAGED_LINE, SOURCE_FILE, read_by_name

REACTIVITY_COLUMN = re.compile(r"^reactivity_(\d+)$")
ERROR_MARKER = "_error_"

#: Text of all fields of a row that can't be read; else null.
AS_WRITTEN = "fields_as_written"

# Types of the named columns of a measurement export.
KNOWN_TYPES: dict[str, T.DataType] = {
    "sequence_id": T.StringType(),
    "sequence": T.StringType(),
    "experiment_type": T.StringType(),
    "dataset_name": T.StringType(),
    "reads": T.LongType(),
    "signal_to_noise": T.DoubleType(),
    "SN_filter": T.IntegerType(),
}


def reactivity_columns(columns: list[str]) -> dict[int, str]:
    """Map 1-based position to its reactivity column, by numeric suffix."""
    out: dict[int, str] = {}
    for name in columns:
        m = REACTIVITY_COLUMN.match(name)
        if m:
            out[int(m.group(1))] = name
    return dict(sorted(out.items()))


def error_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if ERROR_MARKER in c]


def _typed(name: str) -> str | None:
    """SQL that reads a text column as its type; None for columns kept as text.

    Whole numbers may be written with a decimal point (``1.0``), as exports of
    columns with gaps do.
    """
    column, dtype = f"`{name}`", KNOWN_TYPES.get(name)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        number = f"try_cast({column} AS DOUBLE)"
        return (f"try_cast(coalesce(try_cast({column} AS BIGINT), if({number} = floor({number}), "
                f"try_cast({number} AS BIGINT), NULL)) AS {dtype.simpleString()})")
    if isinstance(dtype, T.DoubleType):
        return f"try_cast({column} AS DOUBLE)"
    return f"try_cast({column} AS FLOAT)" if dtype is None and name.startswith("reactivity") else None


def _typing(names: list[str]) -> tuple[list[str], Column]:
    """SQL that gives text columns their types, and whether a row has a damaged
    line or a field that can't be read as its type. Blank fields can."""
    typed = {name: sql for name in names if (sql := _typed(name))}
    unread = ", ".join(f"(`{name}` <> '' AND {sql} IS NULL)" for name, sql in typed.items()) or "false"
    damaged = F.col(DAMAGED_LINE).isNotNull() | F.coalesce(F.expr(f"array_contains(array({unread}), true)"), F.lit(False))
    return [f"{typed[c]} AS `{c}`" if c in typed else f"`{c}`" for c in names], damaged


def split_profiles_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Measurement rows of CSV files, and the rows that can't be read: lines
    that don't fit their header (``damaged_line``) and rows with a field that
    isn't of its type, with all their columns as written and ``source_file``.

    Files may order their columns differently and lack some. Types come from
    the column names; blank fields are NULL. The files are read once, into a
    table under the shared work folder that holds both kinds of rows.
    """
    text = read_by_name(spark, path)
    names = [c for c in text.columns if c not in (DAMAGED_LINE, SOURCE_FILE)]
    typed, damaged = _typing(names)
    # Only unreadable rows name their file, so Parquet passes over row groups without any when they are asked for.
    fields = F.array(*[f"`{c}`" for c in names]).cast("array<string>")
    stored = materialize(spark, text.select(
        *map(F.expr, typed), DAMAGED_LINE, F.when(damaged, fields).alias(AS_WRITTEN),
        F.when(damaged, F.col(SOURCE_FILE)).alias(SOURCE_FILE)), "csv-profiles")
    written = {c: f"{AS_WRITTEN}[{i}] AS `{c}`" for i, c in enumerate(names)}
    readable = F.col(SOURCE_FILE).isNull()
    return (stored.where(readable).selectExpr(*[f"`{c}`" for c in names]),
            stored.where(~readable).selectExpr(*[written.get(c, c) for c in text.columns]))


def read_marked_profiles(spark: SparkSession, path: str) -> DataFrame:
    """All measurement rows of CSV files in one scan, with ``source_file`` and
    ``damaged_line``: the line, or the row as CSV, if it can't be read; else null."""
    text = read_by_name(spark, path)
    names = [c for c in text.columns if c not in (DAMAGED_LINE, SOURCE_FILE)]
    typed, damaged = _typing(names)
    line = F.when(damaged, F.coalesce(DAMAGED_LINE, F.to_csv(F.struct(*names)) if names else F.lit(None)))
    return text.select(*map(F.expr, typed), SOURCE_FILE, line.alias(DAMAGED_LINE))


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Measurement rows of CSV files; a row that can't be read is an error."""
    text = read_by_name(spark, path)
    typed, damaged = _typing([c for c in text.columns if c not in (DAMAGED_LINE, SOURCE_FILE)])
    first = text.where(damaged).limit(1).collect()
    if first:
        raise ValueError(f"{first[0][SOURCE_FILE]}: unreadable row of sequence_id {first[0].asDict().get('sequence_id')}")
    return text.where(~damaged).selectExpr(*typed)


def read_profiles(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read measurement rows from Parquet (default) or CSV."""
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_profiles_csv(spark, path)
    return spark.read.parquet(path)
