"""Reading CSV files by column name.

Exports of one table may differ in which columns they have and in their order,
while one scan applies a single header to all its files. Files are therefore
grouped by header: one scan each, united by name. Lines with too few or too
many fields are kept apart instead of being padded or cut.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A line whose fields don't fit the header of its file, as written; else null.
DAMAGED_LINE = "damaged_line"
SOURCE_FILE = "source_file"
#: Stands for an unquoted empty field while reading, so that a quoted one stays an empty text.
NO_VALUE = "\x00"


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files under ``path`` by their column names. Reads the first line of each."""
    files = [unquote(f) for f in spark.read.option("recursiveFileLookup", True).text(path).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        first = spark.read.text(file).head()
        return tuple(next(csv.reader([first[0].removeprefix("\ufeff")]), ())) if first else ()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if len({n.lower() for n in names}) < len(names) or "" in names:
                raise ValueError(f"{file}: a column has no name, or one that occurs twice")
            if names:
                found.setdefault(names, []).append(file)
    return found


def read_by_name(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV files at ``path`` (a file, or a folder at any
    depth) as text, with ``source_file`` and ``damaged_line``.

    A column that a file lacks is null in its rows. Unquoted empty fields are
    null, quoted ones empty texts; spaces stay. Of a damaged line the other
    columns mean nothing. Files without a line are passed over.
    """
    scans = []
    for names, files in sorted(_headers(spark, path).items()):
        schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, DAMAGED_LINE)])
        # Without columnPruning=False the number of fields goes unchecked when a query needs only some of them.
        rows = spark.read.schema(schema).options(
            header=True, escape='"', nullValue=NO_VALUE, mode="PERMISSIVE", columnNameOfCorruptRecord=DAMAGED_LINE,
            columnPruning=False).csv(files)
        # Spark refuses to read this column alone, as counts would, so it is tied to another.
        damaged = F.when(F.length(F.coalesce(F.col(f"`{names[0]}`"), F.lit(""))) >= 0, F.col(DAMAGED_LINE))
        scans.append(rows.select(*[F.col(f"`{n}`") for n in names], damaged.alias(DAMAGED_LINE),
                                 F.col("_metadata.file_path").alias(SOURCE_FILE)))
    if not scans:
        return spark.createDataFrame([], f"{DAMAGED_LINE} string, {SOURCE_FILE} string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def require_whole_lines(rows: DataFrame) -> DataFrame:
    """The rows without their marks; a damaged line is an error."""
    damaged = rows.where(F.col(DAMAGED_LINE).isNotNull()).select(SOURCE_FILE, DAMAGED_LINE).head()
    if damaged:
        raise ValueError(f"{damaged[SOURCE_FILE]}: a line doesn't fit the header: {damaged[DAMAGED_LINE][:200]}")
    return rows.drop(DAMAGED_LINE, SOURCE_FILE)
