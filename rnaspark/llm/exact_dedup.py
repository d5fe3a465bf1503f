"""Exact duplicates by merging sorted digest runs in a tree.

Every input partition is one run of digests. Runs are merged a few at a time,
round by round, each merge keeping the row that stays and the number of
copies; the winners then travel back down the same tree to the rows. A text
that fills a third of the table is therefore one entry per run from the first
round on, and no join ever meets more copies of it than one partition holds.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.session import materialize

DIGEST = ("digest", "n_bytes", "check")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", fan_in: int = 8, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with the row that stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. SHA-256 digests stand for texts and are verified by byte length
    and a second hash. ``keep`` is ``smallest`` or ``largest``: which doc_id of
    equal texts stays. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` and ``row``, a struct of the ``carry`` columns.
    Other input columns, whatever their names, are ignored.

    Rows that repeat a doc_id are separate rows: of equal ones a single row
    stays. A null doc_id stays only where no other id has the text. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    sign = {"smallest": 1, "largest": -1}[keep]
    norm = docs.select("doc_id", ascii_lower(F.col("text")).alias("norm"),
                       F.monotonically_increasing_id().alias("row_id"),
                       F.struct(*carry or [F.lit(1).alias("none")]).alias("row"))
    marked = materialize(spark, norm.select(
        "doc_id", "row_id", F.shiftrightunsigned("row_id", 33).alias("run"), "row",
        F.unhex(F.sha2("norm", 256)).alias("digest"), F.octet_length("norm").alias("n_bytes"),
        F.xxhash64("norm").alias("check")), "digests")
    # The first of a group in this order stays: known ids, then by id, then by row.
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), (F.col("doc_id") * sign).alias("rank"),
                     "row_id", "doc_id")
    level = marked.groupBy("run", *DIGEST).agg(F.min(order).alias("best"), F.count("*").alias("copies"))
    runs = marked.agg(F.max("run")).first()[0] or 0
    levels = []
    while True:
        level = materialize(spark, level, "runs")
        levels.append(level)
        if runs == 0:
            break
        runs //= fan_in
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in))
                 .groupBy("run", *DIGEST).agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
    final = levels.pop()
    for level in reversed(levels):
        final = (level.select("run", *DIGEST, F.floor(F.col("run") / fan_in).alias("parent"))
                 .join(final.withColumnRenamed("run", "parent"), ["parent", *DIGEST])
                 .select("run", *DIGEST, "best", "copies"))
    return marked.join(final, ["run", *DIGEST]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "row")
