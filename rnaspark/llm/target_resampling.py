"""Resampling documents so that they resemble a target collection.

Runs of words are hashed into a fixed number of buckets. A bucket's gain is
how much likelier it is in the target texts than in the corpus; a document's
weight is the mean gain of its features. Seeded Gumbel noise on the weights
turns "take the highest scores" into a draw without replacement in proportion
to the importance weights. The score that parts drawn from undrawn documents
is found by quickselect over the whole table, so only the winners are sorted.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.llm.workers import prepare_workers
from rnaspark.operators.ranking import rank_rows
from rnaspark.session import materialize

#: Words are runs of digits, letters and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xFF]")
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
PART = 1 << 20


def word_runs(text: str | None, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of new words and the CRC-32 of every run of 1 to ``longest`` words
    ending at one of them, for one part of the text after the other. A run's
    words are joined by one space; A-Z are lower-cased."""
    plain = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
    last: list[list[int]] = [[] for _ in range(longest)]
    at = 0
    while at < len(plain):
        gap = GAP.search(plain, at + PART)
        end = gap.start() if gap else len(plain)
        words = WORD.findall(plain, at, end)
        at = end
        if not words:
            continue
        spaced = [b" " + w for w in words]
        found, runs = [], list(map(crc32, words))
        for size in range(longest):
            found += runs
            before = last[size] + runs[:-1]
            last[size] = runs[-1:] or last[size]
            # A checksum goes on from the run before it, so no run is ever joined.
            runs = list(map(crc32, spaced[len(spaced) - len(before):], before))
        yield len(words), np.array(found, dtype=np.int64)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text``. A task hands on at
    most one row for each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, runs in word_runs(text, longest):
                    total += np.bincount(runs % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    total = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target to corpus, rounded down."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh_column(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the mean gain of the features rounded down."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = features = total = 0
            for n, runs in word_runs(text, longest):
                words, features, total = words + n, features + len(runs), total + int(gains[runs % len(gains)].sum())
            rows.append((words, features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")


def kth_smallest(rows: DataFrame, keys: list[str], k: int, pivots: int = 16, seed: int = 0) -> Column:
    """The k-th smallest (from 1) of the structs of the ``keys`` columns, as a literal.

    Each round draws random pivots among the rows still in question, counts
    exactly how many lie below and at each, and goes on between the two pivots
    around the k-th. Only pivots and counts reach the driver; the number of
    rounds grows with the logarithm of the table.
    """
    key = F.struct(*keys)
    types = [rows.schema[name].dataType for name in keys]
    literal = lambda row: F.struct(*[F.lit(v).cast(t).alias(name) for v, t, name in zip(row, types, keys)])
    inside, turn = rows.select(*keys), 0
    while True:
        drawn = inside.orderBy(F.rand(seed + turn)).limit(pivots).distinct().orderBy(*keys).collect()
        counts = inside.agg(*[F.count_if(c) for row in drawn for c in (key < literal(row), key == literal(row))]).first()
        below = above = None
        skipped = 0
        for i, row in enumerate(drawn):
            less, same = counts[2 * i], counts[2 * i + 1]
            if less < k <= less + same:
                return literal(row)
            if less + same < k:
                below, skipped = row, less + same
            elif above is None:
                above = row
        if below is not None:
            inside = inside.where(key > literal(below))
        if above is not None:
            inside = inside.where(key < literal(above))
        k, turn = k - skipped, turn + 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every document with its weight, its score and, if drawn, its rank.

    Draws ``percent`` of the documents of at least ``least_words`` words,
    highest scores first, ties to the smaller doc_id. Returns ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if undrawn).

    Null and empty texts have no features, weight 0 and are never drawn. Rows
    that repeat a doc_id are documents of their own, as are rows without one,
    which come last among equal scores. An empty target gives every bucket a
    gain by its share of the corpus alone; an empty table gives no rows. Other
    columns are ignored. The driver holds one number for each bucket.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), weigh_column(F.col("text"), gains, longest).alias("w"))
    score = F.col("w.weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = materialize(spark, scored.select(
        "doc_id", "w.n_features", "w.weight", score.alias("score"), (F.col("w.n_words") >= least_words).alias("fit"),
        (-score).alias("falling"), F.col("doc_id").isNull().alias("no_id"), "text_hash",
        F.monotonically_increasing_id().alias("row_id")), "scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    wanted = scored.where("fit").count() * percent // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    order = ["falling", "no_id", "doc_id", "text_hash", "row_id"]
    drawn = F.col("fit") & (F.struct(*order) <= kth_smallest(scored.where("fit"), order, wanted, seed=seed))
    ranked = rank_rows(scored.where(drawn).select(*columns, *order[:2], *order[3:]), order, "rank")
    return ranked.select(*columns, (F.col("rank") + 1).alias("rank")).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
