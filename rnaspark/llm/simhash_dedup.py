"""Near-duplicate documents by SimHash, compared on vertical bit planes.

Fingerprints that differ in few bits agree on a whole block of bits, so
documents are dealt into buckets by such blocks and compared only there. In a
bucket, fingerprints are stored as 64 bit planes with one lane per document.
A query flips the planes it has set; carry-save counters add up the differing
bits of 64 lanes per machine word, and lanes and queries are dropped as soon
as they exceed the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnaspark.llm.components import connected_components, join_labels
from rnaspark.llm.workers import prepare_workers
from rnaspark.session import materialize

SEED = 42
BLOCKS = 4
ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: words are separated by ASCII white space,
    A-Z count as a-z; a text of fewer words than a shingle is one shingle, and
    a text without words (or null) has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], SEED) for s, e in zip(starts, ends[min(shingle_words, len(words)) - 1:])]
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at:at + 65536], dtype="<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * total > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = 3):
    """Fingerprint of a text column as a (signed) long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        made = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(made.view(np.int64))

    return of(text)


def close_lanes(prints: np.ndarray, radius: int, chunk: int = 256) -> Iterator[tuple[int, np.ndarray]]:
    """For each fingerprint, the later ones at ``radius`` differing bits or fewer."""
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((64, width * 64), dtype=np.uint8)
    bits[:, :n] = np.unpackbits(np.ascontiguousarray(prints, dtype="<u8").view(np.uint8).reshape(n, 8),
                                axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    counters = radius.bit_length()
    head_start = (1 << counters) - 1 - radius  # the counter overflows on the first bit beyond the radius
    lane = np.arange(width * 64)
    for first in range(0, n, chunk):
        query = np.arange(first, min(first + chunk, n))
        left = first // 64  # words before it hold earlier lanes only
        later = (lane[None, left * 64:] > query[:, None]) & (lane[None, left * 64:] < n)
        alive = np.packbits(later, axis=1, bitorder="little").view("<u8")
        state = [np.full_like(alive, ALL_ONES if head_start >> k & 1 else 0) for k in range(counters)]
        for plane in range(64):
            carry = planes[plane, left:][None, :] ^ np.where(bits[plane, query], ALL_ONES, np.uint64(0))[:, None]
            for k in range(counters):
                carry, state[k] = carry & state[k], carry ^ state[k]
            alive &= ~carry
            if plane % 8 == 7:
                keep = alive.any(axis=1)
                if not keep.all():
                    query, alive, state = query[keep], alive[keep], [s[keep] for s in state]
                if not len(query):
                    break
        for row, words in zip(query.tolist(), alive):
            yield row, left * 64 + np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def _bucket_links(radius: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        prints = np.unique(group["fingerprint"].to_numpy())
        labels = np.arange(len(prints))
        for row, others in close_lanes(prints.view(np.uint64), radius):
            join_labels(labels, row, others)
        moved = np.flatnonzero(labels != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[moved], "b": prints[labels[moved]]})

    return link


def _split(rows: DataFrame, width: int, prefix_bits: int) -> DataFrame:
    """Four rows for each: one per block of the ``width`` bits still in
    ``rest``. The key holds the first bits of the block; ``path`` holds all of
    it, and ``rest`` the other bits."""
    step = width // BLOCKS
    parts = []
    for j in range(BLOCKS):
        low, size = j * step, step if j < BLOCKS - 1 else width - (BLOCKS - 1) * step
        block = F.shiftrightunsigned("rest", low).bitwiseAND((1 << size) - 1)
        above = F.shiftleft(F.shiftrightunsigned("rest", low + size), low) if low + size < width else F.lit(0)
        parts.append(F.struct(
            F.concat_ws(".", "path", F.lit(j), F.shiftright(block, max(0, size - prefix_bits))).alias("key"),
            F.concat_ws(".", "path", F.lit(j), block).alias("path"),
            F.col("rest").bitwiseAND((1 << low) - 1).bitwiseOR(above).cast("long").alias("rest")))
    return rows.select("fingerprint", F.explode(F.array(*parts)).alias("at")).select("fingerprint", "at.*")


def fingerprint_links(prints: DataFrame, radius: int = 3, bucket: int = 1024, crowded: int = 8192) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints at most
    ``radius`` (0 to 3) bits apart, directly or through others.

    Buckets aim at ``bucket`` rows. Those above ``crowded`` rows are dealt anew
    by a second and third block of the remaining bits, which loses no pair:
    whatever is left to differ still leaves one of four blocks equal.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError("radius must be 0 to 3")
    spark = prints.sparkSession
    n = prints.count()
    bits = math.ceil(math.log2(max(1, n / bucket)))
    rows = prints.select("fingerprint", F.lit("").alias("path"), F.col("fingerprint").alias("rest"))
    links, width = None, 64
    for level in range(3):
        rows = _split(rows, width, min(bits, width // BLOCKS) if level == 0 else width)
        width -= width // BLOCKS
        full = None
        if level < 2:
            full = materialize(spark, rows.groupBy("key").count().where(F.col("count") > crowded).select("key"),
                               "crowded")
            full = None if full.isEmpty() else full
        here = rows if full is None else rows.join(full, "key", "left_anti")
        found = here.groupBy("key").applyInPandas(_bucket_links(radius), "a long, b long")
        links = found if links is None else links.union(found)
        if full is None:
            break
        rows = rows.join(full, "key", "left_semi").select("fingerprint", "path", "rest")
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its fingerprint and group.

    Returns ``doc_id``, ``fingerprint`` (long), ``component_id`` (smallest
    doc_id reachable through fingerprints at most ``radius`` bits apart),
    ``kept`` (true for one document of each group, the smallest id) and
    ``row``, a struct of the ``carry`` columns of the input. Other columns of
    the input, whatever their names, are ignored.

    Null texts count as empty; texts without words share fingerprint 0 and
    link like any other. Rows that repeat a doc_id are separate documents with
    that id, one of which may be kept. Null ids come after all others: a group
    with null ids only has a null component_id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    marked = materialize(spark, docs.select(
        "doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row_id"), F.struct(*carry or [F.lit(1).alias("none")]).alias("row")),
        "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "row_id")).alias("first")
    prints = materialize(spark, marked.groupBy("fingerprint").agg(first), "prints")
    groups = connected_components(fingerprint_links(prints, radius))
    labelled = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("head"))
    of_print = labelled.join(firsts, "component").select("fingerprint", "head")
    return marked.join(of_print, "fingerprint").select(
        "doc_id", "fingerprint", F.col("head.doc_id").alias("component_id"),
        (F.col("row_id") == F.col("head.row_id")).alias("kept"), "row")
