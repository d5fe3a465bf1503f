"""Mixing sources to target weights, in blocks drawn by index.

The words of each source form one long row, cut into blocks of a fixed number
of words. The mix is a row of output shards; every shard draws how many blocks
it takes from each source, and the slots of a source walk through a
pseudorandom permutation of its blocks, round after round. Blocks then join
their slots by index, so a large source is spread like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rnaspark.llm.workers import prepare_workers
from rnaspark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_SOURCES = 100_000
SHARDS_PER_TASK = 32


def target_sizes(sizes: np.ndarray, weights: np.ndarray, most: float = 3.0) -> np.ndarray:
    """Shares the total by weight; no source gets more than ``most`` times its
    size, and what it leaves is shared again among the others."""
    limit, target = most * sizes, np.zeros(len(sizes))
    free = sizes > 0
    while free.any():
        left = sizes.sum() - target[~free].sum()
        share = left * weights / weights[free].sum()
        above = free & (share > limit)
        if not above.any():
            target[free] = share[free]
            break
        target[above] = limit[above]
        free &= ~above
    return target


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key: a four-step
    Feistel network on the next power of four, walked until it is in range."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(2, size))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, key = index.astype(np.uint64), key.astype(np.uint64)
    todo = np.ones(len(value), dtype=bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for step in range(4):
            mixed = (right + key[todo] + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def shard_counts(totals: np.ndarray, shards: int, first: int, last: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard, slots of each source before it and slots in it, for the shards from
    ``first`` up to ``last``.

    Each source's total is spread over all shards by one multinomial draw, made
    of binomial draws down a tree of shards. Every draw is seeded by its place
    in the tree, so tasks that list other shards agree on it.
    """
    todo = [(0, shards, np.zeros_like(totals), totals)]
    while todo:
        low, high, before, counts = todo.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, before, counts
            continue
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(counts, (middle - low) / (high - low))
        todo += [(middle, high, before + left, counts - left), (low, middle, before, left)]


def draw_slots(spark: SparkSession, wanted: np.ndarray, blocks: np.ndarray, shard_blocks: int, rounds: int, seed: int) -> DataFrame:
    """The slots of every shard and the block each takes: ``wanted`` slots of
    each source, which holds ``blocks``. Each task lists those of its own shards."""
    shards = int(np.ceil(max(1.0, wanted.sum()) / shard_blocks))
    # Rounded at random, so that many small sources neither gain nor lose.
    totals = np.minimum(np.floor(wanted + np.random.default_rng(seed).random(len(wanted))).astype(np.int64), rounds * blocks)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, before, counts in shard_counts(totals, shards, batch["id"].min(), batch["id"].max() + 1, seed) if len(batch) else ():
                source = np.repeat(np.arange(len(totals)), counts)
                turn = np.arange(len(source)) + (before + counts - np.cumsum(counts))[source]
                size = blocks[source]
                key = (seed * 1_000_003 + source) * 64 + turn // size
                yield pd.DataFrame({"shard": shard, "source_no": source.astype(np.int32), "slot": turn,
                                    "block": permuted(turn % size, size, key)})

    return spark.range(0, shards, 1, -(-shards // SHARDS_PER_TASK)).mapInPandas(
        draw, "shard long, source_no int, slot long, block long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), block_words: int = 64,
                shard_blocks: int = 8192, most: float = 3.0, seed: int = 11,
                carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Draws a mix as large as the corpus. Returns two tables.

    Documents: ``row_id``, ``doc_id``, ``source_no``, ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix) and ``row``, a struct of the
    ``carry`` columns. Pieces: ``row_id``, ``first`` and ``words`` (the span of
    the document in the block), ``shard``, ``slot`` and ``block``, one row
    each time the mix takes it.

    Sources in code point order, null last, take the ``weights`` in turn,
    repeating. A block is taken ``most`` times at most (a whole number in
    effect). Null texts have no words; sources without words get nothing, and
    an empty table gives two empty ones. Rows that repeat a doc_id are
    documents of their own. The driver holds one row per source and fails
    beyond ``MOST_SOURCES``. The same rows give the same mix again, however
    their files are split: documents are laid out by doc_id.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null differs from any name
    counted = materialize(spark, docs.select(
        "doc_id", name.alias("name"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"), F.struct(*carry or [F.lit(1).alias("none")]).alias("row")), "sizes")
    # Row ids follow one order of all rows, whatever the bounds of the ranges.
    order = ["name", "doc_id", "text_hash"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = materialize(spark, counted.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                         .withColumn("row_id", F.monotonically_increasing_id()), "ordered-sizes")
    # Where each document starts in the words of its source: by partition, then by row.
    part = F.shiftrightunsigned("row_id", 33)
    sums = marked.groupBy("name", part.alias("part")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = materialize(spark, sums.withColumn("base", F.coalesce(F.sum("words").over(before), F.lit(0))), "sums")
    found = sums.groupBy("name").agg(F.sum("words").alias("words")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    found = sorted(((r["name"], r["words"]) for r in found), key=lambda r: (r[0] == "", r[0]))
    sizes = np.array([words for _, words in found], dtype=float)
    target = target_sizes(sizes, np.resize(np.array(weights, dtype=float), len(sizes)), most)
    blocks = np.ceil(sizes / block_words).astype(np.int64)
    # A source's last block may be short, so its blocks hold a little less than block_words.
    wanted = np.divide(target * blocks, sizes, out=np.zeros(len(sizes)), where=sizes > 0)
    plan = spark.createDataFrame(
        [(n, i, int(s), float(t), int(b)) for i, ((n, s), t, b) in enumerate(zip(found, target, blocks))],
        "name string, source_no int, source_size long, target double, blocks long")

    here = Window.partitionBy("name", "part").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (marked.withColumn("part", part)
              .withColumn("within", F.coalesce(F.sum("size").over(here), F.lit(0)))
              .select("row_id", "name", "part", "size", "within")
              .join(sums.select("name", "part", "base"), ["name", "part"])
              .join(F.broadcast(plan.select("name", "source_no")), "name")
              .select("row_id", "source_no", "size", (F.col("base") + F.col("within")).alias("begin"))
              .where("size > 0"))
    inside = placed.select("*", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))).alias("block"))
    start = F.greatest(F.col("block") * block_words, F.col("begin"))
    inside = inside.select("row_id", "source_no", "block", (start - F.col("begin")).alias("first"), (
        F.least((F.col("block") + 1) * block_words, F.col("begin") + F.col("size")) - start).alias("words"))

    slots = draw_slots(spark, wanted, blocks, shard_blocks, int(most), seed)
    # Both sides grow with the corpus, though the planner takes the drawn slots for a small table.
    pieces = inside.join(slots.hint("merge"), ["source_no", "block"]).select("row_id", "first", "words", "shard", "slot", "block")
    rows = marked.join(F.broadcast(plan), "name").select(
        "row_id", "doc_id", "source_no", "size", "source_size", "target", "row")
    return rows, pieces


def taken_words(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents with ``taken``, the words the mix takes of each, repeats counted."""
    taken = pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text from the first to the last word of each span, joined by line ends."""
    bounds = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[bounds[a][0]:bounds[b - 1][1]] for a, b in spans)


def taken_spans(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """What the mix takes of each document: ``row``, ``whole`` and ``spans``
    (first and last word, end exclusive), up to one row for each time the mix
    takes some of it. Blocks taken at least once make up the first row, those
    taken at least twice the second, and so on."""
    times = pieces.groupBy("row_id", "first", "words").agg(F.count("*").alias("times"))
    copies = (times.select("row_id", "first", "words", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))
              .groupBy("row_id", "copy").agg(F.array_sort(F.collect_list(F.struct(
                  "first", (F.col("first") + F.col("words")).alias("last")))).alias("spans"), F.sum("words").alias("words")))
    return rows.join(copies, "row_id").select("row", (F.col("words") == F.col("size")).alias("whole"), "spans")


def cut_text(text: Column, taken: Column) -> Column:
    """The part of a text that ``taken`` (a struct of ``whole`` and ``spans``)
    names. A text taken whole stays as it is."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, parts: list) -> str | None:
            joined: list[tuple[int, int]] = []
            for part in parts if text is not None else ():
                a, b = part["first"], part["last"]
                if joined and joined[-1][1] == a:
                    a = joined.pop()[0]
                joined.append((a, b))
            return cut_words(text, joined) if joined else None

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    return F.when(taken["whole"], text).otherwise(cut(F.when(~taken["whole"], text), taken["spans"]))
