"""Near-duplicate vectors by a forest of random projection trees.

A tree splits the vectors along random directions, level by level, at the
median; vectors near a split go to both sides. Vectors are compared inside the
leaves of every tree. A pair counts in the first leaf it shares, so links are
counted without listing pairs, and a leaf reports one link per vector.

A large group of close vectors does not fit a leaf, and splits would cut its
links. Such a leaf stays whole: its rows are dealt into blocks, and each pair of
blocks is compared in a task of its own. Centres of the largest groups are found
in a sample; vectors within half the linking angle of one all link to each
other, which is counted without comparing them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.llm.components import connected_components, join_labels
from rnaspark.llm.workers import prepare_workers
from rnaspark.operators.joins import salted_join
from rnaspark.session import materialize


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.array([np.asarray(v, dtype=float) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def directions(dims: int, tree: int, depth: int, seed: int) -> np.ndarray:
    """One random direction for each level of a tree, the same wherever it is made."""
    return np.random.default_rng([seed, tree, dims]).normal(size=(64, dims))[:depth].T


def split_levels(vectors: int, leaf_rows: int, overlap: float) -> float:
    """Levels of splits until leaves hold ``leaf_rows``; vectors that go both ways slow it down."""
    return math.log2(max(1.0, vectors / leaf_rows)) / (1 - math.log2(1 + 2 * overlap))


def trees_for(vectors: int, cosine: float, leaf_rows: int, overlap: float, recall: float) -> int:
    """Trees so that two vectors at exactly ``cosine`` share a leaf with probability ``recall``."""
    edge = NormalDist().inv_cdf(0.5 + overlap)
    low = np.arange(edge, 8, 0.001)
    # One vector beyond one edge of a split and its partner beyond the other, both ways round.
    beyond = [math.erfc((edge + cosine * v) / math.sqrt(2 * max(1e-12, 1 - cosine ** 2))) / 2 for v in low]
    parted = 2 * 0.001 * float(np.exp(-low ** 2 / 2) @ beyond) / math.sqrt(2 * math.pi)
    together = (1 - parted) ** split_levels(vectors, leaf_rows, overlap)
    return 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def near_centre(x: np.ndarray, centres: np.ndarray, cosine: float) -> np.ndarray:
    """Number of the centre within half the linking angle of each vector, or -1."""
    if not len(x) or not len(centres):
        return np.full(len(x), -1)
    near = x @ centres.T
    best = near.argmax(axis=1)
    return np.where(near[np.arange(len(x)), best] >= math.cos(math.acos(cosine) / 2) + 1e-9, best, -1)


def crowds(x: np.ndarray, centres: np.ndarray, cosine: float) -> Callable[[np.ndarray], bool]:
    """Tells of rows of a sample whether they are mostly close groups: half of
    their pairs link, or a tenth of the pairs that no centre counts."""
    core = near_centre(x, centres, cosine)

    def crowded(rows: np.ndarray) -> bool:
        rows = rows[::max(1, -(-len(rows) // 500))]
        other = ~np.eye(len(rows), dtype=bool)
        close = (x[rows] @ x[rows].T >= cosine) & other
        unknown = ((core[rows, None] != core[rows]) | (core[rows] < 0)) & other
        return bool(close.any() and (close.sum() >= other.sum() / 2 or (close & unknown).sum() >= max(1, unknown.sum() / 10)))

    return crowded


def fit_splits(shadow: np.ndarray, overlap: float, crowded: Callable[[np.ndarray], bool] = lambda rows: False) -> np.ndarray:
    """Lower and upper bound of every split of a complete binary tree, from
    projections of a sample (one column for each level). ``overlap`` is the
    share of vectors on each side of the median that go both ways. Where the
    sampled rows are ``crowded``, the bounds are infinite and all go left."""
    depth = shadow.shape[1]
    splits = np.zeros((2 ** depth - 1, 2))
    nodes = {0: np.arange(len(shadow))}
    for at in range(2 ** depth - 1):
        level = (at + 1).bit_length() - 1
        rows = nodes.pop(at, np.arange(0))
        values = shadow[rows, level] if len(rows) else np.zeros(1)
        low, high = (np.inf, np.inf) if crowded(rows) else np.quantile(values, [0.5 - overlap, 0.5 + overlap])
        splits[at] = low, high
        nodes[2 * at + 1], nodes[2 * at + 2] = rows[shadow[rows, level] <= high], rows[shadow[rows, level] >= low]
    return splits


def route(shadow: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaves; a row is listed once for each leaf it goes to."""
    rows, at = np.arange(len(shadow)), np.zeros(len(shadow), dtype=np.int64)
    for level in range(shadow.shape[1]):
        value = shadow[rows, level]
        left, right = value <= splits[at, 1], value >= splits[at, 0]
        rows, at = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
    return rows, at - (2 ** shadow.shape[1] - 1)


def dense_centres(sample: np.ndarray, cosine: float, least: int) -> np.ndarray:
    """Centres of groups that hold at least ``least`` sampled vectors, all
    within half the linking angle."""
    half, centres = math.cos(math.acos(cosine) / 2), []
    left = sample
    probes = np.random.default_rng(3).permutation(len(sample))[:20 * max(1, len(sample) // max(1, least))]
    for probe in sample[probes]:
        if len(left) < least:
            break
        if centres and (np.array(centres) @ probe).max() >= half:
            continue
        for _ in range(3):
            near = left[left @ probe >= half]
            if len(near) < least:
                break
            probe = near.mean(axis=0)
            probe /= np.linalg.norm(probe)
        else:
            centres.append(probe)
            left = left[left @ probe < half]
    return np.array(centres).reshape(-1, sample.shape[1])


def _leaf_links(cosine: float):
    """Links inside one leaf, or between two blocks of one (``side`` 0 and 1):
    per vector the weight of its new links and the smallest vector of its group."""
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        x, n = _units(group["vector"]), len(group)
        weight, node = group["copies"].to_numpy(dtype=float), group["node"].to_numpy()
        core, here, side = group["core"].to_numpy(), group["leaf"].iloc[0], group["side"].to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        apart = len(right) > 0
        right = right if apart else left
        # Earlier leaves of each row, and the columns of the vectors in each of them.
        leaf, owner = np.concatenate(group["leaves"].tolist()), np.repeat(np.arange(n), group["leaves"].map(len).to_numpy())
        owner, leaf = owner[leaf < here], leaf[leaf < here]
        earlier, place = np.unique(leaf, return_inverse=True)
        first = np.searchsorted(owner, np.arange(n + 1))
        column = np.full(n, -1)
        column[right] = np.arange(len(right))
        inside = np.flatnonzero(column[owner] >= 0)
        inside = inside[np.argsort(place[inside], kind="stable")]
        members, ends = column[owner[inside]], np.searchsorted(place[inside], np.arange(len(earlier) + 1))
        labels, links = np.arange(n), np.zeros(n)
        for a in range(0, len(left), 512):
            rows = left[a:a + 512]
            close = x[rows] @ x[right].T >= cosine
            if not apart:
                close[np.arange(len(rows)), np.arange(a, a + len(rows))] = False
            for i in np.flatnonzero(close.any(axis=1)):
                others = right[close[i]]
                if (labels[others] != labels[rows[i]]).any():
                    join_labels(labels, rows[i], others)
            counted = close & ((core[rows, None] != core[None, right]) | (core[rows, None] < 0))
            for i in np.flatnonzero(counted.any(axis=1)):
                for k in place[first[rows[i]]:first[rows[i] + 1]]:
                    counted[i, members[ends[k]:ends[k + 1]]] = False
            links[rows] += counted @ weight[right]
            if apart:
                links[right] += weight[rows] @ counted
        told = np.flatnonzero((links > 0) | (labels != np.arange(n)))
        return pd.DataFrame({"node": node[told], "links": links[told].astype(np.int64), "head": node[labels[told]]})

    return link


def _block_pairs(leaves: DataFrame, large: DataFrame, points: DataFrame, block_rows: int) -> DataFrame:
    """Deals the vectors of ``large`` leaves into blocks: ``node``, ``leaf``,
    ``task`` (a pair of blocks to compare) and ``side`` (its first or second).

    Vectors of one centre, and those that share an earlier large leaf, have
    blocks of their own, as the links among them are counted elsewhere.
    """
    inside = salted_join(leaves, large, ["leaf"]).select("node", "leaf")
    before = inside.groupBy("node").agg(F.min("leaf").alias("before"))
    kind = ["leaf", "core", "before"]
    inside = inside.join(before, "node").join(points.select("node", "core"), "node").select(
        "node", "leaf", "core", F.when(F.col("before") < F.col("leaf"), F.col("before")).otherwise(F.col("leaf")).alias("before"))
    counts = inside.groupBy(kind).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    blocks = counts.select(*kind, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    a, b = (blocks.select("leaf", F.struct("core", "before", "block").alias(x)) for x in "ab")
    pairs = a.join(b, "leaf").where("a <= b and (a.core <> b.core or a.core < 0) and (a.before <> b.before or a.before = leaf)")
    pairs = pairs.withColumn("task", F.xxhash64("leaf", "a", "b"))
    sides = pairs.select("leaf", "a.*", "task", F.lit(0).alias("side")).union(
        pairs.where("a <> b").select("leaf", "b.*", "task", F.lit(1).alias("side")))
    return (salted_join(inside, counts, kind).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .join(sides, [*kind, "block"]).select("node", "leaf", "task", "side"))


def _assign(points: DataFrame, trees: int, depth: int, overlap: float, leaf_rows: int, most_sample: int,
            seed: int, cosine: float = 2.0, centres: dict[int, np.ndarray] | None = None) -> DataFrame:
    """The leaves of each vector in all trees. The first levels are fitted on a
    sample of all vectors; leaves that stay too large are split again, each on a
    sample of its own, until none is. Only leaves that are mostly vectors at
    ``cosine`` of each other stay whole; no vectors are at more than 1."""
    centres = centres or {}
    spark, n = points.sparkSession, points.count()
    drawn = points.select("vector", "dims").sample(min(1.0, 1.2 * most_sample / max(1, n)), seed).limit(most_sample).toPandas()
    models = {}
    levels = min(depth, math.ceil(split_levels(n, leaf_rows, overlap)))
    for dims, group in drawn.groupby("dims"):
        x = _units(group["vector"])
        crowded = crowds(x, centres.get(dims, x[:0]), cosine)
        for tree in range(trees):
            models[dims, tree] = fit_splits(x @ directions(dims, tree, levels, seed), overlap, crowded)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, group in batch.groupby("dims"):
                x, node = _units(group["vector"]), group["node"].to_numpy()
                for tree in range(trees):
                    splits = models.get((dims, tree), np.zeros((2 ** levels - 1, 2)))
                    rows, leaf = route(x @ directions(dims, tree, levels, seed), splits)
                    yield pd.DataFrame({"node": node[rows], "tree": tree, "level": levels,
                                        "leaf": [f"{dims}.{tree}.{i}" for i in leaf]})

    shape = "node long, tree int, level int, leaf string"
    done, now = None, materialize(spark, points.select("node", "vector", "dims").mapInPandas(first, shape), "leaves")
    while True:
        counts = now.groupBy("leaf").agg(F.count("*").alias("rows"), F.max("level").alias("at"))
        large = materialize(spark, counts.where((F.col("rows") > 4 * leaf_rows) & (F.col("at") < 60)), "large")
        if large.isEmpty():
            return now if done is None else done.union(now)
        small = now.join(large, "leaf", "left_anti").select(*now.columns)
        done = small if done is None else done.union(small)
        rest = now.join(large, "leaf").join(points.select("node", "vector", "dims"), "node")
        step = 4

        def fit(group: pd.DataFrame) -> pd.DataFrame:
            tree, level, dims = int(group["tree"].iloc[0]), int(group["level"].iloc[0]), int(group["dims"].iloc[0])
            x = _units(group["vector"])
            made = fit_splits(x @ directions(dims, tree, level + step, seed)[:, level:], overlap,
                              crowds(x, centres.get(dims, x[:0]), cosine))
            return pd.DataFrame({"leaf": [group["leaf"].iloc[0]], "splits": [made.ravel().tolist()]})

        def deeper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for leaf, group in batch.groupby("leaf"):
                    tree, level, dims = int(group["tree"].iloc[0]), int(group["level"].iloc[0]), int(group["dims"].iloc[0])
                    shadow = _units(group["vector"]) @ directions(dims, tree, level + step, seed)[:, level:]
                    rows, to = route(shadow, np.array(group["splits"].iloc[0]).reshape(-1, 2))
                    yield pd.DataFrame({"node": group["node"].to_numpy()[rows], "tree": tree, "level": level + step,
                                        "leaf": [f"{leaf}.{i}" for i in to]})

        sampled = rest.where(F.rand(seed) < F.lit(2000) / F.col("rows"))
        splits = materialize(spark, sampled.groupBy("leaf").applyInPandas(fit, "leaf string, splits array<double>"), "splits")
        whole = F.col("splits")[0] == float("inf")
        done = done.union(now.join(splits.where(whole), "leaf", "left_semi").select(*now.columns))
        splits = splits.where(~whole)
        now = materialize(spark, rest.join(splits, "leaf").mapInPandas(deeper, shape), "leaves")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, finite, not all zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, trees: int | None = None, leaf_rows: int = 1000, overlap: float = 0.06,
                 most_sample: int = 20_000, seed: int = 17, recall: float = 0.99) -> DataFrame:
    """One row per vector with its links to vectors at ``cosine`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable by links) and ``kept`` (true
    for the one row of a group that stands for it, the smallest id).

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, empty, all zero or hold null or non-finite numbers
    link with nothing, as do vectors of different lengths. Equal vectors link;
    they are compared once. Rows that repeat a vec_id are vectors of their own.
    Null ids come last: a group of null ids only has a null component_id. An
    empty table gives no rows.

    Splits are learnt on at most ``most_sample`` vectors, and every vector is
    put into leaves of about ``leaf_rows``. No pair below ``cosine`` links; a
    pair above it is missed only if every tree separates it. Larger tables have
    deeper trees, so unless ``trees`` is given there are 8, or as many more as
    finding a share ``recall`` of the pairs at exactly ``cosine`` takes.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = materialize(spark, vectors.select(
        "vec_id", F.when(usable(F.col("embedding")), F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)))
        .alias("vector"), F.monotonically_increasing_id().alias("row_id")), "vectors")
    first = F.struct(F.col("vec_id").isNull().alias("unknown"), "vec_id", "row_id")
    points = (rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min(first).alias("first"))
              .withColumn("node", F.monotonically_increasing_id()).withColumn("dims", F.size("vector")))
    points = materialize(spark, points, "points")
    n = points.count()
    trees = trees or max(8, trees_for(n, cosine, leaf_rows, overlap, recall))

    # Centres of the largest groups.
    drawn = points.select("vector", "dims").sample(min(1.0, 1.2 * most_sample / max(1, n)), seed).limit(most_sample).toPandas()
    least = max(20, int(len(drawn) * leaf_rows / 4 / max(1, n)))
    centres = {d: dense_centres(_units(g["vector"]), cosine, least) for d, g in drawn.groupby("dims")}

    @F.pandas_udf("int")
    def core_of(values: pd.Series) -> pd.Series:
        found = np.full(len(values), -1)
        sizes = values.map(len)
        for at, (dims, centre) in enumerate(centres.items()):
            mine = np.flatnonzero(sizes == dims)
            if len(mine) and len(centre):
                core = near_centre(_units(values.iloc[mine]), centre, cosine)
                found[mine] = np.where(core >= 0, core + at * 1_000_000, -1)
        return pd.Series(found)

    points = materialize(spark, points.withColumn("core", core_of("vector")), "cores")
    cores = points.where("core >= 0").groupBy("core").agg(F.sum("copies").alias("size"), F.min("node").alias("head"))

    leaves = _assign(points, trees, 10, overlap, leaf_rows, most_sample, seed, cosine, centres)
    leaves = materialize(spark, leaves.select("node", F.xxhash64("leaf").alias("leaf")), "assigned")
    large = materialize(spark, leaves.groupBy("leaf").agg(F.count("*").alias("rows")).where(F.col("rows") > 4 * leaf_rows), "crowded")
    tasks = salted_join(leaves, large, ["leaf"], how="left_anti").select("node", "leaf", F.col("leaf").alias("task"), F.lit(0).alias("side"))
    if not large.isEmpty():
        tasks = tasks.union(_block_pairs(leaves, large, points, 4 * leaf_rows))
    of_node = leaves.groupBy("node").agg(F.array_sort(F.collect_set("leaf")).alias("leaves"))
    spread = points.join(of_node, "node").select("node", "vector", "copies", "core", "leaves").join(tasks, "node")
    told = materialize(spark, spread.groupBy("task").applyInPandas(_leaf_links(cosine), "node long, links long, head long"), "links")

    edges = told.select(F.col("node").alias("a"), F.col("head").alias("b")).union(
        points.join(F.broadcast(cores), "core").select("node", "head"))
    groups = connected_components(edges)
    counts = told.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (points.join(groups, "node", "left").join(counts, "node", "left").join(F.broadcast(cores.select("core", "size")), "core", "left")
                .select("vector", "first", F.coalesce("component", "node").alias("component"),
                        (F.coalesce("links", F.lit(0)) + F.coalesce("size", "copies") - 1).alias("n_links")))
    heads = labelled.groupBy("component").agg(F.min("first").alias("head"))
    found = labelled.join(heads, "component").select("vector", "n_links", "head")
    linked = rows.where("vector is not null").join(found, "vector").select(
        "vec_id", "n_links", F.col("head.vec_id").alias("component_id"), (F.col("row_id") == F.col("head.row_id")).alias("kept"))
    alone = rows.where("vector is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return linked.union(alone)
