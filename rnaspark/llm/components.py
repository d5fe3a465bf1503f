"""Connected components of a link table, and of the links inside one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnaspark.session import materialize


def join_labels(labels: np.ndarray, row: int, others: np.ndarray) -> None:
    """Merge the groups of ``row`` and ``others`` in place, keeping the smallest label."""
    found = np.unique(labels[others])
    mine = labels[row]
    smallest = min(mine, found[0])
    for label in {*found.tolist(), int(mine)} - {int(smallest)}:
        labels[labels == label] = smallest


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that reaches a smaller one.

    ``edges`` holds two long columns ``a`` and ``b``; loops, repeated and
    reversed links are allowed, links with a null end are ignored. Returns
    ``node`` and ``component``; a node not listed is the smallest of its own.

    Alternates two star operations until nothing changes: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Links
    never multiply, and the smallest neighbour is a partial aggregate, so a
    node with very many links is no single task's work. Every round is written
    to the shared work folder, so a lost executor repeats one round at most.
    """
    spark = edges.sparkSession
    now = materialize(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = _signature(now)
    while before[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # Larger neighbours move to the node's smallest neighbour.
        large = (both.where("v > u").join(nearest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = materialize(spark, large, "links")
        # Smaller neighbours, and the node itself, move to the smallest.
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(nearest.select("u", F.col("m").alias("v"))).distinct())
        now = materialize(spark, small, "links")
        after = _signature(now)
        if after == before:
            break
        before = after
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
