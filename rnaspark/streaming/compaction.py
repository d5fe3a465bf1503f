"""Merging the pieces of a kept table level by level.

A table that grows by small pieces (versions or batches) gets slower to read
with each. As soon as ``FAN_IN`` pieces of about one size exist, they are merged
into a larger one, so a reader never opens more than a few pieces of each size
and every row is rewritten once per level. Merged pieces are left in place:
the log ``_compacted`` tells readers what stands for what.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.session import path_exists

COMPACTED = "_compacted"
FAN_IN = 8


def live_pieces(spark: SparkSession, table: str, pieces: Iterable[str]) -> dict[str, frozenset[str]]:
    """Fewest folders that hold the given pieces, each with the pieces in it. A
    merge counts only while all pieces that went into it are still current."""
    left, live = set(pieces), {}
    log = f"{table.rstrip('/')}/{COMPACTED}/log"
    merges = spark.read.parquet(log).collect() if path_exists(spark, log) else []
    for merge in sorted(merges, key=lambda m: (-len(m["pieces"]), m["folder"])):
        if left.issuperset(merge["pieces"]):
            live[merge["folder"]] = frozenset(merge["pieces"])
            left.difference_update(merge["pieces"])
    return live | {piece: frozenset([piece]) for piece in left}


def compact(spark: SparkSession, table: str, pieces: Iterable[str], merge: Callable[[list[str]], DataFrame],
            fan_in: int = FAN_IN) -> None:
    """Merges pieces of one level once there are ``fan_in`` of them, then those of
    the next. ``merge`` gives the rows of some folders of the table as one. A stop
    before a merge is logged leaves the table as it was."""
    pieces = set(pieces)
    while True:
        levels: dict[int, list[str]] = {}
        for folder, held in live_pieces(spark, table, pieces).items():
            level = 0
            while fan_in ** (level + 1) <= len(held):
                level += 1
            levels.setdefault(level, []).append(folder)
        due = next((sorted(folders) for _, folders in sorted(levels.items()) if len(folders) >= fan_in), None)
        if due is None:
            return
        live = live_pieces(spark, table, pieces)
        folder = f"{COMPACTED}/rows-{uuid.uuid4().hex}"
        merge(due).write.parquet(f"{table.rstrip('/')}/{folder}")
        held = sorted(set().union(*[live[f] for f in due]))
        spark.createDataFrame([(folder, held)], "folder string, pieces array<string>").coalesce(1).write.mode(
            "append").parquet(f"{table.rstrip('/')}/{COMPACTED}/log")
