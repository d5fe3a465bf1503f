"""Distributed 0-based row numbers in a total order.

A global ``row_number()`` with no partition runs in one task. Instead the
rows are range-partitioned on the whole order key: Spark samples the key to
pick partition boundaries, so partitions are contiguous slices of the order
of even size, however the values cluster (one length holding a third of all
examples is split like any other range). Each partition is sorted on its
own; ``monotonically_increasing_id`` then counts rows in sorted order inside
each partition. The ranged rows are written once to the shared work folder,
so the partition ids seen by the count and by the final join are the same
rows even if a task is recomputed after a lost executor.

Rows are counted per partition (a table of at most one row per partition and
group), a running sum over that small table gives each partition's offset,
and the rank is the offset plus the row's place inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnaspark.session import materialize

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_rows(df: DataFrame, order: Sequence[Column | str], name: str = "idx", total: str | None = None,
              only: Sequence[int] | None = None, partition: Sequence[str] = (),
              slices: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row by ``order`` (ascending,
    NULLs first; the order must be unique), restarting at 0 in each group of
    the ``partition`` columns.

    ``total`` adds the row count of the row's group. ``only`` keeps just the
    rows at those ranks, and reads only the partitions that hold them.
    ``slices`` is the number of range partitions (default: the session's
    shuffle partitions).
    """
    spark = df.sparkSession
    keys = [*[F.col(p) for p in partition], *[_as_column(o) for o in order]]
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .select("*", F.spark_partition_id().alias("_rank_part"),
                      F.monotonically_increasing_id().alias("_rank_mono")))
    stored = materialize(spark, ranged, "ranked-rows")
    within = F.col("_rank_mono") - F.shiftleft(F.col("_rank_part").cast("bigint"), _PARTITION_SHIFT)
    stored = stored.withColumn("_rank_within", within)

    # Per group and partition: rows, and where the group starts inside the
    # partition (a partition may hold the end of one group and the start of
    # the next).
    counts = stored.groupBy(*partition, "_rank_part").agg(
        F.count(F.lit(1)).alias("_rank_n"), F.min("_rank_within").alias("_rank_start"))
    # With no group columns these windows run in one task, over the count
    # table only: one row per range partition, never the data.
    before = Window.partitionBy(*partition).orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *partition, "_rank_part", "_rank_n", "_rank_start",
        F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).cast("bigint").alias("_rank_offset"),
        F.sum("_rank_n").over(Window.partitionBy(*partition)).cast("bigint").alias("_rank_total"),
    )
    if only is not None:
        wanted = sorted(set(int(i) for i in only))
        if not wanted:
            return df.select("*", F.lit(None).cast("bigint").alias(name)).where(F.lit(False))
        hit = F.exists(F.array(*[F.lit(i).cast("bigint") for i in wanted]),
                       lambda i: (i >= F.col("_rank_offset")) & (i < F.col("_rank_offset") + F.col("_rank_n")))
        offsets = offsets.where(hit)
    # Offsets are keyed under new names, so the join of two tables derived
    # from the same rows has no ambiguous columns.
    join_keys = [*partition, "_rank_part"]
    renamed = offsets.select(*[F.col(k).alias(f"_rank_key{i}") for i, k in enumerate(join_keys)],
                             "_rank_n", "_rank_start", "_rank_offset", "_rank_total")
    cond = [F.col(k).eqNullSafe(F.col(f"_rank_key{i}")) for i, k in enumerate(join_keys)]
    joined = stored.join(renamed, cond, "inner")
    rank = (F.col("_rank_offset") + F.col("_rank_within") - F.col("_rank_start")).cast("bigint")
    ranked = joined.withColumn(name, rank)
    if only is not None:
        ranked = ranked.where(F.col(name).isin(*wanted))
    keep = [*df.columns, name]
    if total:
        ranked = ranked.withColumn(total, F.col("_rank_total"))
        keep.append(total)
    return ranked.select(*keep)
