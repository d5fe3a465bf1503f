"""Joins that stay balanced when one key is hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of the small side per key, and so the split of a hot key.
DEFAULT_SALTS = 32

# A key with more rows than this is hot.
HOT_ROWS = 10_000


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], salts: int = DEFAULT_SALTS,
                how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a key may hold a large share of ``big``.

    Each big row gets a salt from a hash of its own content (deterministic, so
    a recomputed task salts its rows the same way); each small row is copied
    once per salt. A hot key is then spread over ``salts`` tasks, at the cost
    of ``salts`` copies of the small side. ``salts`` is rounded up to a power
    of two.

    Every row of ``small`` is copied, which the planner leaves out of its size
    when it decides on a broadcast: use this where ``small`` is a short list of
    keys, and ``hot_key_join`` where it is a table that grows with the data.

    The salt is the low bits of the hash (a bitwise AND), which can never be
    NULL, so the optimizer infers no ``IS NOT NULL`` filter on it; such a
    filter would be pushed below the projection and evaluate every column
    the hash reads a second time.
    """
    width = 1 << max(0, int(salts) - 1).bit_length()
    salt = (F.xxhash64(*[F.col(c) for c in big.columns]).bitwiseAND(F.lit(width - 1))).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")


def hot_key_join(big: DataFrame, other: DataFrame, keys: Sequence[str], salts: int = DEFAULT_SALTS,
                 hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner equi-join of two large tables on ``keys``, of which a few may hold
    a large share of ``big``.

    Keys with more than ``hot_rows`` rows in ``big`` are counted first. Only
    their rows get a salt, as in ``salted_join``, and only their rows of
    ``other`` are copied; all other rows move once.

    Both sides are always shuffled, never broadcast: the planner counts an
    array column as a single entry, so a table of long arrays looks small
    enough for the driver when it is not.
    """
    width = 1 << max(0, int(salts) - 1).bit_length()
    # At most one key for every ``hot_rows`` rows, so small enough to broadcast.
    hot = F.broadcast(big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
                      .select(*keys, F.lit(width - 1).cast("long").alias("_last")))
    salt = F.coalesce(F.when(F.col("_last").isNotNull(), F.xxhash64(*big.columns).bitwiseAND(F.col("_last"))), F.lit(0))
    salted_big = big.join(hot, [*keys], "left").withColumn("_salt", salt).drop("_last")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_last", F.lit(0))))
    salted_other = other.join(hot, [*keys], "left").withColumn("_salt", copies).drop("_last")
    return salted_big.join(salted_other.hint("merge"), [*keys, "_salt"]).drop("_salt")
