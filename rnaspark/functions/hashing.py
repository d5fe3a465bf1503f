"""Seeded hashes for reproducible splits and orders.

Membership and order depend only on the seed and the key, never on row order,
partitioning or repeated rows, unlike ``randomSplit`` or ``rand``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int | str, *parts: Column | str) -> Column:
    """Lower-case hex md5 of ``seed:part1:part2...``."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def hash_bucket(seed: int | str, key: Column | str, modulus: int = 100) -> Column:
    """First 8 hex digits of ``md5(seed:key)`` read as an unsigned number, mod ``modulus``."""
    digits = F.substring(seeded_md5(seed, key), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def train_or_val(bucket: Column, train_percent: int = 80) -> Column:
    """``train`` when the bucket is below ``train_percent``, else ``val``."""
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("val"))
