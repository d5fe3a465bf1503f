"""Reproducible splits and orders of examples.

Every split and order depends only on a seed and the keys, so it is the same
in both experiments, for any row order, partitioning or repeated rows.
Global ranks use ``rank_rows`` (range partitions of the order key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnaspark.functions.hashing import hash_bucket, seeded_md5, train_or_val
from rnaspark.operators.ranking import rank_rows


def split_assignment(profiles: DataFrame, seed: int = 1357, train_percent: int = 80) -> DataFrame:
    """One row per distinct ``sequence_id``: its hash bucket and split."""
    ids = profiles.select("sequence_id").distinct()
    bucket = hash_bucket(seed, "sequence_id")
    return ids.select("sequence_id", bucket.alias("bucket"),
                      train_or_val(bucket, train_percent).alias("split"))


def split_exact(examples: DataFrame, seed: int = 42, val_fraction: float = 0.2) -> DataFrame:
    """Exactly ``floor(val_fraction * n)`` examples go to validation, chosen by
    rank in seeded-hash order."""
    keyed = examples.select("sequence_id", seeded_md5(seed, "sequence_id").alias("_order_key"))
    ranked = rank_rows(keyed, ["_order_key", "sequence_id"], name="idx", total="_n")
    n_val = F.floor(F.col("_n") * F.lit(val_fraction)).cast("bigint")
    return ranked.select(
        "sequence_id", "idx",
        F.when(F.col("idx") < F.col("_n") - n_val, F.lit("train")).otherwise(F.lit("val")).alias("split"))


def shuffle_examples(examples: DataFrame, seed: int = 1357, epochs: int = 3) -> DataFrame:
    """A fresh seeded permutation of the examples for each epoch."""
    per_epoch = examples.select(
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), "sequence_id").withColumn(
        "epoch", F.col("epoch").cast("int"))
    keyed = per_epoch.withColumn("_order_key", seeded_md5(seed, "epoch", "sequence_id"))
    ranked = rank_rows(keyed, ["_order_key", "sequence_id"], name="idx", partition=["epoch"])
    return ranked.select("epoch", "sequence_id", "idx")
