"""Training batches: consecutive fixed-size batches in length order, padded
features and targets, and masks.

The batch of an example is ``idx div batch_size`` where ``idx`` is its global
rank by (length, sequence_id). Ranks come from ``rank_rows`` over range
partitions of (length, sequence_id), so no step puts all examples, or all
examples of one common length, in one task. Padding is
array arithmetic on each row once the batch's longest length is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rnaspark.functions.arrays import (
    PAD_VALUE,
    fill_targets,
    one_hot_tokens,
    pad_rows,
    pad_values,
    padding_mask,
    purine_pyrimidine,
    real_mask,
)
from rnaspark.functions.codes import NUCLEOTIDE_CODES
from rnaspark.operators.examples import reactivity_column, split_column, token_count
from rnaspark.operators.ranking import rank_rows
from rnaspark.operators.structures import LEADER

# Experiment of each channel of two-channel targets.
CHANNELS = ("DMS_MaP", "2A3_MaP")


def rank_by_length(examples: DataFrame, name: str = "idx", extra_order: tuple[str, ...] = (),
                   total: str | None = None, only=None) -> DataFrame:
    """0-based rank by (length, sequence_id, *extra_order)."""
    return rank_rows(examples, ["length", "sequence_id", *extra_order], name=name, total=total, only=only)


def assign_batches(examples: DataFrame, batch_size: int = 16, min_length: int = 15) -> DataFrame:
    """Consecutive batches of ``batch_size`` examples longer than ``min_length``.

    Keeps the example columns and adds ``idx``, ``batch_id``, ``batch_rows``
    and ``batch_max_length``.
    """
    usable = examples.where(F.col("length") > min_length)
    ranked = rank_by_length(usable, total="_n")
    with_batch = ranked.withColumn("batch_id", F.floor(F.col("idx") / F.lit(batch_size)).cast("bigint"))
    # Rows of a batch: full batches hold batch_size, the last holds the remainder.
    rows = F.least(F.lit(batch_size).cast("bigint"), F.col("_n") - F.col("batch_id") * batch_size)
    by_batch = Window.partitionBy("batch_id")
    return with_batch.select(
        *examples.columns, "idx", "batch_id",
        rows.cast("int").alias("batch_rows"),
        F.max("length").over(by_batch).cast("int").alias("batch_max_length"),
    )


def batched_examples(stored: DataFrame, batch_size: int = 16, min_length: int = 15) -> DataFrame:
    """Examples of one experiment and split with their batches.

    Only keys and lengths are ranked; tokens and reactivities join them
    afterwards. ``stored`` is read twice, so it should be a written table.
    """
    keys = assign_batches(stored.select("sequence_id", "length"), batch_size, min_length)
    same = F.col("e.sequence_id").eqNullSafe(F.col("k.sequence_id"))
    return stored.alias("e").join(keys.alias("k"), same).select("e.*", "k.batch_id", "k.batch_rows", "k.batch_max_length")


def pad_batch(batched: DataFrame, pairing_slots: int = 5) -> DataFrame:
    """Right-pad features and targets of batched examples to the batch's
    longest example; ``mask`` marks real positions."""
    width = len(NUCLEOTIDE_CODES) + pairing_slots
    features = pad_rows(one_hot_tokens("tokens", pairing_slots), width, "batch_max_length", PAD_VALUE)
    target = pad_values("reactivity", "batch_max_length", PAD_VALUE)
    return batched.select(
        "sequence_id", "batch_id",
        features.alias("features"),
        target.alias("target"),
        fill_targets(target).alias("filled_target"),
        real_mask("length", "batch_max_length").alias("mask"),
    )


def two_channel_rows(joined: DataFrame, min_length: int = 15) -> DataFrame:
    """One row per ``sequence_id`` and ``sequence`` of joined profiles longer than
    ``min_length``: its split, length and a reactivity array per channel, NULL
    where the sequence has no profile of that experiment."""
    of = lambda experiment: F.max(F.when(F.col("experiment_type") == experiment, F.col("values")))
    usable = joined.where(token_count() > min_length).withColumn("values", reactivity_column())
    return usable.groupBy("sequence_id", "sequence").agg(*[of(e).alias(f"channel_{i}") for i, e in enumerate(CHANNELS)]).select(
        "*", split_column().alias("split"), token_count().alias("length"))


def two_channel_batches(stored: DataFrame, batch_size: int = 16) -> DataFrame:
    """Padded batches of ``two_channel_rows``, numbered within each split by
    length, ``sequence_id`` and ``sequence``: purine and pyrimidine channels as
    features, both experiments as target, and masks read from the padded values,
    so positions without both measurements are masked like padding.

    Only keys are ranked; ``stored`` is read twice, so it should be a written table.
    """
    keys = rank_rows(stored.select("split", "length", "sequence_id", "sequence"), ["length", "sequence_id", "sequence"],
                     partition=("split",))
    keys = keys.withColumn("batch_id", F.floor(F.col("idx") / F.lit(batch_size)).cast("bigint"))
    keys = keys.select("sequence_id", "sequence", "batch_id", F.max("length").over(Window.partitionBy("split", "batch_id")).alias("width"))
    missing = F.array_repeat(F.lit(None).cast("float"), F.col("length"))
    target = F.zip_with(*[F.coalesce(f"channel_{i}", missing) for i in range(len(CHANNELS))], lambda a, b: F.array(a, b))
    features = F.slice(purine_pyrimidine("sequence"), F.lit(LEADER + 1), F.col("length"))
    padded = stored.join(keys, ["sequence_id", "sequence"]).select(
        "split", "batch_id", "sequence_id", "sequence", "length", pad_rows(features, 2, "width").alias("features"),
        pad_rows(target, 2, "width").alias("target"))
    return padded.select("*", padding_mask("features").alias("src_mask"), padding_mask("target").alias("tgt_mask"))


def attention_mask(examples: DataFrame) -> DataFrame:
    """Per example, ``length`` ones: the attention input paired with features."""
    return examples.select("sequence_id", "experiment_type",
                           F.array_repeat(F.lit(1.0).cast("double"), F.col("length")).alias("mask"))


def one_hot_features(examples: DataFrame, pairing_slots: int = 5, literal: bool = False) -> DataFrame:
    return examples.select("sequence_id", "experiment_type",
                           one_hot_tokens("tokens", pairing_slots, literal).alias("features"))
