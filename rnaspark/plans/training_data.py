"""Jobs over prepared examples: loading, splits, orders, batches, features
and the length and reactivity statistics.

Each job takes a session and a data folder and returns a DataFrame. Jobs over
examples prepare them from the folder's tables unless ``store`` names a folder
of stored examples; then they read that alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.functions.arrays import sinusoid_features
from rnaspark.operators import batches as bt
from rnaspark.operators import splits as sp
from rnaspark.operators import stats
from rnaspark.operators.examples import MIN_TRAINING_LENGTH, joined_profiles
from rnaspark.operators.profiles import kept_profiles
from rnaspark.plans.preparation import examples, load_profiles, load_structures, residues, store_examples
from rnaspark.session import materialize, work_path
from rnaspark.sources.examples_store import read_examples, read_rows_at, write_ordered_examples


def stored_training_examples(spark: SparkSession, data_dir: str, experiment: str = "2A3_MaP",
                             split: str = "train", store: str | None = None) -> DataFrame:
    """Stored examples of one experiment and split longer than 15 tokens.
    The read touches only that partition folder of the stored table."""
    path = store or store_examples(spark, data_dir)
    stored = read_examples(spark, path, experiment=experiment, split=split)
    return stored.where(F.col("length") > MIN_TRAINING_LENGTH)


def load_training_set(spark: SparkSession, data_dir: str, experiment: str = "2A3_MaP",
                      split: str = "train", store: str | None = None) -> DataFrame:
    """Stored examples of one experiment and split longer than 15 tokens,
    ranked by length then sequence_id. Only that partition is read."""
    usable = stored_training_examples(spark, data_dir, experiment, split, store)
    ranked = bt.rank_by_length(usable, name="rank")
    return ranked.select("sequence_id", "length", "rank", "tokens", "reactivity")


def split_assignment(spark: SparkSession, data_dir: str, seed: int = 1357) -> DataFrame:
    return sp.split_assignment(load_profiles(spark, data_dir), seed)


def split_exact(spark: SparkSession, data_dir: str, experiment: str = "2A3_MaP", seed: int = 42, store: str | None = None) -> DataFrame:
    ex = examples(spark, data_dir, store).where(F.col("experiment_type") == experiment)
    return sp.split_exact(ex, seed)


def shuffle_examples(spark: SparkSession, data_dir: str, experiment: str = "2A3_MaP",
                     seed: int = 1357, epochs: int = 3, store: str | None = None) -> DataFrame:
    ex = examples(spark, data_dir, store).where(
        (F.col("experiment_type") == experiment) & (F.col("split") == "val"))
    return sp.shuffle_examples(ex, seed, epochs)


def order_examples(spark: SparkSession, data_dir: str, out_path: str | None = None, store: str | None = None) -> str:
    """Writes the examples in length order with an index by row number, for
    ``rows_at``. Returns the path."""
    out = out_path or work_path(spark, "ordered-examples")
    write_ordered_examples(read_examples(spark, store or store_examples(spark, data_dir)), out)
    return out


def rows_at(spark: SparkSession, data_dir: str, indices: Sequence[int] = (0, 1, 2, 100), store: str | None = None,
            ordered: str | None = None) -> DataFrame:
    """Examples of both experiments at the requested 0-based ranks by
    (length, sequence_id, experiment_type); missing ranks give nothing.
    ``ordered`` names the examples that ``order_examples`` wrote; of those only the
    files that hold the ranks are opened."""
    found = read_rows_at(spark, ordered or order_examples(spark, data_dir, store=store), indices)
    return found.select("idx", "sequence_id", "experiment_type", "length", "tokens")


def preview_examples(spark: SparkSession, data_dir: str, n: int = 20, store: str | None = None) -> DataFrame:
    """First ``n`` examples by (length, sequence_id, experiment_type): a
    per-task top-n, then a merge of those few rows."""
    return (examples(spark, data_dir, store)
            .orderBy("length", "sequence_id", "experiment_type").limit(n)
            .select("sequence_id", "experiment_type", "length", "split", "reactivity"))


def _training_examples(spark: SparkSession, data_dir: str, experiment: str, split: str, store: str | None = None) -> DataFrame:
    return examples(spark, data_dir, store).where(
        (F.col("experiment_type") == experiment) & (F.col("split") == split))


def assign_batches(spark: SparkSession, data_dir: str, experiment: str = "2A3_MaP", split: str = "train",
                   batch_size: int = 16, store: str | None = None) -> DataFrame:
    # Ranking writes its rows once, so it gets no more than the result needs.
    narrow = _training_examples(spark, data_dir, experiment, split, store).select("sequence_id", "length")
    batched = bt.assign_batches(narrow, batch_size)
    return batched.select("sequence_id", "idx", "batch_id", "batch_rows", "batch_max_length")


def pad_batch(spark: SparkSession, data_dir: str, experiment: str = "2A3_MaP", split: str = "train",
              batch_size: int = 16, store: str | None = None) -> DataFrame:
    stored = _training_examples(spark, data_dir, experiment, split, store)
    if not store:
        stored = materialize(spark, stored, "examples-to-pad")
    return bt.pad_batch(bt.batched_examples(stored, batch_size))


def two_channel_batches(spark: SparkSession, data_dir: str, batch_size: int = 16, out_path: str | None = None) -> DataFrame:
    """Padded batches with both experiments side by side, written to ``out_path``
    partitioned by split and returned as read back."""
    joined = joined_profiles(load_profiles(spark, data_dir), load_structures(spark, data_dir))
    rows = materialize(spark, bt.two_channel_rows(joined, MIN_TRAINING_LENGTH), "two-channel-rows")
    batches, out = bt.two_channel_batches(rows, batch_size), out_path or work_path(spark, "two-channel-batches")
    batches.write.partitionBy("split").parquet(out)
    return spark.read.schema(batches.schema).parquet(out).select(batches.columns)


def one_hot_tokens(spark: SparkSession, data_dir: str, pairing_slots: int = 5,
                   literal: bool = False, store: str | None = None) -> DataFrame:
    """Nine floats per token (four base slots, five pairing slots);
    ``literal=True`` gives the original, shifted base slots."""
    return bt.one_hot_features(examples(spark, data_dir, store), pairing_slots, literal)


def attention_mask(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return bt.attention_mask(examples(spark, data_dir, store))


def position_features(spark: SparkSession, data_dir: str, d: int = 8) -> DataFrame:
    return residues(spark, data_dir).select(
        "sequence_id", "experiment_type", "position", sinusoid_features("position", d).alias("features"))


def length_histogram(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return stats.length_histogram(examples(spark, data_dir, store))


def max_length(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return stats.max_length(examples(spark, data_dir, store))


def compare_lengths(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return stats.compare_lengths(examples(spark, data_dir, store))


def count_examples(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return stats.count_examples(examples(spark, data_dir, store))


def reactivity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.reactivity_quartiles(residues(spark, data_dir))


def outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.outlier_fence(residues(spark, data_dir))


def approx_reactivity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quartiles(residues(spark, data_dir))


def reactivity_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.reactivity_by_context(residues(spark, data_dir))


def position_reactivity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.position_profile(kept_profiles(load_profiles(spark, data_dir)))


def experiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sequence kept in both experiments: shared measured positions and
    the correlation of the two reactivity profiles."""
    return stats.experiment_agreement(kept_profiles(load_profiles(spark, data_dir)))


def replicate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of replicate measurements per position (passing rows of the
    accepted experiments, exact repeats counted once)."""
    from rnaspark.operators.profiles import filter_experiments, filter_quality, pack_profiles

    raw = load_profiles(spark, data_dir)
    packed = pack_profiles(filter_quality(filter_experiments(raw)),
                           keep=("sequence_id", "sequence", "experiment_type", "dataset_name", "SN_filter"))
    return stats.replicate_spread(packed)
