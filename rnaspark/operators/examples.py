"""From measurement rows and structures to aligned examples and residues.

The aligned path keeps the three per-position tracks (base, structure symbol,
reactivity) on the same 1-based position of the untrimmed sequence and cuts
the same leader from all three. Examples are built inside arrays straight
from the joined rows, with no explode-then-regroup shuffle; the residue table
is one ``inline`` over the same arrays.

The literal path reproduces the original preparation as it was written: it
cuts 25 bases but 26 reactivity columns and no structure symbols, compacts
NULL reactivities away, zips to the longest track, drops no failing profile
and fans out repeated structures. Where the original merged every copy of a
``sequence_id`` into one example, it emits one row per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.functions.arrays import chars, clip_negative, clip_negative_array, wide_array
from rnaspark.functions.codes import nucleotide_code, pairing_code
from rnaspark.functions.hashing import hash_bucket, train_or_val
from rnaspark.operators.profiles import (
    drop_error_columns,
    filter_experiments,
    kept_profiles,
)
from rnaspark.operators.joins import hot_key_join
from rnaspark.operators.structures import LEADER, choose_structure, source_rank
from rnaspark.sources.profiles import reactivity_columns

# Seed of the train/validation split and the share that goes to training.
SPLIT_SEED = 1357
TRAIN_PERCENT = 80

# Examples of at most this many tokens are too short to train on.
MIN_TRAINING_LENGTH = 15

EXAMPLE_COLUMNS = ("sequence_id", "experiment_type", "tokens", "reactivity", "length", "split")


def chosen_structures(structures: DataFrame) -> DataFrame:
    """One structure per sequence."""
    return choose_structure(structures, with_candidates=False).select("sequence", "hotknots")


def attach_structure(profiles: DataFrame, structures: DataFrame) -> DataFrame:
    """Inner equi-join of kept profiles to one chosen structure per sequence.

    Both sides hold one row per key before the join, so nothing fans out; the
    structure side grows with the data, so the join strategy is left to the
    planner and adaptive execution (broadcast only when it is measured small).
    """
    return profiles.join(chosen_structures(structures), "sequence", "inner")


def joined_profiles(raw_profiles: DataFrame, structures: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept profiles (accepted experiment, passing, one per key) with their structure."""
    return attach_structure(kept_profiles(raw_profiles, extra=extra), structures)


def token_count(sequence: Column | str = "sequence", leader: int = LEADER) -> Column:
    s = F.col(sequence) if isinstance(sequence, str) else sequence
    return F.greatest(F.length(s) - F.lit(leader), F.lit(0)).cast("int")


def tokens_column(sequence: str = "sequence", hotknots: str = "hotknots", leader: int = LEADER) -> Column:
    """One ``(nucleotide, pairing)`` struct per base after the leader."""
    n = token_count(sequence, leader)
    bases = F.slice(chars(sequence), leader + 1, n)
    symbols = F.slice(chars(hotknots), leader + 1, n)
    tokens = F.zip_with(bases, symbols, lambda b, s: F.struct(
        nucleotide_code(b).alias("nucleotide"), pairing_code(s).alias("pairing")))
    # zip_with pads a shorter structure with NULL; keep exactly n tokens.
    return F.when(n > 0, F.slice(tokens, 1, n)).otherwise(
        F.array().cast("array<struct<nucleotide:int,pairing:int>>"))


def reactivity_column(reactivity: str = "reactivity", sequence: str = "sequence", leader: int = LEADER) -> Column:
    """Clipped reactivity for the positions after the leader."""
    n = token_count(sequence, leader)
    return F.when(n > 0, clip_negative_array(F.slice(F.col(reactivity), leader + 1, n))).otherwise(
        F.array().cast("array<float>"))


def split_column(sequence_id: str = "sequence_id", seed: int = SPLIT_SEED,
                 train_percent: int = TRAIN_PERCENT) -> Column:
    return train_or_val(hash_bucket(seed, sequence_id), train_percent)


def build_examples(joined: DataFrame, leader: int = LEADER, seed: int = SPLIT_SEED,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """One example per joined profile with at least one token."""
    n = token_count("sequence", leader)
    return joined.where(n > 0).select(
        "sequence_id",
        "experiment_type",
        tokens_column("sequence", "hotknots", leader).alias("tokens"),
        reactivity_column("reactivity", "sequence", leader).alias("reactivity"),
        n.alias("length"),
        split_column("sequence_id", seed).alias("split"),
        *extra,
    )


def prepare_examples(raw_profiles: DataFrame, structures: DataFrame, leader: int = LEADER,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Raw wide rows and structures to examples (aligned tracks)."""
    return build_examples(joined_profiles(raw_profiles, structures), leader, seed)


def parse_residues(joined: DataFrame, leader: int = LEADER) -> DataFrame:
    """One encoded row per base position after the leader of each joined profile.

    ``position`` is 1-based in the untrimmed sequence. The three tracks are
    sliced once per row, zipped with their positions and exploded together
    (no shuffle); the symbol codes are then plain projections on the
    exploded rows.
    """
    n = token_count("sequence", leader)
    start = leader + 1
    zipped = F.arrays_zip(
        F.sequence(F.lit(start), F.length("sequence")).alias("position"),
        F.slice(chars("sequence"), start, n).alias("base"),
        F.slice(chars("hotknots"), start, n).alias("symbol"),
        F.slice(F.col("reactivity"), start, n).alias("value"),
    )
    exploded = joined.where(n > 0).select("sequence_id", "experiment_type", F.inline(zipped))
    return exploded.select(
        "sequence_id", "experiment_type",
        F.col("position").cast("int").alias("position"),
        nucleotide_code("base").alias("nucleotide"),
        pairing_code("symbol").alias("pairing"),
        clip_negative(F.col("value")).alias("reactivity"),
    )


def residues_from_tables(raw_profiles: DataFrame, structures: DataFrame, leader: int = LEADER) -> DataFrame:
    return parse_residues(joined_profiles(raw_profiles, structures), leader)


# ---------------------------------------------------------------- literal path

LITERAL_BASE_CUT = 25


def literal_joined(raw_profiles: DataFrame, structures: DataFrame,
                   reactivity_cut: int = LEADER) -> DataFrame:
    """Joined rows as the original preparation built them: accepted experiments
    only, no quality filter, every structure row of a sequence (copies fan
    out), tracks trimmed unevenly and NULL reactivities compacted away."""
    df = drop_error_columns(filter_experiments(raw_profiles))
    cols = [name for pos, name in reactivity_columns(df.columns).items() if pos > reactivity_cut]
    # The original joined the values as text with concat_ws, which skips
    # NULLs (later values shift left), and split the text again; an all-NULL
    # row left one empty string, which casts to one NULL. Dropping the NULLs
    # from the packed floats gives the same values without the text round trip.
    compacted = F.array_compact(wide_array(cols, "float"))
    no_values = F.array(F.lit(None).cast("float"))
    values = F.when(F.size(compacted) > 0, compacted).otherwise(no_values) if cols else no_values
    profiles = df.select(
        "sequence_id", "experiment_type", F.col("sequence").alias("_full_sequence"), values.alias("_values"))
    structures_all = structures.select(
        F.col("sequence").alias("_full_sequence"), "hotknots", source_rank().alias("_rank"))
    # Without the one-row-per-key choice, a replicated construct keeps all its
    # rows here; the join spreads them over many tasks.
    joined = hot_key_join(profiles, structures_all, ["_full_sequence"])
    trimmed_seq = F.expr(f"substring(_full_sequence, {LITERAL_BASE_CUT + 1})")
    return joined.withColumn("_bases", F.split(trimmed_seq, ""))


def parse_residues_literal(raw_profiles: DataFrame, structures: DataFrame) -> DataFrame:
    """Residue rows as the original parsing wrote them; ``position`` is the
    slot number of the zip, since the three tracks disagree."""
    joined = literal_joined(raw_profiles, structures)
    zipped = F.arrays_zip(F.col("_bases").alias("b"), F.col("_values").alias("r"),
                          F.split("hotknots", "").alias("s"))
    exploded = joined.select("sequence_id", "experiment_type",
                             F.posexplode(zipped).alias("_slot", "_t"))
    return exploded.select(
        "sequence_id", "experiment_type",
        (F.col("_slot") + 1).cast("int").alias("position"),
        nucleotide_code(F.col("_t.b")).alias("nucleotide"),
        pairing_code(F.col("_t.s")).alias("pairing"),
        clip_negative(F.col("_t.r")).alias("reactivity"),
    )


def prepare_examples_literal(raw_profiles: DataFrame, structures: DataFrame,
                             seed: int = SPLIT_SEED) -> DataFrame:
    """Examples as originally written, one row per copy.

    The original merged every copy of a ``sequence_id`` (repeated
    measurements, failing profiles, each matching structure row) into one
    example; here each copy is its own row, identified by ``copy`` (a hash of
    the copy's inputs), so the merged example is a key's rows taken in
    ``copy`` order. Tokens keep NULL bases from the uneven zip, and NULL
    reactivities are dropped, so ``tokens`` and ``reactivity`` differ in
    size. One row per copy keeps a key with many repeats from landing in one
    task.
    """
    joined = literal_joined(raw_profiles, structures)
    zipped = F.arrays_zip(F.col("_bases").alias("b"), F.col("_values").alias("r"),
                          F.split("hotknots", "").alias("s"))
    tokens = F.transform(zipped, lambda t: F.struct(nucleotide_code(t["b"]).alias("nucleotide"),
                                                    pairing_code(t["s"]).alias("pairing")))
    reactivity = F.filter(F.transform(zipped, lambda t: clip_negative(t["r"])), lambda v: v.isNotNull())
    return joined.select(
        "sequence_id", "experiment_type",
        F.xxhash64("_full_sequence", "hotknots", "_rank", "_values", "_bases").alias("copy"),
        tokens.alias("tokens"),
        reactivity.alias("reactivity"),
        F.size(tokens).cast("int").alias("length"),
        split_column("sequence_id", seed).alias("split"),
    )
