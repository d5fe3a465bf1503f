"""Operators on measurement rows: packing, filters, the one-profile-per-key
choice and the audits around them.

The wide ``reactivity_NNNN`` columns are packed once into an
``array<float>`` whose entry ``p`` is position ``p``; a NULL keeps its slot,
so a gap never shifts later values. Only the reactivity columns are selected,
so the Parquet scan never reads the error columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.functions.arrays import count_not_null, wide_array
from rnaspark.functions.codes import RNA_ALPHABET, has_symbols_outside, strip_symbols
from rnaspark.sources.profiles import error_columns, reactivity_columns

# Experiments the preparation accepts; any other value is quarantined.
EXPERIMENTS = ("2A3_MaP", "DMS_MaP")

PROFILE_KEY = ("sequence_id", "experiment_type")


def drop_error_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name contains ``_error_``."""
    return df.drop(*error_columns(df.columns))


def reactivity_array(df: DataFrame, sequence: str = "sequence") -> Column:
    """Packed reactivity: ``length(sequence)`` floats, entry ``p`` from column
    ``reactivity_p``; NULL where the column is NULL or absent."""
    cols = reactivity_columns(df.columns)
    width = max(cols) if cols else 0
    packed = wide_array([cols.get(p) for p in range(1, width + 1)], "float")
    length = F.length(F.col(sequence))
    tail = F.array_repeat(F.lit(None).cast("float"), F.greatest(length - F.lit(width), F.lit(0)))
    return F.slice(F.concat(packed, tail), 1, length)


def pack_profiles(df: DataFrame, keep: tuple[str, ...] = ("sequence_id", "sequence", "experiment_type",
                                                           "SN_filter")) -> DataFrame:
    """One row per input row with the kept columns and the packed ``reactivity``."""
    selected = [F.col(c).cast("int").alias(c) if c == "SN_filter" else F.col(c) for c in keep]
    return df.select(*selected, reactivity_array(df).alias("reactivity"))


def filter_experiments(df: DataFrame, experiments: tuple[str, ...] = EXPERIMENTS) -> DataFrame:
    """Rows of the accepted experiments; the comparison is exact."""
    return df.where(F.col("experiment_type").isin(*experiments))


def unknown_experiments(df: DataFrame, experiments: tuple[str, ...] = EXPERIMENTS) -> DataFrame:
    """Rows whose experiment is not one of ``experiments`` (exact comparison)."""
    return df.where(~F.col("experiment_type").isin(*experiments) | F.col("experiment_type").isNull())


def filter_quality(df: DataFrame) -> DataFrame:
    """Rows that pass the quality bar, ``SN_filter = 1``; NULL fails.

    A table without the column passes unchanged."""
    if "SN_filter" not in df.columns:
        return df
    return df.where(F.col("SN_filter") == 1)


def selection_rank(reactivity: Column | str = "reactivity") -> Column:
    """Order of preference between measurements of one key: most non-NULL
    reactivities, then the greater reactivity vector (NULL entries lowest)."""
    r = F.col(reactivity) if isinstance(reactivity, str) else reactivity
    return F.struct(count_not_null(r).alias("measured"), r.alias("vector"))


def select_best_profile(packed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One packed profile per ``(sequence_id, experiment_type)``.

    A partial aggregate: each map task keeps only its best row per key before
    the shuffle, so a key holding a large share of all rows (replicate
    measurements of a control) costs one row per task, not a skewed group.
    """
    payload = ["sequence", *extra]
    best = F.max(F.struct(selection_rank("reactivity").alias("rank"),
                          *[F.col(c) for c in payload]))
    agg = packed.groupBy(*PROFILE_KEY).agg(best.alias("_best"))
    return agg.select(
        *PROFILE_KEY,
        *[F.col(f"_best.{c}").alias(c) for c in payload],
        F.col("_best.rank.vector").alias("reactivity"),
        F.col("_best.rank.measured").alias("measured"),
    )


def kept_profiles(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted experiments, quality filter, one profile per key."""
    keep = ("sequence_id", "sequence", "experiment_type", "SN_filter", *extra)
    packed = pack_profiles(filter_quality(filter_experiments(raw)), keep=keep)
    return select_best_profile(packed, extra=extra)


def measured_in_columns(df: DataFrame) -> Column:
    """Non-NULL ``reactivity_NNNN`` values of one wide row."""
    cols = list(reactivity_columns(df.columns).values())
    if not cols:
        return F.lit(0).cast("bigint")
    return count_not_null(wide_array(cols, None)).cast("bigint")


def quality_summary(raw: DataFrame) -> DataFrame:
    """Rows per (experiment_type, dataset_name) by quality outcome.

    Two-level aggregation: the per-sequence level is a partial aggregate, so
    distinct sequences are counted without a distinct-aggregate expansion.
    """
    sn = F.col("SN_filter")
    per_sequence = raw.groupBy("experiment_type", "dataset_name", "sequence_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(sn > 0, 1).otherwise(0)).alias("passing"),
        F.sum(F.when(sn <= 0, 1).otherwise(0)).alias("failing"),
        F.sum(F.when(sn.isNull(), 1).otherwise(0)).alias("missing_filter"),
        F.sum("signal_to_noise").alias("sn_sum"),
        F.count("signal_to_noise").alias("sn_n"),
        F.sum(measured_in_columns(raw)).alias("measured_positions"),
    )
    return per_sequence.groupBy("experiment_type", "dataset_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("passing").cast("bigint").alias("passing"),
        F.sum("failing").cast("bigint").alias("failing"),
        F.sum("missing_filter").cast("bigint").alias("missing_filter"),
        F.count(F.col("sequence_id")).cast("bigint").alias("distinct_sequences"),
        F.try_divide(F.sum("sn_sum"), F.sum("sn_n")).cast("double").alias("mean_signal_to_noise"),
        F.sum("measured_positions").cast("bigint").alias("measured_positions"),
    )


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Per (sequence_id, experiment_type) of quarantined rows: row count and
    the smallest sequence."""
    return quarantined.groupBy("sequence_id", "experiment_type").agg(
        F.min("sequence").alias("sequence"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def invalid_sequences(raw: DataFrame) -> DataFrame:
    """Distinct measured sequences holding symbols other than A, C, G, U."""
    per_sequence = raw.groupBy("sequence").agg(F.count(F.lit(1)).cast("bigint").alias("profiles"))
    bad = per_sequence.where(has_symbols_outside("sequence", RNA_ALPHABET))
    stripped = strip_symbols("sequence", RNA_ALPHABET)
    return bad.select(
        "sequence",
        F.length(stripped).cast("int").alias("bad_symbols"),
        F.expr(f"regexp_instr(sequence, '[^{RNA_ALPHABET}]')").cast("int").alias("first_bad_position"),
        F.array_join(F.array_sort(F.array_distinct(F.split(stripped, ""))), "").alias("kinds"),
        "profiles",
    )


def duplicate_profiles(raw: DataFrame) -> DataFrame:
    """Keys measured more than once, their distinct measurements and the
    measured count of the row the preparation keeps.

    Distinct rows are found by grouping on every column (exact, NaN-safe),
    with the wide position columns packed into two arrays so the grouping key
    stays small. It is a partial aggregate hashed on the whole row, so a hot
    key spreads over every task.
    """
    accepted = filter_experiments(raw)
    wide = set(reactivity_columns(accepted.columns).values()) | set(error_columns(accepted.columns))
    narrow = [c for c in accepted.columns if c not in wide]
    packed = accepted.select(
        *narrow,
        wide_array(list(reactivity_columns(accepted.columns).values()), None).alias("_values"),
        wide_array(error_columns(accepted.columns), None).alias("_errors"),
        count_not_null(reactivity_array(accepted)).alias("_measured"),
    )
    distinct_rows = packed.groupBy(*narrow, "_values", "_errors", "_measured").agg(
        F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*PROFILE_KEY).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_measurements"),
        F.max("_measured").cast("int").alias("kept_measured"),
        F.sum(F.when(F.col("SN_filter") == 1, F.col("_copies")).otherwise(0)).cast("bigint").alias("passing_copies"),
    )
    return per_key.where(F.col("copies") >= 2)


def _presence_word(has_2a3: Column, has_dms: Column, none_word: str | None) -> Column:
    word = (F.when(has_2a3 & has_dms, F.lit("both"))
            .when(has_2a3, F.lit("2A3_only"))
            .when(has_dms, F.lit("DMS_only")))
    return word.otherwise(F.lit(none_word)) if none_word else word


def experiment_coverage(raw: DataFrame) -> DataFrame:
    """Sequences measured, and passing quality, in both experiments, one or neither."""
    accepted = filter_experiments(raw)
    is_2a3 = F.col("experiment_type") == "2A3_MaP"
    is_dms = F.col("experiment_type") == "DMS_MaP"
    passes = F.col("SN_filter") == 1
    per_id = accepted.groupBy("sequence_id").agg(
        F.max(is_2a3).alias("m2a3"),
        F.max(is_dms).alias("mdms"),
        F.max(F.coalesce(is_2a3 & passes, F.lit(False))).alias("p2a3"),
        F.max(F.coalesce(is_dms & passes, F.lit(False))).alias("pdms"),
    )
    return per_id.groupBy(
        _presence_word(F.col("m2a3"), F.col("mdms"), None).alias("measured_in"),
        _presence_word(F.col("p2a3"), F.col("pdms"), "none").alias("passing_in"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("sequences"))
