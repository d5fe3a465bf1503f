"""Length and reactivity statistics of prepared examples and residues.

All aggregates are partial (map-side combined) ``groupBy``s. Exact quantiles
avoid the single-buffer ``percentile`` aggregate: values are first counted per
distinct value (distributed), then per monotone log-spaced bucket (a small
table), the bucket holding each target rank is found from running counts, and
only those few buckets are scanned value by value. A bucket spans 1/16 of a
binary order of magnitude, so it holds a bounded number of distinct floats
whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnaspark.functions.arrays import count_not_null

# Quartiles as exact fractions (numerator, denominator) and output names.
QUARTILES = (("q1", 1, 4), ("median", 1, 2), ("q3", 3, 4))

# Log-spaced buckets per binary order of magnitude for exact quantiles.
BUCKETS_PER_OCTAVE = 16


def length_histogram(examples: DataFrame) -> DataFrame:
    return examples.groupBy("experiment_type", "length").agg(
        F.count(F.lit(1)).cast("bigint").alias("examples"))


def max_length(examples: DataFrame) -> DataFrame:
    return examples.agg(
        F.max("length").cast("int").alias("max_length"),
        F.max(F.when(F.col("experiment_type") == "2A3_MaP", F.col("length"))).cast("int").alias("longest_2A3"),
        F.max(F.when(F.col("experiment_type") == "DMS_MaP", F.col("length"))).cast("int").alias("longest_DMS"),
    )


def compare_lengths(examples: DataFrame) -> DataFrame:
    """Example counts per length, one column per experiment (0 when absent).

    Conditional sums instead of ``pivot``, which would first collect the
    distinct pivot values in a separate job."""
    return examples.groupBy("length").agg(
        F.sum(F.when(F.col("experiment_type") == "2A3_MaP", 1).otherwise(0)).cast("bigint").alias("count_2A3"),
        F.sum(F.when(F.col("experiment_type") == "DMS_MaP", 1).otherwise(0)).cast("bigint").alias("count_DMS"),
    )


def count_examples(examples: DataFrame, min_length: int = 15) -> DataFrame:
    return examples.groupBy("experiment_type", "split").agg(
        F.count(F.lit(1)).cast("bigint").alias("examples"),
        F.sum("length").cast("bigint").alias("tokens"),
        F.sum(count_not_null("reactivity")).cast("bigint").alias("measured"),
        F.sum(F.when(F.col("length") > min_length, 1).otherwise(0)).cast("bigint").alias("usable"),
    )


def monotone_bucket(value: Column) -> Column:
    """A bucket number that never decreases as ``value`` grows (Spark order:
    NaN last). Zero has its own bucket; other values fall in 1/16-octave bins."""
    octave = F.floor(F.log2(F.abs(value)) * F.lit(BUCKETS_PER_OCTAVE))
    return (F.when(F.isnan(value), F.lit(10_000_000))
            .when(value == F.lit(float("inf")), F.lit(9_000_000))
            .when(value == F.lit(float("-inf")), F.lit(-9_000_000))
            .when(value == 0, F.lit(0))
            .when(value > 0, F.lit(1_000_000) + octave)
            .otherwise(F.lit(-1_000_000) - octave)).cast("bigint")


def value_counts(values: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows per group and distinct non-NULL value (``_c``), with the value's
    monotone bucket (``_b``): a partial aggregate, small where values repeat."""
    v = F.col(value)
    return (values.where(v.isNotNull()).groupBy(*group, value)
            .agg(F.count(F.lit(1)).alias("_c"))
            .withColumn("_b", monotone_bucket(v)))


def exact_quantiles(values: DataFrame, group: Sequence[str], value: str,
                    quantiles: Sequence[tuple[str, int, int]] = QUARTILES,
                    counts: DataFrame | None = None) -> DataFrame:
    """Per group: ``n`` and, for each (name, num, den), the smallest value v
    with at least num/den of the values at or below v (rank ceil(n*num/den)).

    ``counts`` may pass ``value_counts(values, group, value)`` already built,
    so a caller that needs the counts again shares one pass over the values.
    """
    group = list(group)
    counts = counts if counts is not None else value_counts(values, group, value)
    per_bucket = counts.groupBy(*group, "_b").agg(F.sum("_c").alias("_bn"))
    ordered = Window.partitionBy(*group).orderBy("_b")
    per_bucket = per_bucket.select(
        *group, "_b", "_bn",
        F.coalesce(F.sum("_bn").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_bn").over(Window.partitionBy(*group)).alias("_n"),
    )
    targets = per_bucket.select(
        *group, "_b", "_bn", "_before", "_n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"),
                     ((F.col("_n") * num + (den - 1)) / F.lit(den)).cast("bigint").alias("k"))
            for name, num, den in quantiles])).alias("_t"),
    ).where((F.col("_t.k") > F.col("_before")) & (F.col("_t.k") <= F.col("_before") + F.col("_bn")))
    targets = targets.select(*group, "_b", "_before", "_n", F.col("_t.q").alias("_q"), F.col("_t.k").alias("_k"))
    candidates = counts.join(targets, [*group, "_b"])
    within = Window.partitionBy(*group, "_b", "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (candidates.withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
              .where(F.col("_cum") >= F.col("_k"))
              .groupBy(*group, "_q").agg(F.min(value).alias("_v"), F.first("_n").alias("_n")))
    return picked.groupBy(*group).agg(
        F.first("_n").cast("bigint").alias("n"),
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name, _, _ in quantiles],
    )


def reactivity_quartiles(residues: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    q = exact_quantiles(residues, ["experiment_type"], "reactivity", counts=counts)
    return q.select("experiment_type", "n", *[F.col(name).cast("float").alias(name) for name, _, _ in QUARTILES])


def outlier_fence(residues: DataFrame) -> DataFrame:
    """Upper fence ``q3 + 1.5 (q3 - q1)`` per experiment and values above it.

    The values above the fence are summed from the same per-value counts the
    quartiles come from (the planner reuses that exchange), so the residues
    are read once. The fence table holds one row per experiment.
    """
    counts = value_counts(residues, ["experiment_type"], "reactivity")
    q = reactivity_quartiles(residues, counts=counts)
    fence = (F.col("q3").cast("double") + F.lit(1.5) * (F.col("q3").cast("double") - F.col("q1").cast("double")))
    fences = q.select("experiment_type", "q1", "q3", fence.alias("fence"))
    above = (counts.join(F.broadcast(fences.select("experiment_type", "fence")), "experiment_type")
             .groupBy("experiment_type")
             .agg(F.sum(F.when(F.col("reactivity").cast("double") > F.col("fence"), F.col("_c")).otherwise(0))
                  .cast("bigint").alias("above")))
    return fences.join(above, "experiment_type", "left").select(
        "experiment_type", "q1", "q3", "fence", F.coalesce("above", F.lit(0)).cast("bigint").alias("above"))


def approx_quartiles(residues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable sketch: rank error at most n / accuracy."""
    measured = residues.where(F.col("reactivity").isNotNull())
    probs = F.array(*[F.lit(num / den) for _, num, den in QUARTILES])
    agg = measured.groupBy("experiment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("reactivity", probs, accuracy).alias("_q"))
    return agg.select("experiment_type", "n", *[
        F.element_at("_q", i + 1).cast("float").alias(name) for i, (name, _, _) in enumerate(QUARTILES)])


def reactivity_by_context(residues: DataFrame) -> DataFrame:
    return residues.groupBy("experiment_type", "nucleotide", "pairing").agg(
        F.count(F.lit(1)).cast("bigint").alias("residues"),
        F.count("reactivity").cast("bigint").alias("measured"),
        F.avg(F.col("reactivity").cast("double")).alias("mean_reactivity"),
        F.max("reactivity").cast("float").alias("max_reactivity"),
    )


def position_profile(kept: DataFrame) -> DataFrame:
    """Per (experiment, position): kept profiles reaching it, measured values
    and the mean clipped value. One ``posexplode`` then a partial aggregate
    on at most (experiments x longest length) groups."""
    exploded = kept.select("experiment_type", F.posexplode("reactivity").alias("_p", "_r"))
    clipped = F.when(F.col("_r") < 0, F.lit(0.0)).otherwise(F.col("_r").cast("double"))
    return exploded.groupBy("experiment_type", (F.col("_p") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).cast("bigint").alias("profiles"),
        F.count("_r").cast("bigint").alias("measured"),
        F.avg(clipped).alias("mean_reactivity"),
    )


def _clipped_double(c: Column) -> Column:
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def experiment_agreement(kept: DataFrame) -> DataFrame:
    """Per sequence kept in both experiments: positions measured in both and
    the Pearson correlation of their clipped DMS and 2A3 values.

    There is one row per sequence_id and experiment, so a group holds two rows
    at most; the correlation is an ``aggregate`` over the zipped arrays.
    """
    profile_of = lambda experiment: F.max(F.when(F.col("experiment_type") == experiment, F.col("reactivity")))
    both = (kept.where(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
            .agg(profile_of("DMS_MaP").alias("_d"), profile_of("2A3_MaP").alias("_a"))
            .where(F.col("_d").isNotNull() & F.col("_a").isNotNull()))
    pairs = F.filter(
        F.zip_with("_d", "_a", lambda d, a: F.struct(_clipped_double(d).alias("x"), _clipped_double(a).alias("y"))),
        lambda p: p["x"].isNotNull() & p["y"].isNotNull() & ~F.isnan(p["x"]) & ~F.isnan(p["y"]))
    zero = F.struct(*[F.lit(0.0).alias(n) for n in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    sums = F.aggregate(pairs, zero, lambda acc, p: F.struct(
        (acc["n"] + 1).alias("n"), (acc["sx"] + p["x"]).alias("sx"), (acc["sy"] + p["y"]).alias("sy"),
        (acc["sxx"] + p["x"] * p["x"]).alias("sxx"), (acc["syy"] + p["y"] * p["y"]).alias("syy"),
        (acc["sxy"] + p["x"] * p["y"]).alias("sxy")))
    s = both.select("sequence_id", sums.alias("_s"))
    n, sx, sy = F.col("_s.n"), F.col("_s.sx"), F.col("_s.sy")
    cov = n * F.col("_s.sxy") - sx * sy
    var = (n * F.col("_s.sxx") - sx * sx) * (n * F.col("_s.syy") - sy * sy)
    pearson = F.when((n >= 2) & (var > 0), cov / F.sqrt(var))
    return s.select("sequence_id", n.cast("int").alias("measured_both"), pearson.alias("pearson"))


def replicate_spread(packed_passing: DataFrame) -> DataFrame:
    """Per (sequence, experiment, position) measured by two or more distinct
    passing rows: replicate count, mean and sample standard deviation.

    Exact repeat rows collapse first (a shuffle hashed on the whole row, so a
    heavily replicated control spreads over all tasks); the per-position
    aggregate is partial, so the control's positions pre-aggregate per task.
    """
    distinct_rows = packed_passing.dropDuplicates()
    values = distinct_rows.select("sequence_id", "experiment_type",
                                  F.posexplode("reactivity").alias("_p", "_v"))
    measured = values.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    agg = measured.groupBy("sequence_id", "experiment_type", (F.col("_p") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).cast("bigint").alias("replicates"),
        F.avg(F.col("_v").cast("double")).alias("mean_reactivity"),
        F.stddev_samp(F.col("_v").cast("double")).alias("std_reactivity"))
    return agg.where(F.col("replicates") >= 2)
