"""Operators on predicted secondary structures: one structure per sequence,
conflicts between folding sources, malformed structures and symbol classes.

Every step is a partial (map-side combined) aggregate, so even a sequence
that holds a large share of all structure rows is reduced inside each task
before any shuffle, and joins only ever see one row per sequence or per
(sequence, source).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnaspark.functions.arrays import chars, clip_negative_array
from rnaspark.functions.codes import DOT_BRACKET_ALPHABET, PAIRING_CLASS_COUNT, has_symbols_outside, pairing_code
from rnaspark.operators.stats import monotone_bucket

# Bases of the shared 5' primer, which carry no signal.
LEADER = 26

# Folding sources in order of preference; unknown sources rank after them.
SOURCE_PREFERENCE = ("fold_a", "fold_b", "fold_c", "fold_d")
UNKNOWN_SOURCE_RANK = 99


def source_rank(source: Column | str = "source") -> Column:
    """1 to 4 for fold_a to fold_d; unknown sources rank last."""
    s = F.col(source) if isinstance(source, str) else source
    expr = None
    for rank, name in enumerate(SOURCE_PREFERENCE, start=1):
        expr = F.when(s == name, F.lit(rank)) if expr is None else expr.when(s == name, F.lit(rank))
    return expr.otherwise(F.lit(UNKNOWN_SOURCE_RANK)).cast("int")


def distinct_structures(structures: DataFrame) -> DataFrame:
    """Distinct (sequence, source, hotknots)."""
    return structures.select("sequence", "source", "hotknots").dropDuplicates()


def choose_structure(structures: DataFrame, with_candidates: bool = True) -> DataFrame:
    """Exactly one structure per distinct sequence: the most preferred source,
    then the smallest hotknots. ``candidates`` counts distinct hotknots over
    all sources."""
    if not with_candidates:
        best = structures.groupBy("sequence").agg(
            F.min(F.struct(source_rank().alias("r"), F.col("hotknots").alias("h"))).alias("_c"))
        return best.select("sequence", F.col("_c.h").alias("hotknots"), F.col("_c.r").alias("source_rank"))
    per_value = (structures.select("sequence", "hotknots", source_rank().alias("r"), "source")
                 .groupBy("sequence", "hotknots")
                 .agg(F.min(F.struct("r", "source")).alias("_s")))
    chosen = per_value.groupBy("sequence").agg(
        F.min(F.struct(F.col("_s.r").alias("r"), F.col("hotknots").alias("h"),
                       F.col("_s.source").alias("s"))).alias("_c"),
        F.count(F.lit(1)).cast("int").alias("candidates"),
    )
    return chosen.select(
        "sequence",
        F.col("_c.h").alias("hotknots"),
        F.col("_c.s").alias("source"),
        F.col("_c.r").alias("source_rank"),
        "candidates",
    )


def differing_positions(a: Column, b: Column) -> Column:
    """1-based positions where two strings differ, counting positions present
    in only one of them."""
    return F.size(F.filter(F.zip_with(chars(a), chars(b), lambda x, y: x.eqNullSafe(y)),
                           lambda same: ~same)).cast("int")


def structure_conflicts(structures: DataFrame) -> DataFrame:
    """Per (sequence, source) of sequences with two or more distinct structures."""
    triples = distinct_structures(structures)
    per_source = triples.groupBy("sequence", "source").agg(
        F.min("hotknots").alias("hotknots"),
        F.count(F.lit(1)).cast("int").alias("variants"),
    )
    distinct_values = triples.groupBy("sequence", "hotknots").agg(
        F.min(F.struct(source_rank().alias("r"), F.col("source").alias("s"))).alias("_best"))
    per_sequence = distinct_values.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.min(F.col("_best")).alias("_pick"),
    ).where(F.col("_distinct") >= 2)
    joined = per_source.join(per_sequence, "sequence")
    chosen_value = per_source.select(
        "sequence", F.col("source").alias("_chosen_source"), F.col("hotknots").alias("_chosen_hotknots"))
    out = (joined.join(chosen_value, (joined["sequence"] == chosen_value["sequence"])
                       & (F.col("_pick.s") == F.col("_chosen_source")))
           .drop(chosen_value["sequence"]))
    return out.select(
        "sequence", "source", "hotknots", "variants",
        (F.col("source") == F.col("_chosen_source")).alias("chosen"),
        differing_positions(F.col("hotknots"), F.col("_chosen_hotknots")).alias("differing_positions"),
    )


def malformed_structures(structures: DataFrame) -> DataFrame:
    """Distinct structures whose length differs from their sequence or that
    use symbols outside the dot-bracket alphabet."""
    triples = structures.select("sequence", "source", "hotknots").dropDuplicates()
    delta = (F.length("hotknots") - F.length("sequence")).cast("int")
    bad_alphabet = has_symbols_outside("hotknots", DOT_BRACKET_ALPHABET)
    bad_length = delta != 0
    problem = (F.when(bad_length & bad_alphabet, F.lit("both"))
               .when(bad_length, F.lit("length"))
               .otherwise(F.lit("alphabet")))
    return triples.where(bad_length | bad_alphabet).select(
        "sequence", "source", "hotknots", problem.alias("problem"), delta.alias("delta"))


def pairing_class_counts(structures: DataFrame) -> DataFrame:
    """Per (source, pairing class): symbols in that class and distinct
    structures holding at least one. Unknown symbols form a NULL class.

    Each structure is reduced to one count per class inside its row, so the
    explode emits at most eight rows per structure, not one per symbol.
    """
    triples = structures.select("sequence", "source", "hotknots").dropDuplicates()
    classes = F.array(*[F.lit(c) for c in range(PAIRING_CLASS_COUNT)], F.lit(None).cast("int"))
    codes = F.transform(chars("hotknots"), pairing_code)
    per_class = F.transform(
        classes,
        lambda c: F.struct(c.alias("pairing"),
                           F.size(F.filter(codes, lambda x: x.eqNullSafe(c))).alias("n")))
    exploded = (triples.select("source", F.explode(per_class).alias("_k"))
                .where(F.col("_k.n") > 0))
    return exploded.groupBy("source", F.col("_k.pairing").alias("pairing")).agg(
        F.sum("_k.n").cast("bigint").alias("symbols"),
        F.count(F.lit(1)).cast("bigint").alias("structures"),
    )


def rank_sources(kept_profiles: DataFrame, structures: DataFrame, leader: int = LEADER) -> DataFrame:
    """How well each folding source agrees with measured reactivity.

    Unpaired bases react more, so the measure is the chance that a random
    unpaired position reacts more than a random paired one (``auc``, equal
    values counting half). Positions are first counted per distinct value; the
    paired ones below a value are then summed within narrow buckets of values
    and over the buckets before, so no task holds all values of a source.
    """
    group = ["experiment_type", "source"]
    folded = structures.groupBy("source", "sequence").agg(F.min("hotknots").alias("hotknots"))
    n = F.greatest(F.length("sequence") - leader, F.lit(0))
    cells = F.arrays_zip(F.slice(chars("hotknots"), leader + 1, n).alias("symbol"),
                         F.slice(clip_negative_array("reactivity"), leader + 1, n).alias("value"))
    values = (kept_profiles.join(folded, "sequence").select(*group, F.inline(cells))
              .select(*group, F.col("value").cast("double").alias("value"), pairing_code("symbol").alias("code"))
              .where(F.col("value").isNotNull() & F.col("code").isNotNull()))
    counts = values.groupBy(*group, "value").agg(
        F.count_if(F.col("code") == 0).alias("u"), F.count_if(F.col("code") > 0).alias("p")).withColumn("bucket", monotone_bucket(F.col("value")))
    in_bucket = Window.partitionBy(*group, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    buckets = counts.withColumn("below", F.sum("p").over(in_bucket) - F.col("p") / 2).groupBy(*group, "bucket").agg(
        F.sum("u").alias("u"), F.sum("p").alias("p"), F.sum(F.col("u") * F.col("below")).alias("wins"),
        F.sum(F.col("u") * F.col("value")).alias("u_sum"), F.sum(F.col("p") * F.col("value")).alias("p_sum"))
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (F.sum("p").over(before) - F.col("p")).cast("double")
    judged = buckets.withColumn("wins", F.col("wins") + F.col("u") * earlier).groupBy(*group).agg(
        F.sum("u").alias("unpaired"), F.sum("p").alias("paired"),
        F.try_divide(F.sum("u_sum"), F.sum("u")).alias("mean_unpaired"), F.try_divide(F.sum("p_sum"), F.sum("p")).alias("mean_paired"),
        F.try_divide(F.sum("wins"), F.sum("u").cast("double") * F.sum("p")).alias("auc"))
    best_first = Window.partitionBy("experiment_type").orderBy(F.col("auc").desc_nulls_last(), "source")
    return judged.withColumn("place", F.row_number().over(best_first))
