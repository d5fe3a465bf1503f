"""Scoring-side operators: test sequences, scorer output and submissions.

Scorer output is reduced to the latest attempt per (sequence, experiment)
with one partial aggregate, then joined to the test sequences once, at one
row per sequence, before any per-position explode; the explode itself needs
no shuffle. Global order by first output id (shards, scoring batches) uses
``rank_rows`` over range partitions of (id_min, sequence_id), whose sampled
boundaries follow the ids wherever they cluster or leave gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnaspark.functions.arrays import PAD_VALUE, pad_rows, placeholder_pairs, purine_pyrimidine, real_mask
from rnaspark.functions.codes import RNA_ALPHABET, has_symbols_outside
from rnaspark.functions.time import ntz_micros
from rnaspark.operators.ranking import rank_rows

DMS = "DMS_MaP"
A2A3 = "2A3_MaP"
SCORED_EXPERIMENTS = (DMS, A2A3)

# Shards of the scoring job; the last takes the remainder.
SHARDS = 24

SUBMISSION_COLUMNS = ("id", "reactivity_DMS_MaP", "reactivity_2A3_MaP")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of time zone."""
    return ntz_micros(ts)


def attempt_order(scored_at: str = "scored_at", prediction: str = "prediction") -> Column:
    """Smallest is preferred: latest ``scored_at``, then the smaller prediction array."""
    return F.struct((-micros(scored_at)).alias("_k"), F.col(prediction).alias("_p"))


def latest_attempts(model_outputs: DataFrame) -> DataFrame:
    """Per (sequence_id, experiment_type): the winning attempt and the attempt count."""
    best = F.min(F.struct(attempt_order().alias("o"), "model_id", "scored_at"))
    agg = model_outputs.groupBy("sequence_id", "experiment_type").agg(
        best.alias("_w"), F.count(F.lit(1)).cast("int").alias("attempts"))
    return agg.select("sequence_id", "experiment_type",
                      F.col("_w.model_id").alias("model_id"),
                      F.col("_w.scored_at").alias("scored_at"),
                      "attempts",
                      F.col("_w.o._p").alias("prediction"))


def latest_scores(test_sequences: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Latest attempt per (sequence, experiment) with padding stripped."""
    lengths = test_sequences.select("sequence_id", F.length("sequence").alias("_len"))
    joined = latest_attempts(model_outputs).join(lengths, "sequence_id")
    return joined.select("sequence_id", "experiment_type", "model_id", "scored_at", "attempts",
                         F.slice("prediction", 1, F.col("_len")).alias("prediction"))


def predictions_per_sequence(model_outputs: DataFrame) -> DataFrame:
    """One row per scored sequence with the latest DMS and 2A3 prediction arrays."""
    def pick(exp: str) -> Column:
        return F.min(F.when(F.col("experiment_type") == exp,
                            F.struct(attempt_order().alias("o"), F.col("scored_at").alias("t"))))

    agg = model_outputs.groupBy("sequence_id").agg(pick(DMS).alias("_dms"), pick(A2A3).alias("_a2a3"))
    return agg.select("sequence_id",
                      F.col("_dms.o._p").alias("pred_dms"),
                      F.col("_a2a3.o._p").alias("pred_2a3"))


def _id_positions(id_min: str = "id_min", id_max: str = "id_max") -> Column:
    """Output ids of a range; an inverted range has none."""
    return F.when(F.col(id_max) >= F.col(id_min), F.sequence(F.col(id_min), F.col(id_max))).otherwise(
        F.array().cast("array<bigint>"))


def _value_at(pred: str, i: Column, length: Column) -> Column:
    """Entry ``i`` (1-based) of a prediction array, NULL past the sequence length."""
    return F.when(i <= length, F.try_element_at(F.col(pred), i.cast("int"))).cast("float")


def in_id_order(sharded: DataFrame) -> DataFrame:
    """Rows of whole sequences dealt to tasks by shard and first output id, so
    that each task writes to one or two shards however large these are."""
    return sharded.repartitionByRange("shard", "id_min")


def submission(test_sequences: DataFrame, model_outputs: DataFrame, with_shard: DataFrame | None = None) -> DataFrame:
    """One row per output id with the DMS and 2A3 predictions side by side.

    ``with_shard``, if given, is the test table with a ``shard`` column; the
    shard is then carried into the output.
    """
    base = with_shard if with_shard is not None else test_sequences
    extra = ["shard"] if with_shard is not None else []
    joined = base.select("sequence_id", "sequence", "id_min", "id_max", *extra).join(
        predictions_per_sequence(model_outputs), "sequence_id", "left")
    if with_shard is not None:
        joined = in_id_order(joined)
    exploded = joined.select(*extra, "id_min", F.length("sequence").alias("_len"), "pred_dms", "pred_2a3",
                             F.explode(_id_positions()).alias("id"))
    i = F.col("id") - F.col("id_min") + 1
    return exploded.select(
        F.col("id").cast("bigint").alias("id"),
        *extra,
        _value_at("pred_dms", i, F.col("_len")).alias("reactivity_DMS_MaP"),
        _value_at("pred_2a3", i, F.col("_len")).alias("reactivity_2A3_MaP"),
    )


def base_rows(predicted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One submission row for each base of ``predicted``, which has ``id_min``,
    ``length`` and the arrays ``pred_dms`` and ``pred_2a3``."""
    rows = predicted.select("*", F.explode(positions(F.col("length"))).alias("position"))
    return rows.select(
        *keep, (F.col("id_min") + F.col("position") - 1).cast("bigint").alias("id"),
        F.try_element_at("pred_dms", F.col("position")).cast("float").alias("reactivity_DMS_MaP"),
        F.try_element_at("pred_2a3", F.col("position")).cast("float").alias("reactivity_2A3_MaP"))


def complete_attempts(test_sequences: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """The latest attempt per (sequence, experiment) that predicts every base;
    of equally late ones the greater prediction array."""
    lengths = test_sequences.select("sequence_id", F.length("sequence").alias("_len"))
    whole = (model_outputs.where(F.col("experiment_type").isin(*SCORED_EXPERIMENTS)).join(lengths, "sequence_id")
             .where(F.size("prediction") >= F.col("_len")))
    best = F.max(F.struct("scored_at", "prediction"))
    return whole.groupBy("sequence_id", "experiment_type").agg(best.alias("_b")).select(
        "sequence_id", "experiment_type", "_b.*")


def positions(length: Column) -> Column:
    """1 to ``length``; an empty sequence has no positions."""
    return F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))


def flatten_predictions(test_sequences: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """One row per scored base position and experiment with its output id."""
    joined = latest_attempts(model_outputs).join(
        test_sequences.select("sequence_id", "id_min", F.length("sequence").alias("_len")), "sequence_id")
    exploded = joined.select("experiment_type", "id_min", "prediction",
                             F.explode(positions(F.col("_len"))).alias("position"))
    return exploded.select(
        (F.col("id_min") + F.col("position") - 1).cast("bigint").alias("id"),
        "experiment_type",
        F.try_element_at("prediction", F.col("position")).cast("float").alias("prediction"),
    )


def merge_scores(kept: DataFrame | None, batch: DataFrame, test_sequences: DataFrame) -> DataFrame:
    """Merge a batch of scorer output into a kept per-position prediction table.

    One attempt wins per (sequence_id, experiment_type): the latest, and of
    equally late ones the smaller prediction array. The winner is chosen as a
    whole, before its positions are listed, so attempts never mix. The choice
    is a commutative, idempotent ``min``: any batch order, or the same batch
    merged twice, gives the same table. Keys that the batch does not touch keep
    their rows as they are.
    """
    keys = ["sequence_id", "experiment_type"]
    lengths = test_sequences.select("sequence_id", "id_min", F.length("sequence").alias("_len"))
    fresh = latest_attempts(batch).select(*keys, "scored_at", "prediction").join(lengths, "sequence_id").select(
        *keys, "id_min", "_len", "scored_at", F.slice("prediction", 1, F.col("_len")).alias("prediction"))
    winners = fresh
    if kept is not None:
        values = F.array_sort(F.collect_list(F.struct("position", "id", "prediction")))
        touched = (kept.join(fresh.select(*keys), keys, "left_semi").groupBy(*keys, "scored_at").agg(values.alias("_v"))
                   .select(*keys, F.col("_v")[0]["id"].alias("id_min"), F.size("_v").alias("_len"), "scored_at",
                           F.col("_v.prediction").alias("prediction")))
        best = F.min(F.struct(attempt_order().alias("_k"), "id_min", "_len", "scored_at"))
        winners = fresh.unionByName(touched).groupBy(*keys).agg(best.alias("_b")).select(
            *keys, "_b.id_min", "_b._len", "_b.scored_at", F.col("_b._k._p").alias("prediction"))
    merged = winners.select("*", F.explode(positions(F.col("_len"))).alias("position")).select(
        *keys, F.col("position").cast("int").alias("position"),
        (F.col("id_min") + F.col("position") - 1).cast("bigint").alias("id"),
        F.try_element_at("prediction", F.col("position")).cast("float").alias("prediction"), "scored_at")
    if kept is None:
        return merged
    return merged.unionByName(kept.join(fresh.select(*keys), keys, "left_anti").select(*merged.columns))


def rank_by_first_id(test_sequences: DataFrame, name: str = "idx", total: str | None = None) -> DataFrame:
    """0-based rank of test sequences by (id_min, sequence_id)."""
    return rank_rows(test_sequences, ["id_min", "sequence_id"], name=name, total=total)


def shard_of(idx: Column, n: Column, shards: int = SHARDS, literal: bool = False) -> Column:
    """Shard of the row at 0-based ``idx`` of ``n``: contiguous slices of
    ``n div shards`` rows, the last shard taking the remainder.

    ``literal=True`` slices as originally written: the last ``n mod shards``
    rows (every row when ``n < shards``) fall in no shard and get NULL.
    """
    if literal:
        size = F.floor(n / F.lit(shards)).cast("bigint")
        return F.when((size > 0) & (idx < size * shards), F.floor(idx / size)).cast("int")
    size = F.greatest((n / F.lit(shards)).cast("bigint"), F.lit(1))
    return F.least(F.floor(idx / size), F.lit(shards - 1)).cast("int")


def assign_shards(test_sequences: DataFrame, shards: int = SHARDS, literal: bool = False) -> DataFrame:
    """Test sequences with ``idx`` by first output id and their ``shard``."""
    ranked = rank_by_first_id(test_sequences, total="_n")
    return ranked.select(*test_sequences.columns, "idx",
                         shard_of(F.col("idx"), F.col("_n"), shards, literal).alias("shard"))


def expand_output_ids(test_sequences: DataFrame) -> DataFrame:
    """One row per output id: its sequence, 1-based position and base."""
    exploded = test_sequences.select("sequence_id", "sequence", "id_min", F.explode(_id_positions()).alias("id"))
    position = (F.col("id") - F.col("id_min") + 1).cast("int")
    return exploded.select(
        F.col("id").cast("bigint").alias("id"), "sequence_id", position.alias("position"),
        F.when(position <= F.length("sequence"), F.substring("sequence", position, 1)).alias("base"),
    )


def purine_pyrimidine_features(test_sequences: DataFrame) -> DataFrame:
    return test_sequences.select("sequence_id", purine_pyrimidine("sequence").alias("features"))


def scoring_batches(test_sequences: DataFrame, batch_size: int = 2) -> DataFrame:
    """Padded scoring batches of ``batch_size`` sequences in id order."""
    ranked = rank_by_first_id(test_sequences)
    batched = ranked.withColumn("batch", F.floor(F.col("idx") / F.lit(batch_size)).cast("bigint"))
    length = F.length("sequence")
    width = F.max(length).over(Window.partitionBy("batch")).cast("int")
    with_width = batched.select("sequence_id", "sequence", "batch", width.alias("width"), length.alias("_len"))
    features = pad_rows(purine_pyrimidine("sequence"), 2, "width", PAD_VALUE)
    placeholder = pad_rows(F.array_repeat(F.array(F.lit(1.0).cast("float"), F.lit(1.0).cast("float")), F.col("_len")),
                           2, "width", PAD_VALUE)
    return with_width.select("sequence_id", "batch", "width", features.alias("features"),
                             placeholder.alias("placeholder"), real_mask("_len", "width").alias("mask"))


def placeholder_targets(test_sequences: DataFrame, fill_dms: float = 1.0, fill_2a3: float = 0.0,
                        batch_size: int = 2) -> DataFrame:
    """Stand-in targets: padded cells keep their value, real cells take the
    per-channel fill (channel 0 DMS, channel 1 2A3)."""
    batches = scoring_batches(test_sequences, batch_size)
    return batches.select("sequence_id", placeholder_pairs("features", [fill_dms, fill_2a3]).alias("target"))


def test_length_histogram(test_sequences: DataFrame) -> DataFrame:
    return test_sequences.groupBy(F.length("sequence").cast("int").alias("length")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sequences"),
        F.sum(F.col("id_max") - F.col("id_min") + 1).cast("bigint").alias("ids"),
        F.sum(F.when(has_symbols_outside("sequence", RNA_ALPHABET), 1).otherwise(0)).cast("bigint")
        .alias("with_unknown"),
    )


def overlapping_ranges(test_sequences: DataFrame) -> DataFrame:
    """Pairs (sequence_id, other_id) whose id ranges share an id, both ways.

    Of two overlapping ranges, the later start lies in the other range. Each
    range is listed under bins as wide as its own length, rounded up to a power
    of two, so it touches two at most however long it is; each start is looked
    up once for every width in use (there are at most 63).
    """
    length = F.col("id_max") - F.col("id_min") + 1
    valid = test_sequences.where(length > 0).select(
        "sequence_id", "id_min", "id_max", F.pow(F.lit(2.0), F.ceil(F.log2(length.cast("double")))).cast("bigint").alias("width"))
    widths = [r["width"] for r in valid.select("width").distinct().collect()]
    if not widths:
        return valid.select("sequence_id", F.col("sequence_id").alias("other_id"))
    bin_of = lambda at, width: F.floor(F.col(at) / width)
    a = valid.select("*", F.explode(F.array_distinct(F.array(
        bin_of("id_min", F.col("width")), bin_of("id_max", F.col("width"))))).alias("bin")).alias("a")
    b = valid.select("sequence_id", "id_min", F.explode(F.array(*[F.lit(w) for w in widths])).alias("width")).select(
        "*", bin_of("id_min", F.col("width")).alias("bin")).alias("b")
    later = (F.col("b.id_min") > F.col("a.id_min")) | (
        (F.col("b.id_min") == F.col("a.id_min")) & (F.col("b.sequence_id") > F.col("a.sequence_id")))
    pairs = a.join(b, (F.col("a.width") == F.col("b.width")) & (F.col("a.bin") == F.col("b.bin")) & later
                   & (F.col("a.sequence_id") != F.col("b.sequence_id")) & (F.col("b.id_min") <= F.col("a.id_max")))
    both = F.array(*[F.struct(F.col(f"{x}.sequence_id").alias("sequence_id"), F.col(f"{y}.sequence_id").alias("other_id"))
                     for x, y in (("a", "b"), ("b", "a"))])
    return pairs.select(F.inline(both))


def validate_test_sequences(test_sequences: DataFrame) -> DataFrame:
    """Every rule violation, one problem per row."""
    t = test_sequences
    none = F.lit(None).cast("string")
    length = t.where((F.col("id_max") - F.col("id_min") + 1) != F.length("sequence")).select(
        "sequence_id", F.lit("length").alias("problem"), none.alias("other_id"))
    order = t.where(F.col("id_max") < F.col("id_min")).select(
        "sequence_id", F.lit("order").alias("problem"), none.alias("other_id"))
    alphabet = t.where(has_symbols_outside("sequence", RNA_ALPHABET)).select(
        "sequence_id", F.lit("alphabet").alias("problem"), none.alias("other_id"))
    overlap = overlapping_ranges(t).select(
        "sequence_id", F.lit("overlap").alias("problem"), "other_id")
    return length.unionByName(order).unionByName(alphabet).unionByName(overlap)


class InvalidTestSequences(ValueError):
    """Raised when test sequences break a length, order or overlap rule."""


def require_valid_test_sequences(test_sequences: DataFrame) -> None:
    """Fail when any length, order or overlap violation exists (alphabet
    problems only encode to zero features and are allowed)."""
    blocking = validate_test_sequences(test_sequences).where(F.col("problem") != "alphabet")
    first = blocking.limit(5).collect()
    if first:
        found = ", ".join(f"{r['sequence_id']}:{r['problem']}" for r in first)
        raise InvalidTestSequences(f"test sequences break id-range rules: {found}")


def experiments_column() -> Column:
    return F.explode(F.array(*[F.lit(e) for e in SCORED_EXPERIMENTS])).alias("experiment_type")


def rescore_missing(test_sequences: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Test sequences and experiments without any scored row, with their shard."""
    shards = assign_shards(test_sequences).select("sequence_id", "shard")
    wanted = shards.select("sequence_id", "shard", experiments_column())
    scored = model_outputs.select("sequence_id", "experiment_type").distinct()
    return wanted.join(scored, ["sequence_id", "experiment_type"], "left_anti").select(
        "sequence_id", "experiment_type", "shard")


def scoring_audit(test_sequences: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Per (shard, experiment): sequences, scored, rescored, latest scored_at."""
    shards = assign_shards(test_sequences).select("sequence_id", "shard")
    wanted = shards.select("sequence_id", "shard", experiments_column())
    attempts = model_outputs.groupBy("sequence_id", "experiment_type").agg(
        F.count(F.lit(1)).alias("_n"), F.max("scored_at").alias("_t"))
    joined = wanted.join(attempts, ["sequence_id", "experiment_type"], "left")
    return joined.groupBy("shard", "experiment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("sequences"),
        F.sum(F.when(F.col("_n") >= 1, 1).otherwise(0)).cast("bigint").alias("scored"),
        F.sum(F.when(F.col("_n") >= 2, 1).otherwise(0)).cast("bigint").alias("rescored"),
        F.max("_t").alias("last_scored_at"),
    )


def submission_coverage(test_sequences: DataFrame, submission_rows: DataFrame) -> DataFrame:
    """One row: expected ids, submission rows, missing predictions, non-finite values.

    Both sides are reduced to one row each and combined with a union and a
    final aggregate, so no join is needed.
    """
    def bad(c: str) -> Column:
        return F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))

    empty = F.lit(None).cast("bigint")
    sub = submission_rows.agg(
        empty.alias("expected_ids"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("reactivity_DMS_MaP").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_dms"),
        F.sum(F.when(F.col("reactivity_2A3_MaP").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_2a3"),
        F.sum(F.when(F.coalesce(bad("reactivity_DMS_MaP"), F.lit(False))
                     | F.coalesce(bad("reactivity_2A3_MaP"), F.lit(False)), 1).otherwise(0))
        .cast("bigint").alias("non_finite"),
    )
    exp = test_sequences.agg(
        F.coalesce(F.sum(F.col("id_max") - F.col("id_min") + 1), F.lit(0)).cast("bigint").alias("expected_ids"),
        empty.alias("rows"), empty.alias("missing_dms"), empty.alias("missing_2a3"), empty.alias("non_finite"))
    both = sub.unionByName(exp)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("expected_ids", "rows", "missing_dms", "missing_2a3", "non_finite")])
