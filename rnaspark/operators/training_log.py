"""Training-log analytics: cleaning, per-epoch losses, best and early-stop
epochs, divergence, resumed runs and arrival delays.

Cleaning shuffles the log once, hashed on the full log key
(run_id, epoch, metric, step); collapsing exact repeats and choosing the
surviving row per key both reuse that partitioning. Later per-run and
per-epoch aggregates are partial, so one long run does not make a hot task.
Per-run windows only ever see one row per epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnaspark.functions.time import ntz_micros, seconds_between

LOG_KEY = ("run_id", "epoch", "metric", "step")
LOG_COLUMNS = ("run_id", "epoch", "step", "metric", "value", "batch_size", "logged_at", "received_at")

TRAIN_STEP = "train_loss_step"
TRAIN_EPOCH = "train_loss_epoch"
VAL_LOSS = "val_loss"

# Early stopping patience: epochs in a row without improvement.
PATIENCE = 3

# Rows received more than this many seconds after logging count as late.
LATE_SECONDS = 3600

# Slices of a run's time in which the order of its rows is looked at in one task.
SLICE_MICROS = 600 * 1_000_000


def distinct_rows(log: DataFrame) -> DataFrame:
    """Exact repeats collapsed, hash-partitioned on the log key."""
    return log.select(*LOG_COLUMNS).repartition(*LOG_KEY).dropDuplicates(list(LOG_COLUMNS))


def clean_log(log: DataFrame) -> DataFrame:
    """One surviving row per log key: latest ``logged_at``, then latest
    ``received_at``. ``replaced`` counts the other distinct rows of the key;
    ``ends_nan`` is true if a NaN was logged that no later row replaced."""
    survivor = F.max(F.struct("logged_at", "received_at", "value", "batch_size"))
    ends_nan = F.max(F.when(F.isnan("value"), F.col("logged_at"))) == F.max("logged_at")
    agg = distinct_rows(log).groupBy(*LOG_KEY).agg(
        survivor.alias("_s"), (F.count(F.lit(1)) - 1).cast("int").alias("replaced"),
        F.coalesce(ends_nan, F.lit(False)).alias("ends_nan"))
    return agg.select(*LOG_KEY,
                      F.col("_s.value").alias("value"),
                      F.col("_s.batch_size").alias("batch_size"),
                      F.col("_s.logged_at").alias("logged_at"),
                      F.col("_s.received_at").alias("received_at"),
                      "replaced", "ends_nan")


def clean_run_metrics(log: DataFrame) -> DataFrame:
    return clean_log(log).select("run_id", "epoch", "metric", "step", "value", "batch_size", "logged_at",
                                 "replaced")


def is_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _other_epoch_before(marks: DataFrame) -> DataFrame:
    """For each point in time of a run, what was logged before it.

    ``marks`` has one row per (run_id, at), with ``state``: the epoch logged
    then, or NULL if several were. Adds ``before`` and ``carried``, each a
    struct of the latest earlier point (``at``, ``state``) and ``other``, the
    latest one before that with another state: ``before`` looks at the same
    slice of time, ``carried`` at all earlier slices. No task sees more than a
    slice of a run, or one row for each of its slices.
    """
    def with_other(points: DataFrame, window, known: Column) -> DataFrame:
        last = points.withColumn("last", F.lag(F.struct("at", "state")).over(window))
        turned = F.when(F.col("last").isNotNull() & ~F.col("last.state").eqNullSafe(F.col("state")), F.col("last.at"))
        return last.withColumn("other", F.last(F.coalesce(known, turned), ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)))

    in_slice = Window.partitionBy("run_id", "slice").orderBy("at")
    by_slice = Window.partitionBy("run_id").orderBy("slice")
    point = F.struct("at", "state", "other")
    sliced = marks.withColumn("slice", F.floor(F.col("at") / F.lit(SLICE_MICROS)))
    placed = with_other(sliced, in_slice, F.lit(None).cast("bigint")).withColumn("before", F.lag(point).over(in_slice))
    ends = placed.groupBy("run_id", "slice").agg(F.max_by(point, "at").alias("end")).select("run_id", "slice", "end.*")
    carried = with_other(ends, by_slice, F.col("other")).select("run_id", "slice", F.lag(point).over(by_slice).alias("carried"))
    return placed.select("run_id", "slice", "at", "before").join(carried, ["run_id", "slice"])


def last_attempts(clean: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of ``clean`` without those of attempts that were redone.

    A resumed run repeats epochs, at new steps. A row is redone if its run
    later logged another epoch and after that this epoch and metric again,
    judged on all rows of ``log``. So the rows that stay are those logged no
    earlier than the latest row of another epoch before the metric's last row.
    """
    epoch = F.col("epoch")
    times = log.select("run_id", "epoch", "metric", ntz_micros("logged_at").alias("at"))
    marks = times.groupBy("run_id", "at").agg(F.min("epoch").alias("low"), F.max("epoch").alias("high")).select(
        "run_id", "at", F.when(F.col("low") == F.col("high"), F.col("low")).alias("state"))
    ends = times.groupBy("run_id", "epoch", "metric").agg(F.max("at").alias("at"))

    def other(point: str) -> Column:
        return F.when(F.col(f"{point}.state") == epoch, F.col(f"{point}.other")).otherwise(F.col(f"{point}.at"))

    starts = ends.join(_other_epoch_before(marks), ["run_id", "at"]).select(
        "run_id", "epoch", "metric", F.coalesce(other("before"), other("carried")).alias("start"))
    joined = clean.join(starts, ["run_id", "epoch", "metric"])
    return joined.where(F.col("start").isNull() | (ntz_micros("logged_at") >= F.col("start"))).select(*clean.columns)


def step_losses(value: Column) -> dict[str, Column]:
    """Plain and batch-size weighted mean of step losses; NaN if any is NaN."""
    size = F.when(value.isNotNull(), F.col("batch_size"))
    weighted = F.try_divide(F.sum(value * size), F.sum(size.cast("double")))
    nan = F.coalesce(F.max(F.isnan(value)), F.lit(False))
    return {"plain": F.avg(value), "weighted": F.when(nan, F.lit(float("nan"))).otherwise(weighted)}


def epoch_loss(attempts: DataFrame) -> DataFrame:
    """Per (run, epoch): logged batches, plain and batch-size weighted mean
    of the step losses that count (see ``last_attempts``)."""
    steps = attempts.where((F.col("metric") == TRAIN_STEP) & F.col("value").isNotNull())
    losses = step_losses(F.col("value"))
    return steps.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        losses["plain"].alias("mean_loss"),
        losses["weighted"].alias("weighted_loss"),
    )


def last_logged(metric: str) -> Column:
    """Aggregate: the value of ``metric`` logged last, then received last, then of the later step."""
    return F.max(F.when(F.col("metric") == metric, F.struct("logged_at", "received_at", "step", "value")))["value"]


def epoch_losses(log: DataFrame) -> DataFrame:
    """All losses of every (run, epoch) in the log, in one row."""
    attempts = last_attempts(clean_log(log), log)
    losses = step_losses(F.when(F.col("metric") == TRAIN_STEP, F.col("value")))
    return attempts.groupBy("run_id", "epoch").agg(
        losses["plain"].alias("train_loss"), losses["weighted"].alias("train_loss_weighted"),
        last_logged(TRAIN_EPOCH).alias("train_loss_epoch"), last_logged(VAL_LOSS).alias("val_loss"))


def epoch_values(clean: DataFrame, metric: str) -> DataFrame:
    """One value per (run, epoch) of an epoch-level metric: the one logged last."""
    return clean.where(F.col("metric") == metric).groupBy("run_id", "epoch").agg(last_logged(metric).alias("value"))


def best_epoch(clean: DataFrame) -> DataFrame:
    """Per run: the epoch of the lowest numeric surviving val_loss row, ties
    to the earliest epoch."""
    vals = clean.where((F.col("metric") == VAL_LOSS) & is_number(F.col("value")))
    agg = vals.groupBy("run_id").agg(F.min(F.struct("value", "epoch")).alias("_b"))
    return agg.select("run_id", F.col("_b.epoch").cast("int").alias("best_epoch"),
                      F.col("_b.value").alias("val_loss"))


def early_stopping(clean: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run with val_loss rows: the epoch at which early stopping halts
    and the last improving epoch before it.

    An epoch improves when its value is a number strictly below every earlier
    numeric value. Stopping happens at the first epoch that ends ``patience``
    epochs in a row without improvement.
    """
    vals = epoch_values(clean, VAL_LOSS)
    by_run = Window.partitionBy("run_id").orderBy("epoch")
    earlier = by_run.rowsBetween(Window.unboundedPreceding, -1)
    numeric = F.when(is_number(F.col("value")), F.col("value"))
    best_before = F.min(numeric).over(earlier)
    improves = is_number(F.col("value")) & (best_before.isNull() | (F.col("value") < best_before))
    flagged = vals.withColumn("_improves", improves)
    # Epochs since the last improvement (counting this one), via the running
    # maximum of improving epoch positions.
    flagged = flagged.withColumn("_pos", F.row_number().over(by_run))
    last_improving_pos = F.max(F.when(F.col("_improves"), F.col("_pos"))).over(
        by_run.rowsBetween(Window.unboundedPreceding, 0))
    streak = F.col("_pos") - F.coalesce(last_improving_pos, F.lit(0))
    flagged = flagged.withColumn("_streak", streak)
    whole_run = Window.partitionBy("run_id")
    flagged = flagged.withColumn(
        "_stop", F.min(F.when(F.col("_streak") >= patience, F.col("epoch"))).over(whole_run))
    before_stop = F.col("_stop").isNull() | (F.col("epoch") < F.col("_stop"))
    per_run = flagged.groupBy("run_id").agg(
        F.min("_stop").cast("int").alias("stop_epoch"),
        F.max(F.when(F.col("_improves") & before_stop, F.col("epoch"))).cast("int").alias("last_improved"),
    )
    return per_run


def diverged_runs(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs with a surviving NaN value: first NaN epoch and NaN row count."""
    nan_rows = clean.where(F.isnan("value"))
    agg = nan_rows.groupBy("run_id").agg(
        F.min("epoch").cast("int").alias("first_nan_epoch"),
        F.count(F.lit(1)).cast("bigint").alias("nan_rows"))
    return agg.join(runs.select("run_id", "learning_rate", "d_model"), "run_id", "left").select(
        "run_id", "first_nan_epoch", "nan_rows", "learning_rate", F.col("d_model").cast("int").alias("d_model"))


def best_per_run(clean: DataFrame) -> DataFrame:
    vals = clean.where((F.col("metric") == VAL_LOSS) & is_number(F.col("value")))
    return vals.groupBy("run_id").agg(F.min("value").alias("best"))


def hyperparameter_comparison(clean: DataFrame, runs: DataFrame) -> DataFrame:
    group = ("trainer", "experiment_type", "d_model", "num_layers", "num_heads")
    joined = runs.select("run_id", *group).join(best_per_run(clean), "run_id", "left")
    agg = joined.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count("best").cast("bigint").alias("scored_runs"),
        F.min("best").alias("best"),
        F.avg("best").alias("mean_best"),
        F.min(F.when(F.col("best").isNotNull(), F.struct("best", "run_id"))).alias("_b"),
    )
    return agg.select(*group, "runs", "scored_runs", "best", "mean_best",
                      F.col("_b.run_id").cast("bigint").alias("best_run"))


def resumed_runs(log: DataFrame) -> DataFrame:
    """Runs with an epoch whose val_loss has two or more distinct rows."""
    rows = distinct_rows(log)
    latest = F.max("logged_at").over(Window.partitionBy(*LOG_KEY))
    lost_per_run = (rows.withColumn("_latest", latest)
                    .groupBy("run_id")
                    .agg(F.sum(F.when(F.col("logged_at") < F.col("_latest"), 1).otherwise(0))
                         .cast("bigint").alias("lost_rows")))
    redone = (rows.where(F.col("metric") == VAL_LOSS).groupBy("run_id", "epoch")
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2))
    per_run = redone.groupBy("run_id").agg(
        F.min("epoch").cast("int").alias("first_redone"),
        F.max("epoch").cast("int").alias("last_redone"),
        F.count(F.lit(1)).cast("int").alias("redone_epochs"))
    return per_run.join(lost_per_run, "run_id", "left").select(
        "run_id", "first_redone", "last_redone", "redone_epochs",
        F.coalesce("lost_rows", F.lit(0)).cast("bigint").alias("lost_rows"))


def delay_seconds(received: str = "received_at", logged: str = "logged_at") -> Column:
    return seconds_between(logged, received)


def late_arrivals(log: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    delay = delay_seconds()
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(delay > late_seconds, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(delay).alias("max_delay"),
        F.max("received_at").alias("latest_received"),
    )


def training_run_summary(clean: DataFrame, runs: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """One row per run: epochs run, best epoch and loss, early-stop epoch,
    divergence. An epoch's loss is the one logged last, so a redone epoch has
    only its later value."""
    vals = epoch_values(clean, VAL_LOSS)
    epochs_run = vals.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("epochs_run"))
    diverged = (clean.where(F.col("metric").isin(TRAIN_STEP, VAL_LOSS) & F.col("ends_nan"))
                .groupBy("run_id").agg(F.lit(True).alias("diverged")))
    best = best_epoch(vals.withColumn("metric", F.lit(VAL_LOSS)))
    stop = early_stopping(clean, patience).select("run_id", F.col("stop_epoch").alias("early_stop_epoch"))
    out = (runs.select("run_id", "trainer", "experiment_type")
           .join(epochs_run, "run_id", "left")
           .join(best, "run_id", "left")
           .join(stop, "run_id", "left")
           .join(diverged, "run_id", "left"))
    return out.select(
        "run_id", "trainer", "experiment_type",
        F.coalesce("epochs_run", F.lit(0)).cast("int").alias("epochs_run"),
        "best_epoch", F.col("val_loss").alias("best_val_loss"),
        F.col("early_stop_epoch").cast("int").alias("early_stop_epoch"),
        F.coalesce("diverged", F.lit(False)).alias("diverged"),
    )
