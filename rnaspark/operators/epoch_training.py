"""Training a reactivity model epoch by epoch with early stopping.

The model adds up small tables: one effect per pair of neighbouring tokens and
one per position. An epoch is one pass over all training residues that refits
one table, in turn, to what the others leave unexplained. The pass only sends
counts and sums per table entry to the driver, so its size never depends on the
data, and both losses after the epoch follow from the same sums. Each epoch's
tables are saved, so a stopped training goes on from its last epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rnaspark.functions.codes import NUCLEOTIDE_CODES, PAIRING_CLASS_COUNT
from rnaspark.operators.training_log import PATIENCE

MAX_EPOCHS = 25

# Pseudo-measurements that pull the effect of a rare table entry to 0.
PRIOR = 50

# Token codes: every base and pairing class, unknown ones included, and 0 beyond the ends.
TOKENS = (len(NUCLEOTIDE_CODES) + 1) * (PAIRING_CLASS_COUNT + 1) + 1

# Later positions share the last slot.
PLACES = 1024

# The tables: the residue's own token, its position (None), and its token with the next and the previous one.
TABLES = ((0, 0), None, (0, 1), (0, -1))

CHECKPOINT = ("start double, tables array<array<double>>, train_loss double, val_loss double, baseline_mse double, "
              "experiment_type string, epoch int")


def training_residues(examples: DataFrame) -> DataFrame:
    """One row per measured residue: its slot in each table, value and split."""
    codes = F.transform("tokens", lambda t: F.coalesce(t["nucleotide"], F.lit(0)) * (PAIRING_CLASS_COUNT + 1)
                        + F.coalesce(t["pairing"], F.lit(PAIRING_CLASS_COUNT)) + 1)
    coded = examples.select("experiment_type", "split", "reactivity", F.concat(F.array(F.lit(0)), codes, F.array(F.lit(0))).alias("codes"))
    size = F.size("reactivity")
    shifted = {f"t{d + 1}": F.slice("codes", d + 2, size) for d in (-1, 0, 1)}
    zipped = F.arrays_zip(*[c.alias(name) for name, c in shifted.items()], F.col("reactivity").alias("value"),
                          F.sequence(F.lit(0), size - 1).alias("place"))
    rows = coded.where(size > 0).select("experiment_type", "split", F.inline(zipped))
    slots = [F.least("place", F.lit(PLACES - 1)) if pair is None else F.col(f"t{pair[0] + 1}") * TOKENS + F.col(f"t{pair[1] + 1}")
             for pair in TABLES]
    return rows.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "experiment_type", "split", F.col("value").cast("double").alias("value"), *[s.cast("int").alias(f"s{i}") for i, s in enumerate(slots)])


def predicted(start: float, tables: Sequence[Sequence[float]]) -> Column:
    """The model as a column over ``training_residues``."""
    total = F.lit(float(start))
    for i, effects in enumerate(tables):
        if any(effects):
            total = total + F.get(F.expr(f"array({','.join(f'{float(e)!r}D' for e in effects)})"), F.col(f"s{i}"))
    return total


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    """Saved epochs; ``is_best`` marks the lowest validation loss, the first of equal ones."""
    try:
        epochs = spark.read.schema(CHECKPOINT).parquet(path)
    except AnalysisException:
        epochs = spark.createDataFrame([], CHECKPOINT)
    best_first = Window.partitionBy("experiment_type").orderBy(F.col("val_loss").asc_nulls_last(), "epoch")
    return epochs.withColumn("is_best", (F.row_number().over(best_first) == 1) & F.col("val_loss").isNotNull())


def should_stop(losses: Sequence[float | None], patience: int = PATIENCE) -> bool:
    """True once ``patience`` epochs in a row were no better than all before them."""
    best, since = math.inf, 0
    for loss in losses:
        since = 0 if loss is not None and loss < best else since + 1
        best = min(best, loss) if since == 0 else best
    return since >= patience


def validation_loss(residues: DataFrame, start: float, tables: Sequence[Sequence[float]]) -> float | None:
    return residues.where("split = 'val'").agg(F.avg(F.pow(F.col("value") - predicted(start, tables), 2))).first()[0]


def train(spark: SparkSession, residues: DataFrame, experiment: str, path: str, max_epochs: int = MAX_EPOCHS,
          patience: int = PATIENCE) -> None:
    """Trains until validation stops improving, saving each epoch under ``path``;
    goes on after the epochs already there. Without training rows nothing is saved."""
    rows = residues.where(F.col("experiment_type") == experiment)
    done = read_epochs(spark, path).where(F.col("experiment_type") == experiment).orderBy("epoch").collect()
    if done:
        start, baseline = done[-1]["start"], done[-1]["baseline_mse"]
        tables = [np.array(t) for t in done[-1]["tables"]]
    else:
        start = rows.where("split = 'train'").agg(F.avg("value")).first()[0]
        if start is None:
            return
        tables = [np.zeros(PLACES if pair is None else TOKENS * TOKENS) for pair in TABLES]
        baseline = validation_loss(rows, start, tables)
    losses = [r["val_loss"] for r in done]
    while len(losses) < max_epochs and not should_stop(losses, patience):
        epoch = len(losses)
        turn = epoch % len(TABLES)
        left = F.col("value") - predicted(start, tables)
        sums = rows.select("split", F.col(f"s{turn}").alias("slot"), left.alias("left")).groupBy("split", "slot").agg(
            F.count(F.lit(1)).alias("n"), F.sum("left").alias("left"), F.sum(F.col("left") * F.col("left")).alias("squares")).collect()
        change = np.zeros_like(tables[turn])
        for r in sums:
            if r["split"] == "train":
                change[r["slot"]] = r["left"] / (r["n"] + PRIOR)

        def loss(split: str) -> float | None:
            part = [r for r in sums if r["split"] == split]
            error = math.fsum(r["squares"] - 2 * change[r["slot"]] * r["left"] + r["n"] * change[r["slot"]] ** 2 for r in part)
            return float(error) / sum(r["n"] for r in part) if part else None

        tables[turn] = tables[turn] + change
        losses.append(loss("val"))
        saved = (float(start), [t.tolist() for t in tables], loss("train"), losses[-1], baseline)
        spark.createDataFrame([saved], CHECKPOINT.partition(", experiment_type")[0]).coalesce(1).write.parquet(
            f"{path.rstrip('/')}/experiment_type={experiment}/epoch={epoch}")
