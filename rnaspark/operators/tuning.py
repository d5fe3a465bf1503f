"""Choosing the settings of a reactivity model by cross-validation.

Measured residues that no setting can tell apart (same token, neighbouring bases,
position, experiment and fold) are merged into one row with their number, mean
and variance. A weighted fit on these rows equals a fit on the residues but for
rounding, and so does every error. Their number depends on how long sequences are, not on how
many there are, so the data is read once for all settings and folds.

Folds are made of whole sequences. Validation sequences have no fold: they only
judge the chosen settings at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rnaspark.functions.codes import NUCLEOTIDE_CODES
from rnaspark.functions.hashing import hash_bucket
from rnaspark.operators.examples import SPLIT_SEED
from rnaspark.operators.models import CONTEXT_METADATA, context_index
from rnaspark.operators.profiles import EXPERIMENTS
from rnaspark.operators.structures import LEADER

FOLDS = 5

# Fits that run at the same time; each is a few small jobs.
PARALLEL_FITS = 8

BASE_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(NUCLEOTIDE_CODES) + 1}}

REPORT = ("experiment_type string, setting string, fold int, n_fold bigint, fold_mse double, cv_mse double, "
          "chosen boolean, val_mse double")


class Setting(NamedTuple):
    """``neighbours``: whether the bases before and after count. ``waves``: sine and
    cosine pairs that describe the position. ``ridge``: penalty on large weights."""

    neighbours: bool
    waves: int
    ridge: float

    def __str__(self) -> str:
        return f"neighbours={'yes' if self.neighbours else 'no'} ridge={self.ridge:g} waves={self.waves}"


SETTINGS = (Setting(False, 4, 1e-6), Setting(True, 4, 1e-6), Setting(True, 4, 1e-2), Setting(True, 8, 1e-6))


def merged_residues(examples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Measured residues by what the models see of them: ``n``, ``label`` (mean)
    and ``variance``. ``fold`` is null for validation sequences."""
    size = F.size("tokens")
    bases = F.transform("tokens", lambda t: F.coalesce(t["nucleotide"], F.lit(0)))
    fold = F.when(F.col("split") == "train", hash_bucket(SPLIT_SEED, "sequence_id") % folds)
    padded = examples.where(size > 0).select("experiment_type", fold.alias("fold"), "tokens", "reactivity",
                                             F.concat(F.array(F.lit(0)), bases, F.array(F.lit(0))).alias("bases"))
    rows = padded.select("experiment_type", "fold", F.inline(F.arrays_zip(
        F.col("tokens").alias("token"), F.col("reactivity").alias("value"),
        F.slice("bases", F.lit(1), size).alias("before"), F.slice("bases", F.lit(3), size).alias("after"),
        F.sequence(F.lit(LEADER + 1), size + LEADER).alias("position"))))
    seen = rows.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "experiment_type", "fold", "position",
        context_index(F.col("token.nucleotide"), F.col("token.pairing")).alias("context", metadata=CONTEXT_METADATA),
        *[F.col(side).cast("double").alias(side, metadata=BASE_METADATA) for side in ("before", "after")],
        F.col("value").cast("double").alias("value"))
    return seen.groupBy("experiment_type", "fold", "position", "context", "before", "after").agg(
        F.count("*").cast("double").alias("n"), F.avg("value").alias("label"), F.var_pop("value").alias("variance"))


def pipeline(setting: Setting) -> Pipeline:
    """From the columns of ``merged_residues`` to ``prediction``."""
    waves = {f"{wave}_{i}": f"{wave}((position - 1) / {10000 ** (i / setting.waves)!r}D)"
             for i in range(setting.waves) for wave in ("sin", "cos")}
    codes = ["context", "before", "after"] if setting.neighbours else ["context"]
    encoded = [f"{code}_vec" for code in codes]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in waves.items())} FROM __THIS__"),
        OneHotEncoder(inputCols=codes, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *waves], outputCol="features"),
        LinearRegression(weightCol="n", regParam=setting.ridge, solver="normal")])


def mean_squared_error(model: PipelineModel, rows: DataFrame) -> float | None:
    """Error over the residues behind ``rows``; None if there are none."""
    error = F.col("n") * (F.col("variance") + F.pow(F.col("label") - F.col("prediction"), 2))
    return model.transform(rows).agg(F.try_divide(F.sum(error), F.sum("n"))).first()[0]


def tune(rows: DataFrame, model_path: str, settings: Sequence[Setting] = SETTINGS,
         experiments: Sequence[str] = EXPERIMENTS) -> DataFrame:
    """Judges every setting on each fold by a fit on the others, saves a model with
    the best setting of each experiment under ``model_path``, and reads it back for
    its error on validation rows.

    ``rows`` are stored ``merged_residues``. Equally good settings: the smaller name
    is chosen. An experiment whose residues all lie in one fold can't be judged:
    its ``fold_mse`` and ``cv_mse`` are null and the smallest name is chosen. One
    without training residues has no rows.
    """
    of = {experiment: rows.where(F.col("experiment_type") == experiment) for experiment in experiments}
    sizes: dict[str, dict[int, int]] = {experiment: {} for experiment in experiments}
    for r in rows.where("fold is not null").groupBy("experiment_type", "fold").agg(F.sum("n").alias("n")).collect():
        if r["experiment_type"] in sizes:
            sizes[r["experiment_type"]][r["fold"]] = int(r["n"])

    def judge(experiment: str, setting: Setting, fold: int) -> float | None:
        if len(sizes[experiment]) < 2:
            return None
        model = pipeline(setting).fit(of[experiment].where(F.col("fold") != fold))
        return mean_squared_error(model, of[experiment].where(F.col("fold") == fold))

    def finish(experiment: str, setting: Setting) -> float | None:
        path = f"{model_path.rstrip('/')}/{experiment}"
        pipeline(setting).fit(of[experiment].where("fold is not null")).save(path)
        return mean_squared_error(PipelineModel.load(path), of[experiment].where("fold is null"))

    tasks = [(e, s, fold) for e in experiments for s in settings for fold in sorted(sizes[e])]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        errors = dict(zip(tasks, pool.map(lambda task: judge(*task), tasks)))
        overall = {(e, s): None if len(sizes[e]) < 2 else
                   sum(errors[e, s, fold] * n for fold, n in sizes[e].items()) / sum(sizes[e].values())
                   for e in experiments if sizes[e] for s in settings}
        chosen = {e: min(settings, key=lambda s: (overall[e, s] or 0.0, str(s))) for e in experiments if sizes[e]}
        final = dict(zip(chosen, pool.map(finish, chosen, chosen.values())))
    report = [Row(e, str(s), fold, sizes[e][fold], errors[e, s, fold], overall[e, s], s == chosen[e], final[e]) for e, s, fold in tasks]
    return rows.sparkSession.createDataFrame(report, REPORT)
