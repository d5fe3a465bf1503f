"""Reactivity models fitted and evaluated as distributed Spark jobs.

``fit_reactivity_model`` fits one MLlib pipeline per experiment on measured
training residues (squared loss), saves it, reloads it and scores the
validation residues with the reloaded copy. Features are the base x pairing
context (one-hot) and sinusoidal position features; targets never enter the
features. The normal-equation solver needs one aggregation pass per fit.

``batch_mse`` compares a context-mean predictor with the targets of padded
training batches, per batch, counting only measured cells by default.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.functions.arrays import sinusoid_features
from rnaspark.functions.codes import NUCLEOTIDE_CODES, PAIRING_CLASS_COUNT, nucleotide_code
from rnaspark.operators.examples import split_column
from rnaspark.operators.profiles import EXPERIMENTS
from rnaspark.operators.scoring import positions

# Width of the sinusoidal position features used by the regressor.
POSITION_FEATURES = 8


# Distinct context indexes: (4 bases + unknown) x (7 pairing classes + unknown).
CONTEXT_COUNT = (len(NUCLEOTIDE_CODES) + 1) * (PAIRING_CLASS_COUNT + 1)

# The context column declares its number of values as ML metadata, so the
# one-hot encoder takes its size from the schema instead of scanning the data.
CONTEXT_METADATA = {"ml_attr": {"type": "nominal", "num_vals": CONTEXT_COUNT}}


def context_index(nucleotide: Column | str = "nucleotide", pairing: Column | str = "pairing") -> Column:
    """One index per (base, pairing class) pair; NULL codes get their own slot."""
    n = F.col(nucleotide) if isinstance(nucleotide, str) else nucleotide
    p = F.col(pairing) if isinstance(pairing, str) else pairing
    return (F.coalesce(n, F.lit(0)) * F.lit(PAIRING_CLASS_COUNT + 1)
            + F.coalesce(p, F.lit(PAIRING_CLASS_COUNT))).cast("double")


def model_inputs(residues: DataFrame, seed: int = 1357, with_structure: bool = True) -> DataFrame:
    """Measured residues with features, label and split. Without structure the
    pairing class is unknown everywhere, as it is for sequences to score."""
    if not with_structure:
        residues = residues.withColumn("pairing", F.lit(None).cast("int"))
    measured = residues.where(F.col("reactivity").isNotNull() & ~F.isnan("reactivity"))
    return measured.select(
        "sequence_id", "experiment_type", "position",
        context_index().alias("context", metadata=CONTEXT_METADATA),
        array_to_vector(sinusoid_features("position", POSITION_FEATURES)).alias("position_vec"),
        F.col("reactivity").cast("double").alias("label"),
        split_column("sequence_id", seed).alias("split"),
    )


def reactivity_pipeline(reg_param: float = 1e-6) -> Pipeline:
    # The context has at most (4 + 1) x (7 + 1) values; keep every index so
    # unseen contexts still encode (all zeros) at scoring time.
    encoder = OneHotEncoder(inputCols=["context"], outputCols=["context_vec"], dropLast=True,
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["context_vec", "position_vec"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                                  regParam=reg_param, elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[encoder, assembler, regression])


def fit_reactivity_model(residues: DataFrame, model_path: str, seed: int = 1357,
                         experiments: tuple[str, ...] = EXPERIMENTS, inputs: DataFrame | None = None) -> DataFrame:
    """Fit, save, reload and evaluate one model per experiment.

    Returns one row per experiment: training and validation residue counts,
    the validation MSE of predicting the training mean, and the validation
    MSE of the reloaded model. ``inputs`` may pass ``model_inputs(residues)``
    already written to a table, so the fitting passes scan that table.
    ``model_path`` must not hold models yet.
    """
    inputs = inputs if inputs is not None else model_inputs(residues, seed)

    def fit_one(experiment: str) -> DataFrame:
        rows = inputs.where(F.col("experiment_type") == experiment)
        train = rows.where(F.col("split") == "train")
        path = f"{model_path.rstrip('/')}/{experiment}"
        reactivity_pipeline().fit(train).write().save(path)
        reloaded = PipelineModel.load(path)
        return reloaded.transform(rows.where(F.col("split") == "val")).select("experiment_type", "label", "prediction")

    # The per-experiment fits are independent Spark jobs; submitting them from
    # separate driver threads lets them share the cluster at once.
    with ThreadPoolExecutor(max_workers=max(1, len(experiments))) as pool:
        scored_parts = list(pool.map(fit_one, experiments))
    scored = scored_parts[0]
    for part in scored_parts[1:]:
        scored = scored.unionByName(part)
    trained = (inputs.where((F.col("split") == "train") & F.col("experiment_type").isin(*experiments))
               .groupBy("experiment_type").agg(F.count(F.lit(1)).alias("n_train"), F.avg("label").alias("_mean")))
    errors = scored.join(F.broadcast(trained), "experiment_type").groupBy("experiment_type").agg(
        F.count(F.lit(1)).alias("n_val"),
        F.avg(F.pow(F.col("label") - F.col("_mean"), 2)).alias("baseline_mse"),
        F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias("val_mse"))
    return trained.join(errors, "experiment_type", "left").select(
        "experiment_type", "n_train", F.coalesce("n_val", F.lit(0)).cast("bigint").alias("n_val"), "baseline_mse", "val_mse")


def context_means(residues: DataFrame) -> tuple[dict[tuple[int | None, int | None], float], float]:
    """Mean measured reactivity per (base, pairing) context and overall: at
    most (4 + 1) x (7 + 1) numbers, small enough to ship to every task."""
    measured = residues.where(F.col("reactivity").isNotNull() & ~F.isnan("reactivity"))
    rows = measured.groupBy("nucleotide", "pairing").agg(
        F.sum(F.col("reactivity").cast("double")).alias("s"), F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in rows)
    overall = sum(r["s"] for r in rows) / total if total else 0.0
    return {(r["nucleotide"], r["pairing"]): float(r["s"] / r["n"]) for r in rows}, overall


def context_predictor(means: dict[tuple[int | None, int | None], float], fallback: float):
    """Column function: predicted reactivity of one token struct."""
    def predict(token: Column) -> Column:
        expr = None
        for (nuc, pair), value in sorted(means.items(), key=lambda kv: (kv[0][0] is None, kv[0][0] or 0,
                                                                          kv[0][1] is None, kv[0][1] or 0)):
            cond = token["nucleotide"].eqNullSafe(F.lit(nuc)) & token["pairing"].eqNullSafe(F.lit(pair))
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        return (expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)).cast("double")
    return predict


def batch_mse(batched: DataFrame, predict, count_padding: bool = False) -> DataFrame:
    """Per batch: squared error of ``predict(token)`` against the targets.

    By default only measured cells count. ``count_padding=True`` reproduces
    the original loss, where unmeasured and padded cells count with target 0
    (padded cells are predicted as an unknown token).
    """
    preds = F.transform("tokens", predict)
    if count_padding:
        filled = F.transform("reactivity", lambda y: F.when(y.isNotNull() & ~F.isnan(y), y).otherwise(F.lit(0.0)))
        sse_real = F.aggregate(F.zip_with(preds, filled, lambda p, y: F.pow(p - y.cast("double"), 2)),
                               F.lit(0.0), lambda acc, v: acc + v)
        pad_pred = predict(F.struct(F.lit(None).cast("int").alias("nucleotide"),
                                    F.lit(None).cast("int").alias("pairing")))
        sse = sse_real + (F.col("batch_max_length") - F.col("length")) * F.pow(pad_pred, 2)
        cells = F.col("batch_max_length").cast("bigint")
    else:
        sq = F.zip_with(preds, F.col("reactivity"),
                        lambda p, y: F.when(y.isNotNull() & ~F.isnan(y), F.pow(p - y.cast("double"), 2)))
        sse = F.aggregate(F.filter(sq, lambda v: v.isNotNull()), F.lit(0.0), lambda acc, v: acc + v)
        cells = F.size(F.filter("reactivity", lambda y: y.isNotNull() & ~F.isnan(y))).cast("bigint")
    per_example = batched.select("batch_id", sse.alias("_sse"), cells.alias("_cells"))
    return per_example.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.sum("_cells").cast("bigint").alias("cells"),
        F.sum("_sse").alias("sse"),
        F.try_divide(F.sum("_sse"), F.sum("_cells").cast("double")).alias("mse"),
    )


def test_positions(test_sequences: DataFrame, last_position: int) -> DataFrame:
    """One row per base of each test sequence with its output id and the
    model features. Test sequences carry no structure, so the pairing class
    is unknown, as it must be in training. Positions beyond ``last_position``,
    the last one in the training data, count as that one."""
    exploded = test_sequences.select(
        "id_min", "sequence", F.explode(positions(F.length("sequence"))).alias("position"))
    base = F.expr("substring(sequence, position, 1)")
    return exploded.select(
        (F.col("id_min") + F.col("position") - 1).cast("bigint").alias("id"),
        context_index(nucleotide_code(base), F.lit(None).cast("int")).alias("context", metadata=CONTEXT_METADATA),
        F.least("position", F.lit(last_position)).alias("position"),
    ).select("id", "context", array_to_vector(sinusoid_features("position", POSITION_FEATURES)).alias("position_vec"))


def score_with_models(test_sequences: DataFrame, models: dict[str, PipelineModel], last_position: int) -> DataFrame:
    """Submission rows from one fitted pipeline per experiment, applied one
    after the other to the same position rows, so the two predictions line up
    by output id without a join. Reactivity is never below 0."""
    rows = test_positions(test_sequences, last_position)
    for experiment, model in models.items():
        rows = (model.transform(rows).withColumnRenamed("prediction", f"_pred_{experiment}")
                .drop("context_vec", "features"))
    return rows.select(
        "id",
        F.greatest("_pred_DMS_MaP", F.lit(0.0)).cast("float").alias("reactivity_DMS_MaP"),
        F.greatest("_pred_2A3_MaP", F.lit(0.0)).cast("float").alias("reactivity_2A3_MaP"),
    )
