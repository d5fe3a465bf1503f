"""Model jobs: fit and evaluate reactivity regressors, and per-batch error
of a predictor on padded training batches.

Each job takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.operators import batches as bt
from rnaspark.operators import epoch_training as et
from rnaspark.operators import models as md
from rnaspark.operators import tuning
from rnaspark.operators.examples import MIN_TRAINING_LENGTH
from rnaspark.operators.profiles import EXPERIMENTS
from rnaspark.plans.preparation import examples, residues, store_examples
from rnaspark.session import materialize, work_path
from rnaspark.sources.examples_store import read_examples
from rnaspark.sources.tables import TEST_SEQUENCES, read_table


def fit_reactivity_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per experiment: residue counts, baseline and model validation MSE of a
    regressor that is saved and reloaded before scoring."""
    res = residues(spark, data_dir)
    inputs = materialize(spark, md.model_inputs(res), "reactivity-model-inputs")
    return md.fit_reactivity_model(res, model_path or work_path(spark, "reactivity-model"), inputs=inputs)


def batch_mse(spark: SparkSession, data_dir: str, experiment: str = "2A3_MaP", batch_size: int = 16,
              count_padding: bool = False) -> DataFrame:
    """Per training batch: error of the per-context mean predictor fitted on
    the training residues of the experiment.

    The training examples are prepared once and written to the work folder;
    the residues behind the context means are their tokens and reactivities
    exploded together, so the preparation is not run a second time.
    """
    train = materialize(spark, examples(spark, data_dir).where(
        (F.col("experiment_type") == experiment) & (F.col("split") == "train")), "batch-mse-examples")
    train_res = train.select(F.inline(F.arrays_zip("tokens", "reactivity"))).select(
        F.col("tokens.nucleotide").alias("nucleotide"), F.col("tokens.pairing").alias("pairing"), "reactivity")
    means, overall = md.context_means(train_res)
    batched = bt.batched_examples(train, batch_size)
    return md.batch_mse(batched, md.context_predictor(means, float(overall)), count_padding)


def fit_scoring_models(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Fits and saves one regressor per experiment on what is known of a
    sequence to score: its bases and their positions. Returns the errors, as
    ``fit_reactivity_model`` does."""
    res = residues(spark, data_dir)
    inputs = materialize(spark, md.model_inputs(res, with_structure=False), "scoring-model-inputs")
    report = md.fit_reactivity_model(res, model_path, inputs=inputs)
    inputs.agg(F.max("position").alias("last_position")).write.parquet(f"{model_path.rstrip('/')}/positions")
    return report


def score_with_saved_models(test_sequences: DataFrame, model_path: str) -> DataFrame:
    """Submission rows for test sequences from models that
    ``fit_scoring_models`` saved; nothing is fitted."""
    from pyspark.ml import PipelineModel

    root = model_path.rstrip("/")
    models = {exp: PipelineModel.load(f"{root}/{exp}") for exp in EXPERIMENTS}
    last = test_sequences.sparkSession.read.parquet(f"{root}/positions").first()["last_position"]
    return md.score_with_models(test_sequences, models, last)


def score_with_fitted_models(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit one regressor per experiment on the training residues, save them,
    reload them and score every base of the test sequences: one submission
    row per output id."""
    path = model_path or work_path(spark, "reactivity-model")
    fit_scoring_models(spark, data_dir, path)
    return score_with_saved_models(read_table(spark, data_dir, TEST_SEQUENCES), path)


def train_on_stored_examples(spark: SparkSession, store: str, model_path: str) -> DataFrame:
    """Trains a model per experiment on examples that are already stored, saving
    every epoch under ``model_path``; called again, it goes on from the last one.
    The best epoch is read back and must give its validation loss again."""
    usable = read_examples(spark, store).where(F.col("length") > MIN_TRAINING_LENGTH)
    rows = materialize(spark, et.training_residues(usable), "epoch-training-residues")
    with ThreadPoolExecutor(max_workers=len(EXPERIMENTS)) as pool:
        list(pool.map(lambda experiment: et.train(spark, rows, experiment, model_path), EXPERIMENTS))
    epochs = et.read_epochs(spark, model_path)
    for best in epochs.where("is_best").collect():
        again = et.validation_loss(rows.where(F.col("experiment_type") == best["experiment_type"]), best["start"], best["tables"])
        if not math.isclose(again, best["val_loss"], rel_tol=1e-6):
            raise RuntimeError(f"the saved {best['experiment_type']} model gives a loss of {again}, not {best['val_loss']}")
    return epochs.select("experiment_type", "epoch", "train_loss", "val_loss", "baseline_mse", "is_best")


def train_with_early_stopping(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Stores the examples of a data folder, then trains on the store: losses per epoch."""
    return train_on_stored_examples(spark, store_examples(spark, data_dir), model_path or work_path(spark, "epoch-training"))


def tune_reactivity_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          store: str | None = None) -> DataFrame:
    """Compares settings of the reactivity model on five folds of the training
    sequences and saves a model with the best ones for each experiment. One row
    per experiment, setting and fold."""
    rows = materialize(spark, tuning.merged_residues(examples(spark, data_dir, store)), "merged-residues")
    return tuning.tune(rows, model_path or work_path(spark, "tuned-model"))
