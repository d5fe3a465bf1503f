"""A small saved scorer: each base reacts by its own weight and a tenth of the
next base's. It stands in wherever a trained two-value model isn't at hand."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.functions.arrays import chars
from rnaspark.functions.codes import RNA_ALPHABET
from rnaspark.operators.inference import ModelFactory, score_features

# DMS and 2A3 weight of each base.
DEFAULT_WEIGHTS = {"A": (0.6, 0.5), "C": (0.5, 0.3), "G": (0.1, 0.4), "U": (0.2, 0.35)}


class BaseWeights:
    """Model over one-hot bases with two outputs per position (DMS, 2A3)."""

    def __init__(self, weights: Mapping[str, tuple[float, float]] = DEFAULT_WEIGHTS):
        self.weights = np.array([weights.get(base, (0.0, 0.0)) for base in RNA_ALPHABET])

    def __call__(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        own = np.where(mask[..., None], x, 0) @ self.weights
        following = np.zeros_like(own)
        following[:, :-1] = own[:, 1:]
        return own + following / 10


def save_base_weights(spark: SparkSession, path: str,
                      weights: Mapping[str, tuple[float, float]] = DEFAULT_WEIGHTS) -> None:
    rows = [(base, float(dms), float(a2a3)) for base, (dms, a2a3) in weights.items()]
    spark.createDataFrame(rows, "base string, dms double, a2a3 double").coalesce(1).write.parquet(path)


def load_base_weights(spark: SparkSession, path: str) -> ModelFactory:
    """The saved model, ready to be built in each task; it has one row per base."""
    saved = spark.read.parquet(path).where(F.col("base").isin(*RNA_ALPHABET)).collect()
    weights = {r["base"]: (r["dms"], r["a2a3"]) for r in saved}
    return lambda: BaseWeights(weights)


def one_hot_bases(sequence: Column | str = "sequence") -> Column:
    """Four floats per character, for A, C, G and U; any other character gives zeros."""
    return F.transform(chars(sequence), lambda c: F.array(*[(c == base).cast("float") for base in RNA_ALPHABET]))


def predict_bases(sequences: DataFrame, model: ModelFactory, keep: tuple[str, ...], batch_size: int = 32,
                  tasks: int | None = None) -> DataFrame:
    """The ``keep`` columns of ``sequences`` with the arrays ``pred_dms`` and ``pred_2a3``."""
    return score_features(sequences, one_hot_bases(), {"m": model}, {"pred_dms": ("m", 0), "pred_2a3": ("m", 1)},
                          channels=len(RNA_ALPHABET), batch_size=batch_size, keep=keep, tasks=tasks)
