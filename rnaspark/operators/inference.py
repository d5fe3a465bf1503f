"""Distributed scoring with a caller-supplied model through ``mapInArrow``.

Each task sorts its rows by length, cuts them into small batches, pads each
batch to its own longest sequence with -5, calls the model once per batch on
a NumPy array ``[B, L, C]`` and strips the padding from the result. The model
is built once per task by a factory, so heavy weights load once per task,
not once per row. Only Arrow batches cross into Python; nothing is collected.

A model is any callable ``model(x, mask) -> y`` with ``x`` of shape
``[B, L, C]`` (float32), ``mask`` of shape ``[B, L]`` (bool, true for real
positions) and ``y`` of shape ``[B, L, K]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.functions.arrays import PAD_VALUE, purine_pyrimidine

#: About a minute of work for a mid-sized network on one core.
BASES_PER_TASK = 4_000_000
LENGTH = "_length"

ModelFactory = Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]


class PositionwiseLinear:
    """``y[b, l] = x[b, l] @ weight + bias`` at every position: a small,
    exactly reproducible model for pipelines and tests."""

    def __init__(self, weight: Sequence[Sequence[float]], bias: Sequence[float]):
        self.weight = np.asarray(weight, dtype=np.float32)
        self.bias = np.asarray(bias, dtype=np.float32)

    def __call__(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return x @ self.weight + self.bias


# Default two-channel scorer over purine/pyrimidine features: channel 0 is
# DMS, channel 1 is 2A3.
DEFAULT_WEIGHT = ((0.5, 0.25), (0.125, 0.375))
DEFAULT_BIAS = (0.0625, 0.125)


def default_model() -> PositionwiseLinear:
    return PositionwiseLinear(DEFAULT_WEIGHT, DEFAULT_BIAS)


def _batches_of(features, lengths: np.ndarray, channels: int, batch_size: int):
    """Yield (row slice, padded x, mask) for consecutive groups of rows."""
    flat = np.asarray(features.flatten().flatten().to_numpy(zero_copy_only=False), dtype=np.float32)
    flat = flat.reshape(-1, channels) if flat.size else np.zeros((0, channels), dtype=np.float32)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    for lo in range(0, len(lengths), batch_size):
        hi = min(lo + batch_size, len(lengths))
        width = int(lengths[lo:hi].max()) if hi > lo else 0
        x = np.full((hi - lo, width, channels), PAD_VALUE, dtype=np.float32)
        mask = np.zeros((hi - lo, width), dtype=bool)
        for j, row in enumerate(range(lo, hi)):
            n = int(lengths[row])
            x[j, :n] = flat[starts[row]:starts[row] + n]
            mask[j, :n] = True
        yield lo, hi, x, mask


def _list_column(arrays: list[np.ndarray]):
    import pyarrow as pa

    lengths = np.array([len(a) for a in arrays], dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    values = np.concatenate(arrays).astype(np.float32) if arrays else np.zeros(0, dtype=np.float32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.float32()))


def _scorer(model_factories: dict[str, ModelFactory], outputs: dict[str, tuple[str, int]],
            channels: int, batch_size: int, keep: Sequence[str]):
    """Per-partition function: ``outputs`` maps an output column to
    (model name, model output channel)."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        models = {name: factory() for name, factory in model_factories.items()}
        for rb in batches:
            lengths = rb.column(LENGTH).to_numpy(zero_copy_only=False).astype(np.int64)
            results: dict[str, list[np.ndarray]] = {c: [] for c in outputs}
            for lo, hi, x, mask in _batches_of(rb.column("features"), lengths, channels, batch_size):
                predicted = {name: np.asarray(m(x, mask), dtype=np.float32) for name, m in models.items()}
                for col, (name, channel) in outputs.items():
                    y = predicted[name]
                    y = y[..., channel] if y.ndim == 3 else y
                    for j, row in enumerate(range(lo, hi)):
                        results[col].append(y[j, :int(lengths[row])])
            columns = [rb.column(k) for k in keep] + [_list_column(results[c]) for c in outputs]
            yield pa.RecordBatch.from_arrays(columns, names=list(keep) + list(outputs))

    return run


def scoring_tasks(sequences: DataFrame, bases_per_task: int = BASES_PER_TASK) -> int:
    """As many tasks as the cluster has cores, or more if one would get more than ``bases_per_task`` bases."""
    bases = sequences.agg(F.sum(F.length("sequence").cast("long"))).first()[0] or 0
    return max(sequences.sparkSession.sparkContext.defaultParallelism, -(-bases // bases_per_task))


def score_features(sequences: DataFrame, features: Column, model_factories: dict[str, ModelFactory],
                   outputs: dict[str, tuple[str, int]], channels: int, batch_size: int = 32,
                   keep: Sequence[str] = ("sequence_id",), tasks: int | None = None) -> DataFrame:
    """Apply models to ``features``, an ``array<array<float>>`` of ``channels``
    made from the column ``sequence``; one ``array<float>`` per output column.

    Rows are dealt out to ``tasks`` tasks (see ``scoring_tasks`` if not given):
    inference costs far more than moving the sequences. Features, which take
    many times the room, are only built where they are used."""
    schema = ", ".join([f"{c} {sequences.schema[c].dataType.simpleString()}" for c in keep]
                       + [f"{c} array<float>" for c in outputs])
    dealt = sequences.select(*dict.fromkeys([*keep, "sequence"])).repartition(tasks or scoring_tasks(sequences))
    ready = dealt.sortWithinPartitions(F.length("sequence")).select(
        *keep, features.alias("features"), F.length("sequence").alias(LENGTH))
    return ready.mapInArrow(_scorer(model_factories, outputs, channels, batch_size, keep), schema)


def predictions_to_rows(scored: DataFrame, dms: str, a2a3: str) -> DataFrame:
    """One submission row per output id from per-sequence prediction arrays."""
    exploded = scored.select("id_min", "id_max", dms, a2a3, F.explode(
        F.when(F.col("id_max") >= F.col("id_min"), F.sequence("id_min", "id_max"))
        .otherwise(F.array().cast("array<bigint>"))).alias("id"))
    i = (F.col("id") - F.col("id_min") + 1).cast("int")
    return exploded.select(F.col("id").cast("bigint").alias("id"),
                           F.try_element_at(dms, i).cast("float").alias("reactivity_DMS_MaP"),
                           F.try_element_at(a2a3, i).cast("float").alias("reactivity_2A3_MaP"))


def score_sequences(test_sequences: DataFrame, model_factory: ModelFactory = default_model,
                    batch_size: int = 32) -> DataFrame:
    """Submission rows from one two-channel model (channel 0 DMS, 1 2A3)."""
    scored = score_features(test_sequences, purine_pyrimidine("sequence"), {"m": model_factory},
                            {"pred_dms": ("m", 0), "pred_2a3": ("m", 1)}, channels=2,
                            batch_size=batch_size, keep=("sequence_id", "id_min", "id_max"))
    return predictions_to_rows(scored, "pred_dms", "pred_2a3")


def score_per_experiment(test_sequences: DataFrame, dms_factory: ModelFactory, a2a3_factory: ModelFactory,
                         batch_size: int = 32) -> DataFrame:
    """Submission rows from one one-channel model per experiment, applied in
    the same pass, so the two results line up by position without a join."""
    scored = score_features(test_sequences, purine_pyrimidine("sequence"), {"dms": dms_factory, "a2a3": a2a3_factory},
                            {"pred_dms": ("dms", 0), "pred_2a3": ("a2a3", 0)}, channels=2,
                            batch_size=batch_size, keep=("sequence_id", "id_min", "id_max"))
    return predictions_to_rows(scored, "pred_dms", "pred_2a3")


def dms_model() -> PositionwiseLinear:
    """One-channel stand-in for DMS."""
    return PositionwiseLinear(((0.5,), (0.125,)), (0.0625,))


def a2a3_model() -> PositionwiseLinear:
    """One-channel stand-in for 2A3."""
    return PositionwiseLinear(((0.25,), (0.375,)), (0.125,))
