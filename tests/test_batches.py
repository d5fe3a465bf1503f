"""Padded batches, placeholder targets and batch errors against brute force.

All examples and sequences below are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rnaspark.operators import batches as bt
from rnaspark.operators import models as md
from rnaspark.operators import scoring as sc

SHAPE = ("sequence_id string, experiment_type string, split string, length int, "
         "tokens array<struct<nucleotide:int,pairing:int>>, reactivity array<float>")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """37 examples with gaps, NaN values and unknown codes, and their rows."""
    draw = random.Random(5)
    rows = []
    for i in range(37):
        n = draw.choice([12, 15, 16, 16, 20, 33])
        tokens = [(draw.choice([1, 2, 3, 4, None]), draw.choice([0, 1, 4, 6, None])) for _ in range(n)]
        values = [draw.choice([None, float("nan"), 0.0, 0.25, 1.5]) for _ in range(n)]
        rows.append((f"s{draw.randrange(10**6):06d}{i}", "2A3_MaP", "train", n, tokens, values))
    path = str(tmp_path_factory.mktemp("batches") / "examples")
    spark.createDataFrame(rows, SHAPE).repartition(5).write.parquet(path)
    return spark.read.parquet(path), rows


def batches_of(rows, size):
    usable = sorted((r for r in rows if r[3] > 15), key=lambda r: (r[3], r[0]))
    return [usable[i:i + size] for i in range(0, len(usable), size)]


def same(a, b):
    """Equal, with NaN equal to itself."""
    return np.array_equal(np.array(a, dtype=float), np.array(b, dtype=float), equal_nan=True)


def test_padded_batches_match_brute_force(stored):
    table, rows = stored
    got = {r.sequence_id: r for r in bt.pad_batch(bt.batched_examples(table, 4)).collect()}
    assert len(got) == sum(r[3] > 15 for r in rows)
    for number, batch in enumerate(batches_of(rows, 4)):
        width = max(r[3] for r in batch)
        for name, _, _, n, tokens, values in batch:
            row, missing = got[name], width - n
            one_hot = [[float(nuc == slot + 1) for slot in range(4)] + [float(pair == slot) for slot in range(5)]
                       for nuc, pair in tokens]
            assert row.batch_id == number
            assert row.features == one_hot + [[-5.0] * 9] * missing
            assert [v is None for v in row.target] == [v is None for v in values] + [False] * missing
            assert same(row.target, values + [-5.0] * missing)
            assert row.filled_target == [v if v is not None and v > -4 else 0.0 for v in values] + [0.0] * missing
            assert row.mask == [True] * n + [False] * missing


@pytest.mark.parametrize("count_padding", [False, True])
def test_batch_errors_match_brute_force(stored, count_padding):
    table, rows = stored
    means = {(1, 0): 0.5, (2, None): 0.125, (None, 4): 1.0}
    found = md.batch_mse(bt.batched_examples(table, 4), md.context_predictor(means, 0.25), count_padding)
    got = {r.batch_id: r for r in found.collect()}
    expected = batches_of(rows, 4)
    assert set(got) == set(range(len(expected)))
    for number, batch in enumerate(expected):
        width, errors = max(r[3] for r in batch), []
        for _, _, _, n, tokens, values in batch:
            for token, value in zip(tokens, values):
                measured = value is not None and not math.isnan(value)
                if measured or count_padding:
                    errors.append((means.get(token, 0.25) - (value if measured else 0.0)) ** 2)
            if count_padding:
                errors += [0.25 ** 2] * (width - n)
        assert (got[number].rows, got[number].cells) == (len(batch), len(errors))
        assert got[number].mse == pytest.approx(sum(errors) / len(errors))


def test_scoring_batches_and_placeholders_match_brute_force(spark):
    sequences = ["ACGUN", "GG", "", "CUYPA", "A", "UUU", "GCGCGCGC"]
    starts = [70, 10, 40, 20, 90, 50, 100]
    rows = [(f"t{i}", s, start, start + len(s) - 1) for i, (s, start) in enumerate(zip(sequences, starts))]
    table = spark.createDataFrame(rows, "sequence_id string, sequence string, id_min bigint, id_max bigint")
    batches = {r.sequence_id: r for r in sc.scoring_batches(table).collect()}
    targets = {r.sequence_id: r.target for r in sc.placeholder_targets(table, fill_dms=0.75, fill_2a3=0.5).collect()}
    ordered = sorted(rows, key=lambda r: r[2])
    for i, (name, sequence, _, _) in enumerate(ordered):
        width = max(len(r[1]) for r in ordered[i // 2 * 2:i // 2 * 2 + 2])
        n, padding = len(sequence), [[-5.0, -5.0]] * (width - len(sequence))
        row = batches[name]
        assert (row.batch, row.width) == (i // 2, width)
        assert row.features == [[float(c in "AGP"), float(c in "CUY")] for c in sequence] + padding
        assert row.placeholder == [[1.0, 1.0]] * n + padding
        assert row.mask == [True] * n + [False] * len(padding)
        assert targets[name] == [[0.75, 0.5]] * n + padding
