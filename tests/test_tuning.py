"""Cross-validation of the reactivity model, against plain least squares."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from rnaspark.operators import tuning
from rnaspark.plans import modeling, preparation

TOKENS = "array<struct<nucleotide:int,pairing:int>>"
EXAMPLES = f"sequence_id string, experiment_type string, tokens {TOKENS}, reactivity array<float>, length int, split string"


def _bucket(sequence_id):
    return int(hashlib.md5(f"1357:{sequence_id}".encode()).hexdigest()[:8], 16) % 100


def _plain_errors(examples, neighbours):
    """Mean squared error of each fold, of all folds and of validation residues, by least squares."""
    x, y, fold = [], [], []
    for name, _, tokens, values, _, split in examples:
        for i, value in enumerate(values):
            if value is None or value != value:
                continue
            row = np.zeros(100)
            row[tokens[i][0] * 10 + tokens[i][1]] = 1
            if neighbours:
                row[60 + (tokens[i - 1][0] if i else 0)] = row[70 + (tokens[i + 1][0] if i + 1 < len(tokens) else 0)] = 1
            row[80:83] = np.sin(26 + i), np.cos(26 + i), 1
            x.append(row)
            y.append(np.float32(value))
            fold.append(_bucket(name) % 5 if split == "train" else -1)
    x, y, fold = np.array(x), np.array(y, dtype=float), np.array(fold)

    def squares(fitted, judged):
        return (y[judged] - x[judged] @ np.linalg.lstsq(x[fitted], y[fitted], rcond=None)[0]) ** 2

    errors = [squares((fold >= 0) & (fold != f), fold == f) for f in range(5)]
    return [e.mean() for e in errors], np.concatenate(errors).mean(), squares(fold >= 0, fold < 0).mean()


def test_errors_equal_least_squares_on_single_residues(spark, tmp_path):
    rng = np.random.default_rng(5)
    made = []
    for i in range(120):
        bases, pairing = rng.integers(1, 5, 30), rng.integers(0, 2, 30)
        values = bases / 4 + pairing / 3 + np.roll(bases, 1) / 5 + rng.normal(0, 0.2, 30)
        made.append((f"s{i}", "2A3_MaP", [(int(b), int(p)) for b, p in zip(bases, pairing)],
                     [None if j % 7 == 3 else float("nan") if j % 11 == 5 else float(v) for j, v in enumerate(values)], 30,
                     "train" if _bucket(f"s{i}") < 80 else "val"))
    made.append(("empty", "2A3_MaP", [], [], 0, "train"))
    rows = tuning.merged_residues(spark.createDataFrame(made, EXAMPLES)).cache()
    assert rows.where("n > 1").count() > 0

    settings = (tuning.Setting(False, 1, 1e-9), tuning.Setting(True, 1, 1e-9))
    found = tuning.tune(rows, str(tmp_path / "models"), settings, ("2A3_MaP", "DMS_MaP")).collect()
    assert len(found) == 10 and {r["experiment_type"] for r in found} == {"2A3_MaP"}
    for setting in settings:
        folds, overall, val = _plain_errors(made, setting.neighbours)
        mine = sorted((r for r in found if r["setting"] == str(setting)), key=lambda r: r["fold"])
        assert [r["fold_mse"] for r in mine] == pytest.approx(folds, rel=1e-5)
        assert mine[0]["cv_mse"] == pytest.approx(overall, rel=1e-5)
        assert [r["chosen"] for r in mine] == [setting.neighbours] * 5
    assert found[0]["val_mse"] == pytest.approx(val, rel=1e-5)
    rows.unpersist()


def test_residues_of_one_fold_cannot_be_judged(spark, tmp_path):
    one = [("a", "DMS_MaP", [(1, 0), (2, 1), (3, None)], [0.5, 1.0, 0.25], 3, "train")]
    found = tuning.tune(tuning.merged_residues(spark.createDataFrame(one, EXAMPLES)), str(tmp_path / "one")).collect()
    assert len(found) == len(tuning.SETTINGS) and sum(r["chosen"] for r in found) == 1
    assert {(r["n_fold"], r["fold_mse"], r["cv_mse"], r["val_mse"]) for r in found} == {(3, None, None, None)}
    nothing = tuning.merged_residues(spark.createDataFrame([], EXAMPLES))
    assert tuning.tune(nothing, str(tmp_path / "none")).isEmpty()


def test_the_plain_setting_equals_the_fitted_model(spark, small_dir, tmp_path):
    fitted = {r["experiment_type"]: r for r in modeling.fit_reactivity_model(spark, small_dir).collect()}
    rows = tuning.merged_residues(preparation.examples(spark, small_dir)).cache()
    found = tuning.tune(rows, str(tmp_path / "models"), tuning.SETTINGS[:1]).collect()
    for experiment, r in fitted.items():
        mine = [f for f in found if f["experiment_type"] == experiment]
        assert sum(f["n_fold"] for f in mine) == r["n_train"]
        assert mine[0]["val_mse"] == pytest.approx(r["val_mse"], rel=1e-5)
    rows.unpersist()
