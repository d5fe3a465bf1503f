"""Jobs that go on from what is stored: submissions, and quartiles by library."""

from __future__ import annotations

import shutil

import numpy as np
import pytest

from rnaspark.operators.base_weights import BaseWeights
from rnaspark.operators.inference import score_features
from rnaspark.functions.arrays import purine_pyrimidine
from rnaspark.plans import scoring_jobs
from rnaspark.streaming import library_quartiles as lq


def test_sequences_are_shuffled_not_features(spark, small_dir):
    test = scoring_jobs.load_test_sequences(spark, small_dir)
    scored = score_features(test, purine_pyrimidine("sequence"), {"m": BaseWeights}, {"y": ("m", 0)}, channels=2)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    before, after = plan.split("Exchange RoundRobinPartitioning")
    assert "features" in before and "features" not in after and "transform" not in after


def files_of(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.csv")}


def test_submission_resumes_at_unfinished_shards(spark, small_dir, tmp_path):
    test, out = scoring_jobs.load_test_sequences(spark, small_dir), tmp_path / "out"
    resume = lambda: {r.shard: r for r in scoring_jobs.resume_submission(spark, test, BaseWeights, str(out)).collect()}
    first = resume()
    assert {r.found for r in first.values()} == {"missing"} and all(r.written for r in first.values())
    whole = set(map(tuple, scoring_jobs.read_submission(spark, str(out)).collect()))
    assert len(whole) == sum(r.ids for r in first.values())

    shutil.rmtree(out / "shard=2")
    (part,) = (out / "shard=5").glob("*.csv")
    lines = part.read_text().splitlines()
    part.write_text("\n".join(lines[:-2] + lines[-3:-1]))  # one id is gone, another stands twice
    (out / "shard=5" / f".{part.name}.crc").unlink()
    untouched = {k: v for k, v in files_of(out).items() if not k.startswith(("shard=2", "shard=5"))}
    second = resume()
    assert {k for k, r in second.items() if r.written} == {2, 5}
    assert second[2].found == "missing" and second[5].found == "partial"
    assert untouched.items() <= files_of(out).items()
    assert set(map(tuple, scoring_jobs.read_submission(spark, str(out)).collect())) == whole

    before = files_of(out)
    assert not any(r.written for r in resume().values()) and files_of(out) == before


@pytest.mark.parametrize("order", [("a", "b", "c"), ("c", "a", "b", "a")])
def test_quartiles_of_libraries(spark, tmp_path, order):
    rng = np.random.default_rng(3)
    names = [f"reactivity_{i:04d}" for i in range(1, 127)]
    shape = "sequence_id string, sequence string, experiment_type string, SN_filter int, " + ", ".join(f"{n} float" for n in names)
    data = {name: rng.normal(size=(n, 126)).astype(np.float32) for name, n in (("a", 1), ("b", 300), ("c", 40))}
    for name in order:
        rows = [(str(i), "A" * 126, "DMS_MaP", 1, *v.tolist()) for i, v in enumerate(data[name])]
        odd = [("x", "A" * 126, "DMS_MaP", 0, *[9.0] * 126), ("y", "A" * 126, "other", 1, *[9.0] * 126), ("z", "A" * 126, "DMS_MaP", 1, *[None] * 126)]
        lq.add_library(spark, str(tmp_path), name, spark.createDataFrame(rows + rows[:1] + odd, shape))
    got = {r.dataset_name: r for r in lq.read_quartiles(spark, str(tmp_path)).collect()}
    seen = np.zeros(0, dtype=np.float32)
    for name in "abc":
        mine = np.maximum(data[name][:, 26:].ravel(), 0)
        seen, row = np.concatenate([seen, mine]), got[name]
        assert row.library_n == len(mine) and row.n == len(seen)
        for values, found, share in ((mine, row.library_median, 0.5), (seen, row.q1, 0.25), (seen, row.median, 0.5), (seen, row.q3, 0.75)):
            low, high = (values < found).sum() + 1, (values <= found).sum()
            wanted = np.ceil(share * len(values))
            assert low <= high and low - 0.005 * len(values) - 1 <= wanted <= high + 0.005 * len(values) + 1


def test_no_libraries(spark, tmp_path):
    assert lq.read_quartiles(spark, str(tmp_path / "none")).count() == 0
