"""Whitened vectors against numpy on built rows."""

from __future__ import annotations

import math

import numpy as np

from rnaspark.llm.embedding_whitening import whiten

NAMES = "vec_id long, embedding array<float>, idx string, x string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "i", "x") for i, v in rows], NAMES)


def test_equals_numpy(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, []), (2002, [math.nan] * 6), (2003, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2004, [math.inf] * 6), (2005, [1.0, 2.0])]
    got = whiten(table(spark, rows + odd).repartition(4), components=4, block_rows=64).collect()

    x = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n} and {r.vec_id for r in got} == {i for i, _ in rows}
    assert max(r.identity_error for r in got) < 1e-9
    place = {i: k for k, (i, _) in enumerate(rows)}
    for component in range(1, 5):
        axis, value = vectors[:, -component], values[-component]
        want = (x - sums / n) @ axis / math.sqrt(value)
        mine = {r.vec_id: r for r in got if r.component == component}
        sign = np.sign(mine[0].whitened * want[0])
        for i, r in mine.items():
            assert math.isclose(r.whitened, sign * want[place[i]], abs_tol=1e-7)
            assert math.isclose(r.explained, value / values.sum(), rel_tol=1e-9)
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place[i]], sums))


def test_small_and_flat_tables(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, None)])).count() == 0
    # The second entry never varies, so there is one component only.
    got = whiten(table(spark, [(1, [1.0, 5.0]), (1, [1.0, 5.0]), (None, [3.0, 5.0]), (3, [3e38, 5.0])])).collect()
    assert len(got) == 4 and {r.component for r in got} == {1} and all(math.isfinite(r.whitened) for r in got)
