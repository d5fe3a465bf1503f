"""Importance resampling against a plain version on built rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib

import pytest

from rnaspark.llm import target_resampling as resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def features(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_resample(docs, target):
    """Rows of (doc_id, n_features, weight, score, rank) for documents with different ids."""
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows, fit = {}, []
    for doc_id, text in docs:
        words, found = features(text)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
        if words >= 20:
            fit.append(doc_id)
    ranks = {d: i + 1 for i, d in enumerate(sorted(fit, key=lambda d: (-rows[d][2], d))[:len(fit) * 25 // 100])}
    return {(d, *rows[d], ranks.get(d)) for d in rows}


def test_equals_plain_version(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma,", "delta-", "É", "42", "\n", "x_y", "eps", "zeta", "eta", "Theta"]
    docs = [(i, " ".join(rng.choices(words[:6 + i % 6], k=rng.randrange(60)))) for i in range(300)] + [(900, None), (901, ""), (902, "  .")]
    target = [" ".join(rng.choices(words[2:6], k=30)) for _ in range(20)] + [None]
    got = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                              spark.createDataFrame([(x,) for x in target], "text string"))
    assert {tuple(r) for r in got.collect()} == plain_resample(docs, target)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    got = resampling.resample(odd_docs, no_docs, percent=50).collect()
    assert len(got) == odd_docs.count()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]  # half of the six with 20 words or more
    assert resampling.resample(no_docs, odd_docs).count() == 0


def test_long_text_in_parts(monkeypatch):
    text = "one Two three, four five\n" * 50
    whole = sorted(x for _, runs in resampling.word_runs(text, 3) for x in runs.tolist())
    monkeypatch.setattr(resampling, "PART", 7)
    assert whole == sorted(x for _, runs in resampling.word_runs(text, 3) for x in runs.tolist())


@pytest.mark.parametrize("k", [1, 2, 500, 777, 1000])
def test_kth_smallest_with_ties(spark, k):
    rows = spark.range(1000).selectExpr("id % 3 AS a", "if(id % 7 = 0, NULL, id) AS b", "id AS c")
    want = sorted((i % 3, -1 if i % 7 == 0 else i, i) for i in range(1000))[k - 1]
    found = spark.range(1).select(resampling.kth_smallest(rows, ["a", "b", "c"], k, pivots=3).alias("x")).first()["x"]
    assert found["c"] == want[2]
