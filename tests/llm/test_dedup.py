"""Duplicate detection against brute force."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from rnaspark.llm import embedding_dedup, simhash_dedup
from rnaspark.llm.components import connected_components
from rnaspark.llm.exact_dedup import exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups_of(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(60, 60), (None, 5)]
    links += [(300 + int(a), 300 + int(b)) for a, b in rng.integers(0, 60, (45, 2))]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of(400, [(a, b) for a, b in links if a is not None])
    linked = {x for a, b in links if a is not None and a != b for x in (a, b)}
    assert got == {x: want[x] for x in linked if want[x] != x}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_exact(rows, largest):
    by = defaultdict(list)
    for i, (doc_id, text) in enumerate(rows):
        by[(text or "").translate(LOWER)].append((doc_id is None, 0 if doc_id is None else -doc_id if largest else doc_id, i))
    out = []
    for text, members in by.items():
        keep = rows[min(members)[2]][0]
        for m in members:
            out.append((rows[m[2]][0], keep, len(members), hashlib.sha256(text.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, odd_docs, odd_dir, keep):
    for docs in (odd_docs.repartition(20), spark.read.parquet(f"{odd_dir}/documents.parquet").repartition(11)):
        got = exact_duplicates(docs, keep, fan_in=3).collect()
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        key = lambda r: tuple(str(x) for x in r)
        assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=key) == sorted(
            brute_exact(rows, keep == "largest"), key=key)
        kept = [r for r in got if r.kept]
        assert len(kept) == len({r.text_sha256 for r in got}) and all(r.doc_id == r.keep_id for r in kept)


def test_exact_duplicates_of_no_rows(no_docs):
    assert exact_duplicates(no_docs).count() == 0


def plain_simhash(text):
    words = [w for w in "".join(c if c not in " \t\n\v\f\r" else " " for c in (text or "").translate(LOWER)).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_simhash_groups(spark, odd_docs, small_dir):
    for docs in (odd_docs, spark.read.parquet(f"{small_dir}/documents.parquet")):
        got = simhash_dedup.near_duplicates(docs).collect()
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        prints = [plain_simhash(t) for _, t in rows]
        links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
        root = groups_of(len(rows), links)
        least = {g: min((x for x, r in zip((r[0] for r in rows), root) if r == g and x is not None), default=None) for g in set(root)}
        key = lambda r: tuple(str(x) for x in r)
        want = sorted([(rows[i][0], prints[i], least[root[i]]) for i in range(len(rows))], key=key)
        assert sorted([(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in got], key=key) == want
        assert sum(r.kept for r in got) == len(set(root))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_all_close_fingerprints(radius):
    rng = np.random.default_rng(radius)
    prints = np.unique(rng.integers(0, 2 ** 63, 150, dtype=np.uint64))
    near = prints[rng.integers(0, len(prints), 450)].copy()
    for _ in range(5):
        near ^= np.where(rng.random(450) < 0.6, np.uint64(1) << rng.integers(0, 64, 450, dtype=np.uint64), np.uint64(0))
    prints = np.concatenate([prints, near])
    got = {(i, int(j)) for i, others in simhash_dedup.close_lanes(prints, radius) for j in others}
    assert got == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                   if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_crowded_buckets_lose_no_link(spark):
    """Chains of fingerprints that agree on nearly all bits, dealt anew twice."""
    rng = np.random.default_rng(4)
    base = int(rng.integers(0, 2 ** 62))
    prints = {base ^ sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in range(400)}
    prints = sorted(p - 2 ** 64 if p >= 2 ** 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash_dedup.fingerprint_links(table, 3, bucket=16, crowded=20)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = groups_of(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) % 2 ** 64).bit_count() <= 3])
    found = groups_of(len(prints), [(prints.index(a), prints.index(b)) for a, b in got.items()])
    assert found == want


def brute_vectors(rows, cosine=0.9):
    ok = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for a in ok:
        for b in ok:
            if b < a and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1]), np.array(rows[b][1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                    links.append((a, b))
    root, n = groups_of(len(rows), links), np.bincount(np.array(links, dtype=int).ravel(), minlength=len(rows))
    return sorted((rows[i][0], int(n[i]), min(rows[j][0] for j in range(len(rows)) if root[j] == root[i])) for i in range(len(rows)))


def made_vectors(seed=2):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(500, 16))
    centre = rng.normal(size=16)
    x[:160] = centre + 0.14 * rng.normal(size=(160, 16)) * np.linalg.norm(centre) / 4  # one large group, its rim unlinked
    x[160:260] = x[260:360] + 0.2 * rng.normal(size=(100, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(500, rows[7][1]), (501, rows[7][1]), (502, None), (503, []), (504, [0.0] * 16), (505, [float("nan")] * 16),
             (506, [1.0, None] * 8), (507, [float("inf")] * 16), (508, [1.0, 0.0]), (509, [2.0, 0.0])]
    return rows


@pytest.mark.parametrize("leaf_rows", [1000, 40])
def test_near_vectors(spark, leaf_rows):
    rows = made_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_vectors(table, leaf_rows=leaf_rows, trees=12).collect())
    want = brute_vectors(rows)
    if leaf_rows == 1000:  # everything in one leaf
        assert got == want
    else:
        found, there = sum(r[1] for r in got), sum(r[1] for r in want)
        assert 0.97 * there <= found <= there and sum(a[2] != b[2] for a, b in zip(got, want)) <= 5


def near_centres(rng, centres, size, spread):
    """``size`` vectors around each centre; two of one centre are at a cosine of about 1 / (1 + spread ** 2)."""
    units = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    return np.repeat(units, size, axis=0) + spread * rng.normal(size=(len(centres) * size, 64)) / 8


def found_and_there(spark, x, **options):
    """Links found and links there of each vector, and the rows of ``near_vectors``."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = sorted(embedding_dedup.near_vectors(table, **options).collect(), key=lambda r: r.vec_id)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return np.array([r.n_links for r in got]), (x @ x.T >= 0.9).sum(axis=1) - 1, got


def test_large_loose_groups_keep_their_links(spark):
    """Most pairs lie between the cosines 0.90 and 0.95, in a group of many leaves."""
    rng = np.random.default_rng(6)
    x = np.concatenate([near_centres(rng, rng.normal(size=(1, 64)), 900, 0.28), rng.normal(size=(900, 64))])
    found, there, got = found_and_there(spark, x, leaf_rows=40)
    assert (found <= there).all() and found.sum() >= 0.99 * there.sum()
    assert {r.component_id for r in got[:900]} == {0} and sum(r.kept for r in got) == 901


def test_groups_without_a_sampled_centre_keep_their_links(spark):
    """Near copies in groups larger than a leaf, yet too small to show in the sample of all vectors."""
    rng = np.random.default_rng(7)
    x = np.concatenate([near_centres(rng, rng.normal(size=(4, 64)), 300, 0.15), rng.normal(size=(1500, 64))])
    found, there, _ = found_and_there(spark, x, leaf_rows=20, most_sample=130)
    assert (found <= there).all() and found.sum() >= 0.99 * there.sum()


def test_deeper_trees_come_in_larger_numbers():
    """Simulated splits part as many pairs at the cosine as the number of trees allows for."""
    rng, cosine, overlap, levels = np.random.default_rng(4), 0.9, 0.06, 20
    trees = embedding_dedup.trees_for(1000 * 2 ** levels, cosine, 1000, overlap, 0.95)
    depth = round(embedding_dedup.split_levels(1000 * 2 ** levels, 1000, overlap))
    a = rng.normal(size=(4000, trees, depth))
    b = cosine * a + np.sqrt(1 - cosine ** 2) * rng.normal(size=a.shape)
    edge = np.quantile(rng.normal(size=1_000_000), 0.5 + overlap)
    parted = (np.minimum(a, b) < -edge) & (np.maximum(a, b) > edge)
    assert 0.93 < (~parted.any(axis=2)).any(axis=1).mean() < 0.99
    assert trees > embedding_dedup.trees_for(1_000_000, cosine, 1000, overlap, 0.95)
    assert embedding_dedup.trees_for(10, cosine, 1000, overlap, 0.95) == 1


def test_leaves_are_split_until_small(spark):
    rows = [(i, v) for i, v in made_vectors(3) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    points = spark.createDataFrame([(i, v, 16) for i, v in rows], "node long, vector array<double>, dims int")
    leaves = embedding_dedup._assign(points, 2, 1, 0.06, 25, 20_000, 5)
    sizes = [r["count"] for r in leaves.groupBy("leaf").count().collect()]
    assert max(sizes) <= 100 and leaves.select("node", "tree").distinct().count() == 2 * len(rows)


def test_no_vectors_and_null_ids(spark):
    shape = "vec_id long, embedding array<float>, core int, node string"
    assert embedding_dedup.near_vectors(spark.createDataFrame([], shape)).count() == 0
    rows = embedding_dedup.near_vectors(spark.createDataFrame([(None, [1.0, 2.0], 1, "x"), (4, [2.0, 4.0], 1, "x"), (4, [1.0, 2.0], 1, "x")], shape)).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in rows} == {(None, 2, 4), (4, 2, 4)} and sum(r.kept for r in rows) == 1
