"""The columns that the jobs return over a folder of tables, against plain versions."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_dedup import brute_exact, groups_of, plain_simhash
from test_personal_data import PATTERNS, plain_search
from test_resampling import plain_resample
from tokenizers import Tokenizer

from rnaspark.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(map(str, r)))


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]


def span_digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def test_personal_data(spark, odd_dir, documents):
    want = []
    for doc_id, text in documents:
        spans = [(kind, start, end) for start, _, end, kind in plain_search(text)]
        want.append((doc_id, *[sum(s[0] == kind for s in spans) for kind in PATTERNS], span_digest(spans)))
    assert in_order(r[:6] for r in queries.document_personal_data(spark, odd_dir).collect()) == in_order(want)


def test_licenses(spark, odd_dir, documents):
    want = []
    for doc_id, text in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i:i + len(phrase)]) == phrase]
        starts = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    got = queries.document_licenses(spark, odd_dir).collect()
    assert in_order(r[:6] for r in got) == in_order(want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_copies(spark, odd_dir, documents):
    got = queries.exact_copies(spark, odd_dir).select("doc_id", "keep_id", "group_size", "text_sha256").collect()
    assert in_order(got) == in_order(brute_exact(documents, True))


def test_near_copies(spark, odd_dir, documents):
    prints = [plain_simhash(text) for _, text in documents]
    root = groups_of(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    least = defaultdict(list)
    for (doc_id, _), group in zip(documents, root):
        least[group].append(doc_id)
    want = [(doc_id, f"{prints[i]:016x}", min(least[root[i]])) for i, (doc_id, _) in enumerate(documents)]
    assert in_order(queries.simhash_groups(spark, odd_dir).collect()) == in_order(want)


def test_resampled_documents(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("text").collect()]
    got = queries.benchmark_like_documents(spark, small_dir).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert in_order(got) == in_order(plain_resample(docs, target))


def test_packed_tokens(spark, small_dir, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, small_dir).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for parts in windows.values():
        ends = np.cumsum([0, *[length for _, length in sorted(parts)]])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_mix(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    of_source = Counter()
    for r in docs:
        of_source[r.source] += sizes[r.doc_id]
    sources = {r.doc_id: r.source for r in docs}
    got = queries.source_mix(spark, small_dir).collect()
    assert in_order(r[:3] for r in got) == in_order((d, n, of_source[sources[d]]) for d, n in sizes.items())
    assert all(0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size * (1 + 1e-9) for r in got)
    targets = {sources[r.doc_id]: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_folds_of_learnt_scores(spark, small_dir):
    languages = queries.document_languages(spark, small_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in languages)
    scores = queries.document_quality(spark, small_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in scores)
    assert len(languages) == len(scores) == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_page_texts(spark, small_dir):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    got = queries.page_texts(spark, small_dir).collect()
    assert {r.page_id: r.url for r in got} == pages and len(got) == len(pages)
    assert all(r.n_chars == len(r.text) and r.text == " ".join(r.text.split()) for r in got)
