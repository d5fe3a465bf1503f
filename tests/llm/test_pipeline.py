"""The stages on odd rows and small tables: what goes, what stays, which columns."""

from __future__ import annotations

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from rnaspark.session import materialize


def through_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(spark, docs, "docs")
        yield name, docs, (docs := materialize(spark, stage(spark, docs, data_dir), name))


def test_stages_on_odd_rows(spark, odd_docs, no_docs, odd_dir):
    renamed = odd_docs.withColumnsRenamed({"row": "place", "digest": "found_language"})
    result = {name: (before, after) for name, before, after in through_stages(spark, renamed, "")}
    assert all(after.columns == before.columns for name, (before, after) in result.items() if name != "packing")
    texts = lambda name: sorted((r.doc_id or 0, len(r.text)) for r in result[name][1].collect())
    assert [i for i, _ in texts("language_id")] == [0, 1, 2, 3, 3, 8, 9, 10, 11, 12, 13]
    assert [i for i, _ in texts("exact_dedup")] == [1, 3, 8, 9, 10, 11, 12, 13]
    assert set(texts("near_dedup")) <= set(texts("exact_dedup")) and result["packing"][1].count()
    assert [after.count() for _, _, after in through_stages(spark, no_docs, "")] == [0] * 5


def test_run_packs_the_whole_mix(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert sum(r.length for r in rows) > 100_000 and all(len(r.ids) == 4 * r.length for r in rows)
    assert np.mean([r.sequence_length == 2048 for r in rows]) > 0.8
