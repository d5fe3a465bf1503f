"""Rows for the operators' tests: made up, with nulls, repeats and odd texts."""

from __future__ import annotations

import os

import pytest

NAMES = "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint string, digest string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with every kind of odd row, and extra columns named like internal ones."""
    word = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon "
    texts = [(1, word * 3, "el"), (2, word.upper() * 3, "el"), (3, word * 3 + "extra", "el"), (3, word * 3 + "extra", "el"),
             (4, None, None), (5, "", "en"), (6, " \n\t", None), (7, "12 34 !!", "en"), (None, word * 3, None),
             (None, None, None), (8, "É", "fr"), (9, "é", "fr"), (10, "the cat sat on the mat " * 4000, "en"),
             (11, "the dog and the cat sat here", "en"), (12, "x" * 70000, None), (13, "two words", "en")]
    return spark.createDataFrame([(i, t, lang, None if i in (1, 7) else f"s{(i or 0) % 3}", 0, "r", "f", "d")
                                  for i, t, lang in texts], NAMES)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], NAMES)


@pytest.fixture(scope="session")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
