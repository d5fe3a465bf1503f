"""License notices in texts: exact phrases by words, short notices with errors.

A notice with at most k errors, split into k+1 parts, holds one part unchanged.
The parts of all notices are found in one Aho-Corasick pass; around each hit
the ``regex`` library matches the notice with at most k errors.
"""

from __future__ import annotations

import re
import string

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that stand consecutively where a license is named, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices found with small errors, and their labels. What stands in
#: braces is a name so short that an error would make it another one.
NOTICES = {
    "released under the {mit} license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under {cc by}": "cc-by",
    "licensed under a creative commons attribution": "cc-by",
}
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_WORD = rb"\x30-\x39\x61-\x7A\x80-\xFF"
#: Lower-cases A-Z and turns white space into spaces, byte for byte.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b" " * 5)
SCAN = ("n_words long, base array<struct<label: string, word: long>>, "
        "notices array<struct<label: string, start: long, end: long, errors: int>>, score double")


class NoticeSearch:
    """Finds notices with at most one error for every ``chars_per_error`` characters."""

    def __init__(self, notices: dict[str, str], chars_per_error: int = 12):
        self.seeds, self.notices = ahocorasick.Automaton(), []
        for notice, label in notices.items():
            before, name, after = (notice.partition("{")[0], *notice.partition("{")[2].partition("}")[::2])
            text = before + name + after
            errors = len(text) // chars_per_error
            fuzzy = lambda part: f"(?:{regex.escape(part)}){{e<={errors}}}" if part else ""
            exact = rf"(?<!\w){regex.escape(name)}(?!\w)" if name else ""
            pattern = regex.compile("(?e)" + fuzzy(before) + exact + fuzzy(after))
            self.notices.append((label, len(text), errors, pattern))
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                self.seeds.add_word(text[a:b], self.seeds.get(text[a:b], []) + [(len(self.notices) - 1, a)])
        self.seeds.make_automaton()

    def find(self, plain: str) -> list[tuple[str, int, int, int]]:
        """Label, start, end and errors of each notice in a lower-cased text."""
        windows: dict[int, list[list[int]]] = {}
        lengths = {}
        for last, places in self.seeds.iter(plain):
            for number, offset in places:
                _, size, errors, _ = self.notices[number]
                seed = lengths.setdefault((number, offset), self._seed_length(number, offset))
                start = last + 1 - seed - offset
                a, b = max(0, start - errors), start + size + errors
                spans = windows.setdefault(number, [])
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
        found = []
        for number, spans in windows.items():
            label, _, errors, pattern = self.notices[number]
            for a, b in spans:
                found += [(label, m.start(), m.end(), sum(m.fuzzy_counts)) for m in pattern.finditer(plain, a, b)
                          if sum(m.fuzzy_counts) <= errors]
        return sorted(found, key=lambda x: (x[1], x[2], x[0]))

    def _seed_length(self, number: int, offset: int) -> int:
        _, size, errors, _ = self.notices[number]
        cuts = [size * i // (errors + 1) for i in range(errors + 2)]
        return cuts[cuts.index(offset) + 1] - offset


def scan_column(text: Column, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> Column:
    """Struct of ``n_words``, ``base`` (label and first word of every place where
    a phrase's words stand consecutively), ``notices`` (label, span in code
    points and errors of each notice) and ``score`` (1 for a phrase, else the
    share of a notice's characters that match, else 0).

    Words are runs of digits, a-z (A-Z lower-cased) and all characters beyond
    ASCII. Null texts are empty: no words, no finds, score 0. Each row is read
    for itself, so repeated rows get equal results and empty tables none.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    exact = [(label, re.compile(rb"(?<![" + _WORD + rb"])" + (rb"[^" + _WORD + rb"]+").join(
        re.escape(w.encode()) for w in phrase.split()) + rb"(?![" + _WORD + rb"])"), phrase.split()[-1].encode())
        for phrase, label in phrases.items()]

    @F.pandas_udf(SCAN)
    def scan(texts: pd.Series) -> pd.DataFrame:
        search, rows = NoticeSearch(notices), []
        for text in texts:
            plain = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN)
            inside = WORD_BYTES[np.frombuffer(plain, dtype=np.uint8)]
            starts = inside & ~np.concatenate(([False], inside[:-1])) if len(inside) else inside
            places = np.flatnonzero(starts)
            base = [(label, int(np.searchsorted(places, m.start())))
                    for label, pattern, word in exact if word in plain for m in pattern.finditer(plain)]
            near = search.find(plain.decode("utf-8", "surrogatepass"))
            score = 1.0 if base else max((1 - errors / max(1, b - a) for _, a, b, errors in near), default=0.0)
            rows.append((len(places), [{"label": x, "word": w} for x, w in sorted(base, key=lambda x: x[1])],
                         [{"label": x, "start": a, "end": b, "errors": e} for x, a, b, e in near], max(0.0, score)))
        return pd.DataFrame(rows, columns=["n_words", "base", "notices", "score"])

    return scan(text)
