"""Secrets in texts: assignments, access keys, long hex runs, checked tokens.

One Aho-Corasick pass finds the keywords; regular expressions are matched only
at those places. Hex runs have no keyword and are matched directly. Tokens
that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens of code and package hosts: 30 letters and digits, then 6 that encode their CRC-32.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")
DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum(body: str) -> str:
    """CRC-32 of a token's body in base 62, six digits."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


def keyword_search() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret."""
    plain = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    past = {"assign": 0, "access": 0}
    hits = sorted((last + 1 - size, kind) for last, (kind, size) in keywords.iter(plain))
    for start, kind in hits:
        if kind == "checked":
            if (m := CHECKED.match(text, start)) and checksum(m[1]) == m[2]:
                yield kind, start, m.end()
        elif start >= past[kind] and (m := (ASSIGN if kind == "assign" else ACCESS).match(text, start)):
            past[kind] = m.end()  # also past a match that is too short to count
            if len(m[1]) >= 6 if kind == "assign" else len(m[0]) >= 20:
                yield kind, start, m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def secrets_column(text: Column) -> Column:
    """Array of ``kind``, ``start`` and ``end`` of every secret, by start, then
    kind as listed in ``KINDS``. Null and empty texts have none."""
    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pd.Series) -> pd.Series:
        keywords, order = keyword_search(), {k: i for i, k in enumerate(KINDS)}
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in sorted(
            find_secrets(t or "", keywords), key=lambda s: (s[1], order[s[0]]))] for t in texts], dtype=object)

    return scan(text)
