"""Symbol codes for bases and dot-bracket pairing classes, as Column functions.

Both maps are plain CASE expressions, so they stay inside whole-stage code
generation and work inside higher-order functions (``transform``,
``zip_with``). Unknown symbols give NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base codes of the model inputs: A=1, C=2, U=3, G=4 (not alphabetical).
NUCLEOTIDE_CODES = {"A": 1, "C": 2, "U": 3, "G": 4}

# Dot-bracket pairing classes: '.' unpaired, then one class per bracket kind,
# where the first symbol opens and the second closes a pair.
PAIRING_CLASSES = {
    0: ".",
    1: "()",
    2: "{}",
    3: "[]",
    4: "<>",
    5: "Aa",
    6: "Bb",
}

# Every symbol a dot-bracket structure may hold.
DOT_BRACKET_ALPHABET = "".join(PAIRING_CLASSES.values())

# Number of pairing classes (0..6).
PAIRING_CLASS_COUNT = len(PAIRING_CLASSES)

# Standard bases of an RNA sequence.
RNA_ALPHABET = "ACGU"


def _to_column(symbol: Column | str) -> Column:
    return F.col(symbol) if isinstance(symbol, str) else symbol


def nucleotide_code(symbol: Column | str) -> Column:
    """Base code of a one-character string; NULL for anything else."""
    s = _to_column(symbol)
    expr = None
    for base, code in NUCLEOTIDE_CODES.items():
        expr = F.when(s == base, F.lit(code)) if expr is None else expr.when(s == base, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def pairing_code(symbol: Column | str) -> Column:
    """Pairing class of a one-character structure symbol; NULL for anything else."""
    s = _to_column(symbol)
    expr = None
    for code, symbols in PAIRING_CLASSES.items():
        cond = s.isin(*list(symbols))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def has_symbols_outside(text: Column | str, alphabet: str) -> Column:
    """True when ``text`` holds any character outside ``alphabet``."""
    return _to_column(text).rlike(f"[^{_regex_class(alphabet)}]")


def strip_symbols(text: Column | str, alphabet: str) -> Column:
    """``text`` with every character of ``alphabet`` removed."""
    return F.regexp_replace(_to_column(text), f"[{_regex_class(alphabet)}]", "")


def _regex_class(alphabet: str) -> str:
    special = set("\\^-[]")
    return "".join("\\" + ch if ch in special else ch for ch in alphabet)
