"""Base pairs of predicted structures with the measured reactivity of both bases."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.functions.arrays import clip_negative
from rnaspark.functions.codes import PAIRING_CLASSES
from rnaspark.operators.examples import token_count
from rnaspark.session import ship_package

PAIRS = "array<struct<position: int, partner: int, pairing: int, depth: int>>"
OPENING = {symbols[0]: code for code, symbols in PAIRING_CLASSES.items() if len(symbols) == 2}
CLOSING = {symbols[1]: code for code, symbols in PAIRING_CLASSES.items() if len(symbols) == 2}


def match_pairs(structure: str) -> list[tuple[int, int, int, int]]:
    """``position``, ``partner``, ``pairing`` and ``depth`` of each pair, by position.

    A closing symbol pairs with the nearest earlier opening one of its class
    that is still free. Classes don't affect each other, so their pairs may
    cross. ``depth`` is 1 plus the pairs of the same class around this one.
    """
    free: dict[int, list[int]] = {code: [] for code in OPENING.values()}
    partner = {}
    for at, symbol in enumerate(structure, start=1):
        if symbol in OPENING:
            free[OPENING[symbol]].append(at)
        elif symbol in CLOSING and free[CLOSING[symbol]]:
            partner[free[CLOSING[symbol]].pop()] = at
    found, around = [], {code: [] for code in OPENING.values()}
    for at in sorted(partner):
        code = OPENING[structure[at - 1]]
        while around[code] and around[code][-1] < at:
            around[code].pop()
        around[code].append(partner[at])
        found.append((at, partner[at], code, len(around[code])))
    return found


def pairs_column(structure: Column) -> Column:
    """Pairs of dot-bracket structures; none for NULL."""
    @F.pandas_udf(PAIRS)
    def pairs(structures: pd.Series) -> pd.Series:
        names = ("position", "partner", "pairing", "depth")
        return pd.Series([[dict(zip(names, p)) for p in match_pairs(s or "")] for s in structures], dtype=object)

    return pairs(structure)


def base_pairs(joined: DataFrame) -> DataFrame:
    """One row per joined profile longer than the leader and pair of its
    structure, up to the end of the sequence: both places in the untrimmed
    sequence, the pair's class and depth, its bases and their clipped reactivity."""
    ship_package(joined.sparkSession)
    structure = F.substring("hotknots", F.lit(1), F.length("sequence"))
    rows = joined.where(token_count() > 0).select(
        "sequence_id", "experiment_type", "sequence", "reactivity", F.inline(pairs_column(structure)))
    base = lambda place: F.substring("sequence", F.col(place), F.lit(1))
    value = lambda place: clip_negative(F.try_element_at("reactivity", F.col(place)))
    return rows.select("sequence_id", "experiment_type", "position", "partner", "pairing", "depth",
                       F.concat(base("position"), base("partner")).alias("bases"), value("position").alias("reactivity"),
                       value("partner").alias("partner_reactivity"))
