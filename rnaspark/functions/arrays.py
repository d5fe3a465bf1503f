"""Array-column encoders: clipping, one-hot tokens, padding, masks and
position features.

Everything here is a built-in higher-order function (``transform``,
``zip_with``, ``aggregate``), evaluated in the JVM with no Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rnaspark.functions.codes import NUCLEOTIDE_CODES

# Sentinel that marks padded cells of model inputs and targets.
PAD_VALUE = -5.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def wide_array(names: list[str | None], element_type: str | None = "float") -> Column:
    """``array(CAST(c1 AS t), ...)`` over many columns; ``None`` gives a NULL
    slot. With no ``element_type`` the values keep their own type.

    Written as one SQL expression, so building it costs one call into the
    JVM rather than a few per column: measurement rows carry hundreds of
    position columns, and a column-by-column build took seconds per job on
    the driver.
    """
    if not names:
        return F.array().cast(f"array<{element_type or 'float'}>")
    if element_type is None:
        slots = [quote_name(n) if n is not None else "NULL" for n in names]
    else:
        slots = [f"CAST({quote_name(n)} AS {element_type})" if n is not None
                 else f"CAST(NULL AS {element_type})" for n in names]
    return F.expr(f"array({', '.join(slots)})")


def clip_negative(value: Column) -> Column:
    """Negative values become 0; NULL stays NULL; no upper clip. Float result."""
    return F.when(value < 0, F.lit(0.0)).otherwise(value).cast("float")


def clip_negative_array(values: Column | str) -> Column:
    return F.transform(_col(values), clip_negative)


def count_not_null(values: Column | str) -> Column:
    """Number of non-NULL elements of an array (NaN counts as a value)."""
    return F.size(F.filter(_col(values), lambda x: x.isNotNull()))


def chars(text: Column | str) -> Column:
    """Characters of a string as an array; the empty string gives ``[]``."""
    t = _col(text)
    return F.when(F.length(t) == 0, F.array().cast("array<string>")).otherwise(F.split(t, ""))


def one_hot_tokens(tokens: Column | str, pairing_slots: int = 5, literal: bool = False) -> Column:
    """Per token, ``4 + pairing_slots`` floats: slot ``nucleotide - 1`` for the
    base and slot ``4 + pairing`` for pairing codes below ``pairing_slots``.

    ``literal=True`` encodes as originally written: the 1-based base code is
    compared with the 0-based slots, so A, C and U set slots 1, 2 and 3, slot
    0 is never set and G sets no base slot at all.
    """
    width = len(NUCLEOTIDE_CODES) + pairing_slots
    base_slots = len(NUCLEOTIDE_CODES)
    offset = 0 if literal else 1

    def encode(t: Column) -> Column:
        nuc = t["nucleotide"]
        pair = t["pairing"]
        return F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda j: F.when(
                ((nuc - offset >= 0) & (nuc - offset < base_slots) & (j == nuc - offset))
                | ((pair >= 0) & (pair < pairing_slots) & (j == pair + base_slots)),
                F.lit(1.0),
            ).otherwise(F.lit(0.0)).cast("float"),
        )

    return F.transform(_col(tokens), encode)


def purine_pyrimidine(sequence: Column | str) -> Column:
    """Two channels per character: A, G, P give [1, 0]; C, U, Y give [0, 1];
    any other character gives [0, 0]. Case matters."""

    def encode(ch: Column) -> Column:
        purine = F.when(ch.isin("A", "G", "P"), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float")
        pyrimidine = F.when(ch.isin("C", "U", "Y"), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float")
        return F.array(purine, pyrimidine)

    return F.transform(chars(sequence), encode)


def pad_rows(rows: Column | str, width: int | Column, target_length: Column | str,
             pad_value: float = PAD_VALUE) -> Column:
    """Append rows of ``width`` copies of ``pad_value`` until ``target_length``."""
    rows_c = _col(rows)
    target = _col(target_length)
    missing = F.greatest(target - F.size(rows_c), F.lit(0))
    width_c = F.lit(width) if isinstance(width, int) else width
    pad_row = F.array_repeat(F.lit(pad_value).cast("float"), width_c)
    return F.concat(rows_c, F.array_repeat(pad_row, missing))


def pad_values(values: Column | str, target_length: Column | str,
               pad_value: float = PAD_VALUE) -> Column:
    """Append ``pad_value`` until ``target_length``; existing NULLs are kept."""
    v = _col(values)
    missing = F.greatest(_col(target_length) - F.size(v), F.lit(0))
    return F.concat(v, F.array_repeat(F.lit(pad_value).cast("float"), missing))


def real_mask(length: Column | str, target_length: Column | str) -> Column:
    """``true`` for the first ``length`` positions, ``false`` up to ``target_length``."""
    n = _col(length)
    total = _col(target_length)
    return F.concat(
        F.array_repeat(F.lit(True), n),
        F.array_repeat(F.lit(False), F.greatest(total - n, F.lit(0))),
    )


def padding_mask(rows: Column | str) -> Column:
    """A position is real when every channel is a number ``>= -1``; NULL or NaN is padding."""
    return F.transform(
        _col(rows),
        lambda r: F.coalesce(F.forall(r, lambda c: (c >= -1) & ~F.isnan(c)), F.lit(False)),
    )


def fill_targets(values: Column | str, fill: float = 0.0) -> Column:
    """Values that are not above -4, NaN or NULL become ``fill``."""
    return F.transform(
        _col(values),
        lambda c: F.when(c.isNotNull() & ~F.isnan(c) & (c > -4), c).otherwise(F.lit(fill)).cast("float"),
    )


def placeholder_pairs(rows: Column | str, fills: list[float]) -> Column:
    """Per row and channel: a value below -4 is kept (padding), anything else
    takes that channel's fill value."""

    def per_row(r: Column) -> Column:
        return F.array(*[
            F.when(F.element_at(r, i + 1) < -4, F.element_at(r, i + 1))
            .otherwise(F.lit(fill)).cast("float")
            for i, fill in enumerate(fills)
        ])

    return F.transform(_col(rows), per_row)


def sinusoid_features(position: Column | str, d: int = 8) -> Column:
    """For ``q = position - 1``: slot ``2i`` is ``sin(q / 10000^(2i/d))`` and slot
    ``2i + 1`` is the cosine."""
    if d <= 0 or d % 2:
        raise ValueError("d must be a positive even number")
    q = (_col(position) - 1).cast("double")
    slots = []
    for i in range(d // 2):
        scale = math.pow(10000.0, (2.0 * i) / d)
        angle = q / F.lit(scale)
        slots.extend([F.sin(angle), F.cos(angle)])
    return F.array(*slots)
