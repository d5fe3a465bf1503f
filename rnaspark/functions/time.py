"""Time arithmetic on TIMESTAMP_NTZ values that never consults a time zone.

Casting a TIMESTAMP_NTZ to TIMESTAMP reads it in the session time zone, which
is not monotonic across daylight-saving gaps. Here the calendar day and the
clock fields are read directly, so order and differences are exact in any
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(t).cast("bigint") * 3600 + F.minute(t).cast("bigint") * 60) * MICROS_PER_SECOND
    seconds = (F.extract(F.lit("SECOND"), t) * F.lit(MICROS_PER_SECOND)).cast("bigint")
    return days * MICROS_PER_DAY + clock + seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(float(MICROS_PER_SECOND))
