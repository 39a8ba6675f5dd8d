"""Calendar and window arithmetic on UTC instants.

They work on the microsecond count since the epoch, so they give the
same answer in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def floor_div(value: Column, width: int) -> Column:
    """``value`` divided by ``width`` and rounded down, in whole numbers throughout."""
    return F.call_function("div", value - F.pmod(value, F.lit(width)), F.lit(width))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the archive partition value)."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def minute_window_start(ts: Column, minutes: int = 1) -> Column:
    """Start of the epoch-aligned window of ``minutes`` minutes that holds ``ts``."""
    width = MICROS_PER_MINUTE * minutes
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
