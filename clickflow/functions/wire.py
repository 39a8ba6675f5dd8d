"""Encoding events back to the wire format.

``to_json`` would cut timestamps to milliseconds, so the event time is formatted
first: UTC, ``YYYY-MM-DDThh:mm:ss`` plus ``.ffffff`` when the microseconds are not
zero, with no offset. Decoding the result gives back the same event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.dates import MICROS_PER_DAY, utc_date
from clickflow.schema import EVENT_FIELDS


def format_event_time(ts: Column) -> Column:
    """Wire text of an event time, computed from epoch microseconds (zone independent)."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    fraction = F.pmod(micros, F.lit(1_000_000))
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(of_day / 3_600_000_000),
        F.pmod(F.floor(of_day / 60_000_000), F.lit(60)),
        F.pmod(F.floor(of_day / 1_000_000), F.lit(60)),
    )
    whole = F.concat(utc_date(ts).cast("string"), F.lit("T"), clock)
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(fraction == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    )


def encode_payload(events_prefix: str | None = None) -> Column:
    """UTF-8 JSON payload of the ten event columns (binary); null fields are left out."""

    def c(name: str) -> Column:
        return F.col(f"{events_prefix}.{name}" if events_prefix else name)

    fields = [
        (format_event_time(c(name)) if name == "timestamp" else c(name)).alias(name)
        for name in EVENT_FIELDS
    ]
    return F.encode(F.to_json(F.struct(*fields)), "UTF-8")
