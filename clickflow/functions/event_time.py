"""Event-time parsing that never fails a job.

Accepted text: ``YYYY-MM-DD``, optionally followed by ``T`` or one blank and
``hh:mm``, an optional ``:ss`` with an optional fraction of 1 to 6 digits, then an
optional ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset. Without an offset the time is UTC.
Everything else, including impossible dates such as 2026-02-30, gives null.

One regular expression rewrites an accepted string into its parts, which are
assembled into a canonical ``yyyy-MM-dd HH:mm:ss.SSSSSSXXX`` string and parsed with
``try_to_timestamp``. The offset is always explicit, so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text; groups: date, hh:mm, ss, fraction, offset.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# Separator of the parts; text that holds this control character is no event time.
_SEP = "\u0001"


def event_time_parts(text: Column) -> Column:
    """The accepted text split into [date, hh:mm, ss, fraction, offset]; null or other sizes mean rejected."""
    parts = F.regexp_replace(text, EVENT_TIME_PATTERN, _SEP.join(f"${i}" for i in range(1, 6)))
    return F.when(~text.contains(_SEP), F.split(parts, _SEP))


def event_time_from_parts(parts: Column) -> Column:
    """Timestamp from :func:`event_time_parts`; null unless the text was accepted and valid."""
    matched = F.size(parts) == 5

    def part(i: int, default: str) -> Column:
        return F.coalesce(F.nullif(parts.getItem(i), F.lit("")), F.lit(default))

    canonical = F.concat(
        parts.getItem(0),
        F.lit(" "),
        part(1, "00:00"),
        F.lit(":"),
        part(2, "00"),
        F.lit("."),
        F.rpad(parts.getItem(3), 6, "0"),
        part(4, "+00:00"),
    )
    return F.when(matched, F.try_to_timestamp(canonical, F.lit(CANONICAL_FORMAT)))


def parse_event_time(text: Column) -> Column:
    """Parse an event-time string into a timestamp, or null when it is not accepted.

    The parts are referenced several times; jobs that parse many rows first
    materialise :func:`event_time_parts` as a column so the regex runs once per row.
    """
    return event_time_from_parts(event_time_parts(text))
