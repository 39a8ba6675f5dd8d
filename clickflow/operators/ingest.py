"""From broker records to validated events.

Every event query starts from :func:`valid_events`. The payload is parsed once per
record; the three validity checks are plain null tests. Nothing here shuffles,
so decoding runs in the same stage as the scan, one task per input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.decode import decode_payload, is_json_object, payload_text
from clickflow.functions.event_time import event_time_from_parts, event_time_parts
from clickflow.schema import EVENT_FIELDS


def _decoded(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Record columns in ``keep`` plus the ten payload fields, parsed once per record.

    ``inline`` of a one-element array turns the parsed struct into columns through
    a Generate node. Filters on generated columns are not pushed below it, so the
    JSON parse is never copied into a filter and evaluated twice.
    """
    return messages.select(*[F.col(c) for c in keep], F.inline(F.array(decode_payload(F.col("payload")))))


def _with_parsed_time(decoded: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replace the event-time text by its parsed value (same Generate boundary, twice).

    The first step matches the regular expression once and keeps its parts as a
    column; the second assembles and parses the timestamp from that column.
    """
    names = [*keep, *EVENT_FIELDS]
    with_parts = decoded.select(
        F.inline(F.array(F.struct(*[F.col(n) for n in names], event_time_parts(F.col("timestamp")).alias("_ts_parts"))))
    )
    fields = [
        (event_time_from_parts(F.col("_ts_parts")) if n == "timestamp" else F.col(n)).alias(n) for n in names
    ]
    return with_parts.select(F.inline(F.array(F.struct(*fields))))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each record's payload into the ten event fields, event time still text.

    One row per record, repeats included; a malformed payload gives ten nulls.
    ``keep`` names record columns (such as ``topic``) to carry along in front.
    """
    return _decoded(messages, keep)


def parse_event_time(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`decode_messages`, with the event time parsed to a UTC timestamp or null."""
    return _with_parsed_time(_decoded(messages, keep), keep)


def is_valid(events: DataFrame) -> Column:
    """The validity rule: a user, an event type and a parsed event time. Only nulls fail."""
    return (
        events["user_id"].isNotNull()
        & events["event_type"].isNotNull()
        & events["timestamp"].isNotNull()
    )


def valid_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded events that carry a user, an event type and a parseable event time."""
    events = parse_event_time(messages, keep)
    return events.where(is_valid(events))


def events_of_type(messages: DataFrame, *event_types: str, keep: Sequence[str] = ()) -> DataFrame:
    """Valid events of the given types (exact text).

    Other records are dropped right after decoding, before their times are parsed.
    """
    decoded = _decoded(messages, keep).where(F.col("event_type").isin(*event_types))
    events = _with_parsed_time(decoded, keep)
    return events.where(is_valid(events))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Every record the validity filter drops, with the first reason that applies.

    Reasons in order: ``malformed`` (null, empty, invalid UTF-8, invalid JSON or not
    a JSON object), ``no_user``, ``no_type``, ``no_time``.
    """
    events = parse_event_time(messages, keep=["topic", "kafka_partition", "kafka_offset", "broker_ts", "payload"])
    # Exactly the complement of valid_events; the reason is only worked out for these rows.
    rejected = events.where(~F.coalesce(is_valid(events), F.lit(False)))
    text = payload_text(F.col("payload"))
    reason = (
        F.when(text.isNull() | ~is_json_object(text), F.lit("malformed"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("event_type").isNull(), F.lit("no_type"))
        .otherwise(F.lit("no_time"))
    )
    return rejected.select("topic", "kafka_partition", "kafka_offset", "broker_ts", reason.alias("reason"))


def dedup_replayed_messages(messages: DataFrame) -> DataFrame:
    """Keep one copy of each record, identified by (topic, partition, offset).

    Copies with equal coordinates are equal records, so any copy may be kept. The
    aggregate is partial on the map side, so a replayed segment is collapsed before
    the shuffle. A producer retry has a new offset and stays.
    """
    return messages.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
