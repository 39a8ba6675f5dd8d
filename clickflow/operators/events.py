"""Typed sub-streams, archive dates, topic routing and wire encoding of valid events.

All operators are narrow (no shuffle) except :func:`events_per_topic`, whose
aggregate is combined map-side first, so at most one row per topic and task is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.dates import utc_date
from clickflow.functions.routing import target_topic
from clickflow.functions.wire import encode_payload
from clickflow.schema import ADD_TO_CART, EVENT_FIELDS, PAGE_VIEW, PARTITION_COLUMN, PURCHASE


def filter_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Rows whose event_type equals ``event_type`` exactly (case-sensitive, untrimmed)."""
    return events.where(F.col("event_type") == F.lit(event_type))


def filter_purchases(events: DataFrame) -> DataFrame:
    """Valid events that are purchases."""
    return filter_event_type(events, PURCHASE)


def filter_views(events: DataFrame) -> DataFrame:
    """Valid events that are page views (the legacy ``view`` type is not one)."""
    return filter_event_type(events, PAGE_VIEW)


def filter_cart_events(events: DataFrame) -> DataFrame:
    """Valid events that are cart adds."""
    return filter_event_type(events, ADD_TO_CART)


def event_date(events: DataFrame, column: str = PARTITION_COLUMN) -> DataFrame:
    """Add the UTC calendar date of the event time, the archive partition value."""
    return events.withColumn(column, utc_date(F.col("timestamp")))


def route_topics(events: DataFrame, column: str = "target_topic") -> DataFrame:
    """Add the topic each event belongs on, by its event type."""
    return events.withColumn(column, target_topic(F.col("event_type")))


def misrouted_messages(events_with_record: DataFrame) -> DataFrame:
    """Valid events whose broker topic differs from the topic their type routes to.

    Input: valid events carrying their record's ``topic``, ``kafka_partition`` and
    ``kafka_offset`` (see ``valid_events(messages, keep=...)``).
    """
    expected = target_topic(F.col("event_type"))
    return events_with_record.select(
        "topic", "kafka_partition", "kafka_offset", "event_type", expected.alias("expected_topic")
    ).where(F.col("topic") != F.col("expected_topic"))


def events_per_topic(events: DataFrame) -> DataFrame:
    """Number of valid events routed to each topic."""
    return (
        events.groupBy(target_topic(F.col("event_type")).alias("topic"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Each event as (routed topic, UTF-8 JSON payload) in the wire format."""
    return events.select(
        target_topic(F.col("event_type")).alias("topic"),
        encode_payload().alias("payload"),
    )


def event_columns(events: DataFrame) -> DataFrame:
    """Just the ten event columns, in order."""
    return events.select(*EVENT_FIELDS)
