"""Builders for small record and event tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from clickflow.schema import EVENT_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc
BROKER_TS = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)


def records(spark, payloads, topic="orders"):
    """Broker records with consecutive offsets from raw payloads (bytes, str or None)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, str):
            p = p.encode("utf-8")
        rows.append((topic, 0, i, BROKER_TS, p))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def event_records(spark, events, topic="orders"):
    """Records whose payloads are the JSON of the given dicts."""
    return records(spark, [json.dumps(e) for e in events], topic)


def ts(text: str) -> dt.datetime:
    """A UTC instant from ISO text without offset."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def events_df(spark, rows):
    """Validated events from tuples (user, product, category, type, price, iso time)."""
    full = [
        (u, p, c, t, price, ts(when), None, None, None, None)
        for (u, p, c, t, price, when) in rows
    ]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def collect_set(df, *cols):
    from collections import Counter

    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def naive(value):
    """Timestamps come back as naive local datetimes in a UTC session; make them UTC-aware."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def col_list(df, name):
    return [naive(r[name]) for r in df.orderBy(F.col(name).asc_nulls_last()).collect()]
