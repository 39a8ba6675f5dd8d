"""Decoding, event-time parsing, validation, rejection reasons and wire round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickflow.functions.event_time import parse_event_time as parse_text
from clickflow.operators import events as ev
from clickflow.operators import ingest
from clickflow.schema import EVENT_FIELDS

from helpers import UTC, event_records, naive, records, ts

# Payloads made up for the tests, one per kind of malformed or odd message.
PAYLOADS = [
    ('{"user_id":7,"event_type":"purchase","price":12,"timestamp":"2024-01-01T10:00:00.123456",'
     '"location":{"lat":1}}', "kept"),
    ('{"user_id":"7","event_type":"purchase","price":"12.5","timestamp":"2024-01-01T10:00:00"}', "kept"),
    ('{"user_id":"","event_type":"signup","price":-1,"timestamp":"2024-01-01"}', "kept"),
    ('{"user_id":7,"event_type":"page_view","timestamp":"2024-01-01T10:00:00-05:00"}', "kept"),
    ('{"event_type":"purchase","timestamp":"2024-01-01T10:00:00"}', "no_user"),
    ('{"USER_ID":7,"event_type":"purchase","timestamp":"2024-01-01T10:00:00"}', "no_user"),
    ('{"user_id":7,"timestamp":"2024-01-01T10:00:00"}', "no_type"),
    ('{"user_id":7,"event_type":"purchase"}', "no_time"),
    ('{"user_id":7,"event_type":"purchase","timestamp":"nope"}', "no_time"),
    ('{"user_id":7,"event_type":"purchase","timestamp":1772365643119}', "no_time"),
    ('{"user_id":7,"event_type":', "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    (b'\xff\xfe{"user_id":1,"event_type":"purchase","timestamp":"2024-01-01"}', "malformed"),
    ("[]", "malformed"),
    ('{"user_id":7,"event_type":"purchase","timestamp":"2024-01-01"}],"z":[1', "malformed"),
    ('{"user_id":7,"event_type":"purchase","timestamp":"2024-01-01"}],"v":[{"user_id":1}', "malformed"),
    ("42", "malformed"),
    ('"purchase"', "malformed"),
    ("{'user_id':7,'event_type':'purchase','timestamp':'2024-01-01'}", "malformed"),
]


def test_decode_keeps_text_and_types(spark):
    df = ingest.decode_messages(records(spark, [p for p, _ in PAYLOADS]))
    rows = df.collect()
    assert len(rows) == len(PAYLOADS)
    first = rows[0]
    assert first.user_id == "7" and first.price == 12.0 and first.timestamp == "2024-01-01T10:00:00.123456"
    assert rows[1].user_id == "7" and rows[1].price is None
    assert rows[2].user_id == "" and rows[2].price == -1.0
    assert rows[9].timestamp == "1772365643119"
    for r in rows[10:]:
        assert all(r[f] is None for f in EVENT_FIELDS)


def test_rejection_reasons_and_count_law(spark):
    msgs = records(spark, [p for p, _ in PAYLOADS])
    valid = ingest.valid_events(msgs)
    rejected = ingest.rejected_messages(msgs)
    assert valid.count() + rejected.count() == msgs.count()
    reasons = {r.kafka_offset: r.reason for r in rejected.collect()}
    for offset, (_, expected) in enumerate(PAYLOADS):
        assert reasons.get(offset, "kept") == expected, (offset, PAYLOADS[offset][0])


def test_event_time_forms(spark):
    cases = {
        "2024-01-01T10:00:00.123456": ts("2024-01-01T10:00:00.123456"),
        "2024-01-01T10:00:00.5": ts("2024-01-01T10:00:00.500000"),
        "2024-01-01 10:00": ts("2024-01-01T10:00:00"),
        "2024-01-01": ts("2024-01-01T00:00:00"),
        "2024-01-01T10:00:00Z": ts("2024-01-01T10:00:00"),
        "2024-01-01T10:00:00+00:00": ts("2024-01-01T10:00:00"),
        "2024-01-01T10:00:00-05:00": ts("2024-01-01T15:00:00"),
        "2026-02-30T10:00:00": None,
        "2024-01-01T24:00:00": None,
        "31/03/2026 10:00": None,
        "2024-01-01T10:00:00.1234567": None,
        "2024-01-01T10:00:00\n": None,
        "": None,
        "nope": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_text(F.col("s")).alias("t"))
    got = {r.s: naive(r.t) for r in df.collect()}
    assert got == cases


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Guayaquil")
    try:
        row = spark.createDataFrame([("2024-01-01T10:00:00",)], "s string").select(
            F.unix_micros(parse_text(F.col("s"))).alias("m")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.m == int(dt.datetime(2024, 1, 1, 10, tzinfo=UTC).timestamp()) * 1_000_000


def test_encode_round_trip(spark):
    events = [
        {"user_id": "7", "product_id": "5001", "category": "Kitchen ", "event_type": "purchase",
         "price": 12.5, "timestamp": "2024-01-01T10:00:00.000001", "store_id": "SH-0017"},
        {"user_id": " 9", "event_type": "Purchase", "price": 99999.99, "timestamp": "2024-02-29T23:59:59"},
        {"user_id": "", "event_type": "page_view", "category": "Ｏｕｔｄｏｏｒ", "timestamp": "2024-01-01T00:00:00.5"},
    ]
    valid = ingest.valid_events(event_records(spark, events))
    encoded = ev.encode_events(valid)
    back = ingest.valid_events(encoded.withColumn("kafka_partition", F.lit(0)).withColumn(
        "kafka_offset", F.lit(0).cast("long")).withColumn("broker_ts", F.current_timestamp()))
    as_rows = lambda df: sorted(tuple(r[f] for f in EVENT_FIELDS) for r in df.collect())
    assert as_rows(back) == as_rows(valid)
    payloads = [r.payload.decode("utf-8") for r in encoded.collect()]
    assert any('"2024-01-01T10:00:00.000001"' in p for p in payloads)
    assert any('"2024-02-29T23:59:59"' in p for p in payloads)
    assert {r.topic for r in encoded.collect()} == {"orders", "page_views"}


def test_dedup_keeps_producer_retries(spark):
    payload = '{"user_id":1,"event_type":"purchase","timestamp":"2024-01-01"}'
    recs = records(spark, [payload, payload])  # offsets 0 and 1: a producer retry
    replayed = recs.unionByName(recs.where(F.col("kafka_offset") == 0))
    out = ingest.dedup_replayed_messages(replayed)
    assert sorted(r.kafka_offset for r in out.collect()) == [0, 1]
