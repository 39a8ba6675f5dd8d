"""Values at the edge of what records, tables and streams may hold."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from clickflow.functions.dates import utc_date
from clickflow.functions.decode import decode_payload
from clickflow.functions.event_time import parse_event_time
from clickflow.operators import metrics
from clickflow.plans import serving
from clickflow.sources.archive import ARCHIVE_COLUMNS, read_archive
from clickflow.streaming.pipelines import await_all


@pytest.mark.parametrize(
    ("payload", "user"),
    [
        ('{"user_id": "7"}', "7"),
        (' {"user_id": "7", "price": {"odd": 1}} ', "7"),
        ('{"user_id": "7"} trailing', None),
        ('{"user_id": "7"}{"user_id": "8"}', None),
        ('{"user_id": "7"},{"user_id": "8"}', None),
        ('{"user_id": "7"}}', None),
        ('{"user_id": "7"', None),
        ("[1]", None),
        ("", None),
        (None, None),
    ],
)
def test_payload_is_one_whole_object(spark, payload, user):
    row = spark.createDataFrame([(payload,)], "p string").select(decode_payload(F.col("p").cast("binary")).alias("e")).first()
    assert (row["e"] and row["e"]["user_id"]) == user


def test_infinite_price_is_null(spark):
    df = spark.createDataFrame([('{"user_id": "7", "price": 1e999}',)], "p string")
    assert df.select(decode_payload(F.col("p").cast("binary")).alias("e")).select("e.user_id", "e.price").first() == ("7", None)


def test_huge_prices_sum(spark):
    prices = spark.range(100_000).select(F.lit(9.9e11).alias("price"), F.lit("u").alias("user_id"), F.timestamp_seconds(F.lit(0)).alias("timestamp"))
    assert metrics.sales_per_minute(prices).first()["total_sales"] == pytest.approx(9.9e16)
    assert metrics.avg_ticket_per_user(prices).first()["avg_ticket"] == pytest.approx(9.9e11)


def test_last_microsecond_of_the_calendar_and_of_a_day_before_1970(spark):
    df = spark.createDataFrame([(253402300799999999,), (-1,)], "t long").select(utc_date(F.timestamp_micros("t")).cast("string"))
    assert [r[0] for r in df.collect()] == ["9999-12-31", "1969-12-31"]


def test_control_characters_are_no_event_time(spark):
    text = "\u0001".join(["2026-03-01", "10:00", "00", "", ""])
    assert spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t"))).first()[0] is None


def test_absent_tables_have_no_rows(spark, tmp_path):
    for serve in (serving.serve_sales_series, serving.serve_avg_ticket, serving.serve_category_views):
        assert serve(spark, str(tmp_path)).collect() == []
    archive = read_archive(spark, str(tmp_path))
    assert archive.columns == ARCHIVE_COLUMNS and archive.collect() == []


def test_a_failed_stream_ends_the_wait_for_a_running_one(spark, tmp_path):
    def fail(rows, batch_id):
        raise ValueError("made to fail by the test")

    rate = lambda: spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    running = rate().writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    failing = rate().writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    began = time.time()
    with pytest.raises(Exception, match="made to fail"):
        await_all([running, failing])
    assert time.time() - began < 60 and not running.isActive
