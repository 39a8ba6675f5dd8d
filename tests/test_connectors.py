"""Broker options and column mapping with stand-ins for the connector, and the printed monitor."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from clickflow.operators.ingest import valid_events
from clickflow.plans.archive import publish_to_kafka
from clickflow.schema import MESSAGE_SCHEMA
from clickflow.sources.messages import message_stream_from_kafka

from helpers import event_records

# Columns that the connector delivers.
BROKER_COLUMNS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
EVENT = {"user_id": 7, "event_type": "purchase", "timestamp": "2024-01-01T10:00:30", "price": 12.5}


@pytest.fixture
def reader(spark, monkeypatch):
    """Options given to a stream reader, which then reads an empty folder of broker-shaped files."""
    options = {}
    make = DataStreamReader.option
    monkeypatch.setattr(DataStreamReader, "format", lambda self, name: options.update(format=name) or self)
    monkeypatch.setattr(DataStreamReader, "option", lambda self, key, value: options.update({key: value}) or self)

    def load(self):
        path = spark.conf.get("spark.checkpoint.dir") + "/no-records"
        spark.createDataFrame([], BROKER_COLUMNS).write.mode("overwrite").parquet(path)
        monkeypatch.setattr(DataStreamReader, "option", make)
        monkeypatch.undo()
        return spark.readStream.schema(BROKER_COLUMNS).parquet(path)

    monkeypatch.setattr(DataStreamReader, "load", load)
    return options


def test_source_subscribes_to_the_shop_topics_from_the_latest_record(spark, reader):
    records = message_stream_from_kafka(spark, "broker:9092", options={"maxOffsetsPerTrigger": "500"})
    assert reader == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "page_views,cart_events,orders",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA]
    assert valid_events(records).isStreaming


def test_source_can_start_from_the_earliest_record_of_one_topic(spark, reader):
    message_stream_from_kafka(spark, "a:1,b:2", ["orders"], starting_offsets="earliest")
    assert (reader["subscribe"], reader["startingOffsets"]) == ("orders", "earliest")


def test_publishing_hands_topic_and_value_to_the_broker(spark, monkeypatch):
    options, saved = {}, []
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: options.update(format=name) or self)
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: options.update({key: value}) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: saved.append(self._df))
    publish_to_kafka(spark.createDataFrame([("orders", b"{}")], "topic string, payload binary"), "broker:9092")
    assert options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092"}
    assert [r.asDict() for r in saved[0].collect()] == [{"topic": "orders", "value": b"{}"}]


MONITOR = """
import sys
from clickflow.schema import MESSAGE_SCHEMA
from clickflow.session import build_session
from clickflow.streaming import pipelines as pl

spark = build_session(master="local[2]", shuffle_partitions=2)
records = spark.readStream.schema(MESSAGE_SCHEMA).parquet(sys.argv[1] + "/in")
pl.await_all([pl.start_console_sales_monitor(records, "shown", trigger={"availableNow": True}, checkpoint=sys.argv[1] + "/c")])
"""


def test_monitor_prints_every_window_in_full(spark, tmp_path):
    # Purchases made up for the test: two in one minute, one in the next.
    events = [EVENT, EVENT, {**EVENT, "timestamp": "2024-01-01T10:01:00", "price": 99999.99}]
    event_records(spark, events).write.parquet(f"{tmp_path}/in")
    # Spark prints to the output of its own process.
    run = subprocess.run([sys.executable, "-c", MONITOR, str(tmp_path)], capture_output=True, text=True, timeout=300, check=True)
    printed = [" ".join(line.replace("|", " ").split()) for line in run.stdout.splitlines()]
    assert "2024-01-01 10:00:00 2024-01-01 10:01:00 25.0 2" in printed
    assert "2024-01-01 10:01:00 2024-01-01 10:02:00 99999.99 1" in printed
