"""Stored streams whose records come again or late: the raw archive and the abandoned carts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clickflow.plans import batch, streams
from clickflow.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from clickflow.session import new_run_dir
from clickflow.sources.messages import message_stream_from_files
from clickflow.streaming import pipelines as pl
from clickflow.streaming import sinks
from clickflow.streaming.abandoned import AbandonedCarts, read_abandoned

from compare import spark_rows
from helpers import naive, ts


def test_a_crash_neither_loses_nor_repeats_records(spark, sf001, monkeypatch):
    run = new_run_dir(spark, "raw")
    blocks = streams.arrivals(batch.messages(spark, sf001), f"{run}/landing", 10 * 24 * 60)
    start = lambda: [pl.start_raw_archive(message_stream_from_files(spark, f"{run}/landing", None), run, streams.AVAILABLE_NOW)]
    write = sinks.ArchiveWriter.__call__

    def write_and_fail(self, rows, batch_id):
        write(self, rows, batch_id)
        raise RuntimeError("lost after writing")

    next(blocks)
    with monkeypatch.context() as patched:
        patched.setattr(sinks.ArchiveWriter, "__call__", write_and_fail)
        with pytest.raises(Exception, match="lost after writing"):
            pl.await_all(start())
    pl.await_all(start())
    pl.run_blocks(blocks, start)
    stored = streams.read_raw_archive(spark, run)
    assert spark_rows(stored.select(*MESSAGE_COLUMNS)) == spark_rows(batch.dedup_replayed_messages(spark, sf001))


def test_any_cut_gives_the_same_carts(spark, sf001):
    few, many = (spark_rows(streams.stream_abandoned_carts(spark, sf001, minutes)) for minutes in (10**7, 600))
    assert few == many and sum(few.values()) > 0


def test_late_purchases_take_carts_off_the_list(spark):
    # Made-up records: (broker time, event type, event time).
    def records(*rows):
        event = lambda kind, when: json.dumps({"user_id": "u", "product_id": "p", "event_type": kind, "price": 1, "timestamp": when})
        return spark.createDataFrame([("t", 0, 0, ts(at), event(kind, when).encode()) for at, kind, when in rows], MESSAGE_SCHEMA)

    path = new_run_dir(spark, "carts")
    keep = AbandonedCarts(path)
    listed = lambda: sorted(naive(r["cart_ts"]) for r in read_abandoned(spark, path).collect())
    early, late = "2024-01-01T23:50:00", "2024-01-02T12:00:00"
    keep(records(("2024-01-02T00:10:00", "add_to_cart", early)), 0)
    assert listed() == []
    keep(records(("2024-01-02T00:10:00.000001", "signup", "no time")), 1)
    assert listed() == [ts(early)]
    # The purchase is there before its cart add, and the clock does not run back.
    keep(records(("2024-01-01T00:00:00", "purchase", "2024-01-02T12:20:00"), ("2024-01-03T00:00:00", "signup", late)), 2)
    twice = ("2024-01-03T00:00:00", "add_to_cart", late)
    before = ("2024-01-03T00:00:00", "add_to_cart", "2024-01-02T11:59:59")
    for _ in range(2):
        keep(records(twice, twice, before, before), 3)
        assert listed() == [ts(early), ts(before[2]), ts(before[2])]
    keep(records(("2024-01-02T00:00:00", "purchase", "2024-01-02T00:10:00")), 4)
    assert listed() == [ts(before[2]) for _ in range(2)]
    assert ts(late) - ts(early) > dt.timedelta(minutes=20)
