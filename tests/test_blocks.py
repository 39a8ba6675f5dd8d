"""Streams fed in blocks of broker time, compared with batch results and the rule for late rows."""

from __future__ import annotations

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickflow.operators import events as ev
from clickflow.operators import lateness as late
from clickflow.operators import metrics as m
from clickflow.operators.ingest import events_of_type, valid_events
from clickflow.plans import batch, streams
from clickflow.plans.archive import archive_rows
from clickflow.plans.serving import CurrentTable, repair_sales
from clickflow.schema import PURCHASE
from clickflow.session import new_run_dir
from clickflow.sources.messages import land_blocks, message_stream_from_files
from clickflow.streaming import pipelines as pl

from compare import diff, spark_rows
from helpers import event_records


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def expected(spark, small):
    """What each output should hold at the end, without what a watermark drops over weekly blocks."""
    records = batch.messages(spark, small)
    purchases = late.with_window_delay(events_of_type(records, PURCHASE, keep=["broker_ts"]), streams.WEEK_MINUTES)
    kept = purchases.where(~late.is_dropped(2))
    assert kept.count() < purchases.count()
    rows = archive_rows(valid_events(records))
    pairs = streams.conversions_by_status(records, streams.WEEK_MINUTES)
    outputs = {name: rows.where(F.col("archive") == name).drop("archive") for name in ("orders", "views", "cart")}
    outputs |= {
        "sales_per_minute": m.sales_per_minute(kept),
        "sales_by_product": m.sales_by_product(kept),
        "orders_avg_ticket": batch.avg_ticket_per_user(spark, small),
        "views_by_category": batch.views_by_category(spark, small),
        "top_products": batch.top_products(spark, small),
        "cart_conversions": pairs.where("status = 'emitted'").drop("status"),
    }
    return {name: spark_rows(df) for name, df in outputs.items()}


def check(outputs, expected):
    assert outputs.keys() == expected.keys()
    for name, df in outputs.items():
        found = spark_rows(df)
        assert found == expected[name], f"{name}: {diff(found, expected[name])}"


def test_all_outputs_in_one_run(spark, small, expected):
    found = streams.stream_all_outputs(spark, small).cache()
    columns = {name: list(df.columns) for name, df in {
        "orders": ev.event_date(batch.filter_purchases(spark, small)),
        "orders_avg_ticket": batch.avg_ticket_per_user(spark, small),
        "top_products": batch.top_products(spark, small),
    }.items()}
    for name, own in columns.items():
        assert spark_rows(found.where(F.col("output") == name).select(*own)) == expected[name]
        others = [c for c in found.columns if c not in (*own, "output")]
        assert found.where(F.col("output") == name).agg(*(F.count(c) for c in others)).first() == (0,) * len(others)
    assert found.groupBy("output").count().count() == 9


def test_one_failure_stops_all_and_a_restart_completes_them(spark, small, expected, monkeypatch):
    run = new_run_dir(spark, "all")
    blocks = land_blocks(batch.messages(spark, small), f"{run}/landing", streams.WEEK_MINUTES)
    start = lambda trigger: pl.start_all(
        lambda: message_stream_from_files(spark, f"{run}/landing", None), f"{run}/out", trigger
    )
    next(blocks)
    pl.await_all(start(streams.AVAILABLE_NOW))

    def fail(batch_id):
        raise RuntimeError("no room left for tickets")

    with monkeypatch.context() as patched:
        patched.setattr(pl, "start_avg_ticket_changelog", partial(pl.start_avg_ticket_changelog, after_write=fail))
        next(blocks)
        queries = start({"processingTime": "1 second"})
        began = time.monotonic()
        with pytest.raises(Exception, match="no room left for tickets"):
            pl.await_all(queries)
        assert time.monotonic() - began < 120
    assert len(queries) == 9 and not any(q.isActive for q in queries)
    pl.await_all(start(streams.AVAILABLE_NOW))
    pl.run_blocks(blocks, lambda: start(streams.AVAILABLE_NOW))
    check(streams.stored_outputs(spark, f"{run}/out"), expected)


def test_state_has_no_more_partitions_than_the_records_need(spark, monkeypatch):
    purchase = {"user_id": "u", "event_type": "purchase", "price": 1.0, "timestamp": "2024-01-01T12:00:00Z"}
    records = event_records(spark, [purchase] * 3)
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for per_partition, expected in ((3, 1), (2, 2), (0.1, session)):
        monkeypatch.setattr(streams, "RECORDS_PER_STATE_PARTITION", per_partition)
        run = new_run_dir(spark, "state")
        streams._run_blocks(records, f"{run}/landing", 60, lambda: [pl.start_avg_ticket_changelog(
            message_stream_from_files(spark, f"{run}/landing", None), f"{run}/out", streams.AVAILABLE_NOW)])
        state = Path(pl.checkpoint_path(f"{run}/out", pl.TICKET_SINK), "state", "0")
        assert len([p for p in state.iterdir() if p.name.isdigit()]) == expected
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == session > 2


def test_any_cut_gives_the_same_pairs(spark, small):
    one = spark_rows(streams.stream_cart_conversions_multi_batch(spark, small, 10**7))
    many = spark_rows(streams.stream_cart_conversions_multi_batch(spark, small, 720))
    assert {row[-1] for row in one} == {"emitted"} and {row[-1] for row in many} == {"emitted", "dropped"}
    without_status = lambda rows: sorted(row[:-1] for row in rows.elements())
    assert without_status(one) == without_status(many)


def test_a_second_repair_finds_nothing(spark, small):
    sales = m.sales_per_minute(events_of_type(batch.messages(spark, small, "kiosk_messages"), PURCHASE)).cache()
    current = CurrentTable(spark, new_run_dir(spark, "current"), ["window_start", "window_end"], ["total_sales", "total_orders"])
    # Made-up damage: some windows are missing, some have lost an order.
    minute = F.minute("window_start") % 3
    lost = sales.where(minute > 0).withColumn("total_orders", F.col("total_orders") - F.when(minute == 1, 1).otherwise(0))
    current.merge(lost.withColumn("batch_id", F.lit(7)))
    wrong = repair_sales(current, sales)
    assert wrong.count() == sales.where(minute < 2).count() > 0
    assert wrong.where("old_orders is null").count() == sales.where(minute == 0).count()
    assert spark_rows(current.read()) == spark_rows(sales)
    assert repair_sales(current, sales).count() == 0


def test_no_longer_delay_loses_a_purchase_and_one_block_none(spark, small):
    found = batch.late_purchases(spark, small).cache()
    assert found.where("behind_seconds < 120").count() == 0 < found.count()
    longest = found.agg(F.max("behind_seconds")).first()[0]
    assert batch.late_purchases(spark, small, delay_minutes=longest / 60 + 0.01).count() == 0
    assert batch.late_purchases(spark, small, block_minutes=10**7).count() == 0


def test_running_maximum_over_several_groups_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(late, "BLOCKS_PER_GROUP", 7)
    values = [(b, (b * 37) % 101) for b in range(0, 120, 3)]
    found = dict(map(tuple, late.latest_before(spark.createDataFrame(values, "block long, v long"), F.col("v")).collect()))
    assert found == {b: max((v for a, v in values if a < b), default=None) for b, _ in values}
