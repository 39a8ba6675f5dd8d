"""Micro-batch behaviour: late rows, changelog batches, snapshots, restarts and recovery."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from clickflow.operators import changelog as cl
from clickflow.operators import events as ev
from clickflow.operators import metrics as m
from clickflow.operators.ingest import valid_events
from clickflow.plans import batch, streams
from clickflow.session import new_run_dir
from clickflow.sources.messages import message_stream_from_files
from clickflow.sources.tables import read_commits, read_table
from clickflow.streaming import pipelines as pl

from helpers import BROKER_TS, naive, ts

AVAILABLE_NOW = {"availableNow": True}


def land_batches(folder: str, batches: list[list[dict]], topic: str = "orders", start_offset: int = 0) -> None:
    """One Parquet file of made-up records per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = start_offset
    existing = len(os.listdir(folder))
    for i, events in enumerate(batches):
        n = existing + i
        table = pa.table({
            "topic": pa.array([topic] * len(events), pa.string()),
            "kafka_partition": pa.array([0] * len(events), pa.int32()),
            "kafka_offset": pa.array(range(offset, offset + len(events)), pa.int64()),
            "broker_ts": pa.array([BROKER_TS] * len(events), pa.timestamp("us", tz="UTC")),
            "payload": pa.array([json.dumps(e).encode() for e in events], pa.binary()),
        })
        offset += len(events)
        path = f"{folder}/batch-{n:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n * 10, 1_700_000_000 + n * 10))


def purchase(when: str, price: float, user: str = "1", product: str = "100") -> dict:
    return {"user_id": user, "product_id": product, "event_type": "purchase", "price": price,
            "timestamp": f"2024-01-01T{when}"}


def test_late_purchases_follow_the_watermark(spark):
    run = new_run_dir(spark, "late")
    land_batches(f"{run}/in", [
        [purchase("10:00:10", 10), purchase("10:00:59.999999", 20), purchase("10:01:00", 5)],
        [purchase("10:00:30", 30), purchase("10:05:00", 7)],
        [purchase("10:00:40", 100)],
        [purchase("10:00:50", 1000), purchase("10:03:30", 1)],
    ])
    out = f"{run}/out"
    q = pl.start_sales_changelog(message_stream_from_files(spark, f"{run}/in", 1), out, trigger=AVAILABLE_NOW)
    q.awaitTermination()
    log = read_table(spark, f"{out}/{pl.SALES_SINK}")
    emitted = [
        (naive(r.window_start), r.total_sales, r.total_orders)
        for r in log.orderBy("batch_id", "window_start").collect()
    ]
    assert emitted == [
        (ts("2024-01-01T10:00:00"), 30.0, 2), (ts("2024-01-01T10:01:00"), 5.0, 1),
        (ts("2024-01-01T10:00:00"), 60.0, 3), (ts("2024-01-01T10:05:00"), 7.0, 1),
        (ts("2024-01-01T10:00:00"), 160.0, 4),
        (ts("2024-01-01T10:03:00"), 1.0, 1),
    ]
    served = cl.serve_latest(log, read_commits(spark, pl.commits_path(out)), pl.SALES_SINK,
                             ["window_start"], ["total_sales", "total_orders"])
    assert {(naive(r.window_start), r.total_sales) for r in served.collect()} == {
        (ts("2024-01-01T10:00:00"), 160.0), (ts("2024-01-01T10:01:00"), 5.0),
        (ts("2024-01-01T10:05:00"), 7.0), (ts("2024-01-01T10:03:00"), 1.0),
    }


def test_changelog_only_writes_changed_keys(spark):
    run = new_run_dir(spark, "changed")
    land_batches(f"{run}/in", [
        [purchase("10:00:00", 10, user="1"), purchase("10:00:01", 20, user="2")],
        [purchase("10:00:02", 30, user="1")],
    ])
    out = f"{run}/out"
    pl.start_avg_ticket_changelog(message_stream_from_files(spark, f"{run}/in", 1), out, AVAILABLE_NOW).awaitTermination()
    log = read_table(spark, f"{out}/{pl.TICKET_SINK}")
    per_batch = sorted((r.batch_id, r.user_id, r.avg_ticket) for r in log.collect())
    assert per_batch == [(0, "1", 10.0), (0, "2", 20.0), (1, "1", 20.0)]
    assert sorted(r.batch_id for r in read_commits(spark, pl.commits_path(out)).collect()) == [0, 1]


def test_snapshot_equals_batch_top_n(spark):
    run = new_run_dir(spark, "snap")
    views = lambda p, k: [{"user_id": "1", "product_id": p, "event_type": "page_view", "timestamp": "2024-01-01"}] * k
    land_batches(f"{run}/in", [views("a", 3) + views("b", 1), views("b", 3) + views("c", 2), views(None, 5)])
    out = f"{run}/out"
    pl.start_top_products_snapshot(message_stream_from_files(spark, f"{run}/in", 1), out, 2, AVAILABLE_NOW).awaitTermination()
    served = cl.serve_snapshot(read_table(spark, f"{out}/{pl.TOP_SINK}"), read_commits(spark, pl.commits_path(out)))
    assert [(r["rank"], r.product_id, r.views_count) for r in served.orderBy("rank").collect()] == [
        (1, None, 5), (2, "b", 4)
    ]


def test_archive_restart_neither_loses_nor_repeats(spark):
    run = new_run_dir(spark, "archive")
    rows = lambda t, k, day: [
        {"user_id": str(i), "event_type": t, "timestamp": f"2024-01-0{day}T10:00:00"} for i in range(k)
    ]
    land_batches(f"{run}/in", [rows("purchase", 3, 1) + rows("signup", 2, 1), rows("page_view", 4, 2)])
    out = f"{run}/out"
    pl.await_all(pl.start_typed_archive(message_stream_from_files(spark, f"{run}/in", 1), out, AVAILABLE_NOW))
    land_batches(f"{run}/in", [rows("add_to_cart", 2, 3), rows("purchase", 1, 3)], start_offset=100)
    pl.await_all(pl.start_typed_archive(message_stream_from_files(spark, f"{run}/in", 1), out, AVAILABLE_NOW))
    counts = Counter()
    for archive in ("orders", "views", "cart"):
        for r in spark.read.parquet(pl.archive_path(out, archive)).collect():
            counts[(archive, str(r.fecha))] += 1
    assert counts == Counter({("orders", "2024-01-01"): 3, ("views", "2024-01-02"): 4,
                              ("cart", "2024-01-03"): 2, ("orders", "2024-01-03"): 1})


def test_stream_join_drops_only_late_rows(spark):
    run = new_run_dir(spark, "join")
    cart = lambda u, when: {"user_id": u, "product_id": "100", "event_type": "add_to_cart", "timestamp": f"2024-01-01T{when}"}
    buy = lambda u, when: {"user_id": u, "product_id": "100", "event_type": "purchase", "timestamp": f"2024-01-01T{when}"}
    land_batches(f"{run}/in", [
        [cart("1", "10:00:00"), cart("1", "10:05:00"), buy("1", "10:10:00"), cart("9", "10:00:00")],
        [cart("8", "10:05:00"), buy("8", "10:10:00")],
        [cart("98", "12:00:00"), buy("99", "12:00:00")],
        [cart("98", "12:01:00")],
        [buy("9", "10:10:00")],
    ])
    out = f"{run}/out"
    pl.start_cart_conversions(message_stream_from_files(spark, f"{run}/in", 1), out, trigger=AVAILABLE_NOW).awaitTermination()
    pairs = Counter(r.user_id for r in spark.read.parquet(f"{out}/cart_conversions").collect())
    assert pairs == Counter({"1": 2, "8": 1})


def test_resume_after_crash_between_write_and_commit(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    served = streams.resume_ticket_changelog(spark, data_dir)
    expected = batch.avg_ticket_per_user(spark, data_dir)
    as_set = lambda df: Counter((r.user_id, None if r.avg_ticket is None else round(r.avg_ticket, 9)) for r in df.collect())
    assert as_set(served) == as_set(expected)


def test_stream_equals_batch_however_cut(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    streamed = streams.stream_category_views_changelog(spark, data_dir)
    expected = m.views_by_category(ev.filter_views(valid_events(batch.messages(spark, data_dir))))
    as_set = lambda df: Counter((r.category, r.views_count) for r in df.collect())
    assert as_set(streamed) == as_set(expected)


def test_stream_join_releases_state_behind_watermark(spark, data_root):
    from clickflow.sources.messages import land_messages, read_messages

    run = new_run_dir(spark, "join_state")
    land_messages(read_messages(spark, f"{data_root}/sf0.001/shop_messages.parquet"), f"{run}/in", 4)
    q = pl.start_cart_conversions(message_stream_from_files(spark, f"{run}/in", 1), f"{run}/out", trigger=AVAILABLE_NOW)
    q.awaitTermination()
    ops = [o for p in q.recentProgress for o in (p.get("stateOperators") or [])]
    assert sum(o["numRowsRemoved"] for o in ops) > 0
    assert ops[-1]["numRowsTotal"] < max(o["numRowsTotal"] for o in ops)
