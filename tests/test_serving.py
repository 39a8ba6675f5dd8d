"""Serving, current tables, orphan and retried batches, and snapshot pruning on small logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from clickflow.operators import changelog as cl
from clickflow.plans import serving
from clickflow.plans.serving import CurrentTable, SnapshotStore
from clickflow.session import new_run_dir

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def commits(spark, pairs):
    return spark.createDataFrame([(s, b, NOW) for s, b in pairs], "sink string, batch_id long, committed_at timestamp")


def test_serve_ignores_unfinished_and_superseded(spark):
    log = spark.createDataFrame(
        [(0, "a", 1), (0, None, 2), (1, "a", 5), (1, "a", 5), (2, "a", 9), (2, "b", 1), (3, None, 7)],
        "batch_id long, category string, views_count long",
    )
    done = commits(spark, [("views_by_category", 0), ("views_by_category", 1), ("views_by_category", 3), ("other", 2)])
    got = cl.serve_latest(log, done, "views_by_category", ["category"], ["views_count"])
    assert Counter((r.category, r.views_count) for r in got.collect()) == Counter({("a", 5): 1, (None, 7): 1})


def test_serve_snapshot_picks_newest_committed(spark):
    snaps = spark.createDataFrame(
        [(1, "x", 3), (1, "y", 2), (2, "x", 4), (2, "x", 4), (2, None, 4), (2, "z", 1), (3, "q", 99)],
        "batch_id long, product_id string, views_count long",
    )
    got = cl.serve_snapshot(snaps, commits(spark, [("top_products", 1), ("top_products", 2)]))
    assert [(r["rank"], r.product_id, r.views_count) for r in got.orderBy("rank").collect()] == [
        (1, "x", 4), (2, None, 4), (3, "z", 1)
    ]


def test_orphans_and_retries(spark):
    log = spark.createDataFrame(
        [(0, "1", 1.0), (0, "1", 1.0), (0, "1", 1.0), (1, "2", None), (1, "2", None), (2, "3", 3.0)],
        "batch_id long, user_id string, avg_ticket double",
    )
    logs = {"orders_avg_ticket": log}
    orphans = cl.orphan_batches(logs, commits(spark, [("orders_avg_ticket", 0), ("orders_avg_ticket", 1)]))
    assert [(r.sink, r.batch_id, r.rows) for r in orphans.collect()] == [("orders_avg_ticket", 2, 1)]
    retried = cl.retried_batches(logs)
    assert sorted((r.batch_id, r.repeated_rows) for r in retried.collect()) == [(0, 2), (1, 1)]


def test_current_table_merge_order_and_reapply(spark):
    path = f"{new_run_dir(spark, 'current')}/t"
    table = CurrentTable(spark, path, ["user_id"], ["avg_ticket"])
    rows = lambda data: spark.createDataFrame(data, "batch_id long, user_id string, avg_ticket double")
    table.merge(rows([(0, "1", 10.0), (0, "2", 5.0)]))
    table.merge(rows([(2, "1", 14.0)]))
    table.merge(rows([(1, "1", 20.0), (1, "3", None)]))  # older batch arrives late: only new keys apply
    table.merge(rows([(2, "1", 14.0)]))  # reapplying a batch is a no-op
    got = {r.user_id: r.avg_ticket for r in table.read().collect()}
    assert got == {"1": 14.0, "2": 5.0, "3": None}
    assert table.versions() == [0, 1, 2, 3]


def test_prune_keeps_newest_finished_and_newer_unfinished(spark):
    snaps = spark.createDataFrame(
        [(b, f"p{b}", b) for b in range(1, 8)], "batch_id long, product_id string, views_count long"
    )
    done = commits(spark, [("top_products", b) for b in (1, 2, 3, 5)] + [("other", 7)])
    store = SnapshotStore.create(spark, f"{new_run_dir(spark, 'prune')}/snaps", snaps)
    kept = store.prune(done, keep=2)
    assert sorted(r.batch_id for r in kept.collect()) == [3, 5, 6, 7]


def test_prune_of_a_long_history_needs_few_folders(spark, monkeypatch):
    monkeypatch.setattr(serving, "BATCHES_PER_FOLDER", 100)
    snaps = spark.range(1, 1_001).selectExpr("id as batch_id", "'p' as product_id", "id as views_count")
    path = f"{new_run_dir(spark, 'prune')}/snaps"
    store = SnapshotStore.create(spark, path, snaps.unionByName(snaps))
    assert len(list(Path(path).glob("batches=*"))) == 11
    kept = store.prune(commits(spark, [("top_products", b) for b in (5, 250, 899)]), keep=2)
    assert sorted(r.batch_id for r in kept.collect()) == sorted(2 * [250, *range(899, 1_001)])
    assert sorted(p.name for p in Path(path).glob("batches=*")) == ["batches=10", "batches=2", "batches=8", "batches=9"]


def test_prune_may_leave_nothing(spark):
    snaps = spark.createDataFrame([(1, "p", 1)], "batch_id long, product_id string, views_count long")
    store = SnapshotStore.create(spark, f"{new_run_dir(spark, 'prune')}/snaps", snaps)
    assert store.prune(commits(spark, [("top_products", 2)]), keep=1).count() == 0


def test_prune_refuses_foreign_store(spark):
    store = SnapshotStore(spark, "/nonexistent/snapshots")
    try:
        store.prune(commits(spark, []), keep=1)
    except PermissionError:
        return
    raise AssertionError("a store not created in this run must not be pruned")
