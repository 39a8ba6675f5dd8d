"""Archive writes, date-range reads, backfill, compaction, replay and publish."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.operators.ingest import valid_events
from clickflow.plans import archive as ar
from clickflow.plans import batch
from clickflow.schema import EVENT_FIELDS
from clickflow.session import new_run_dir
from clickflow.sources.archive import read_archive
from clickflow.sources.messages import message_stream_from_files
from clickflow.streaming import pipelines as pl

from helpers import naive


def multiset(df, cols):
    return Counter(tuple(naive(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def events(spark, data_root):
    return valid_events(batch.messages(spark, f"{data_root}/sf0.001"))


def test_date_range_reads_prune_partitions(spark, events):
    root = f"{new_run_dir(spark, 'range')}/archive"
    ar.write_archives(ar.archive_rows(events), root)
    df = read_archive(spark, root, ["orders"], "2026-03-05", "2026-03-06")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "fecha" in plan
    dates = {str(r.fecha) for r in df.select("fecha").distinct().collect()}
    assert dates <= {"2026-03-05", "2026-03-06"} and dates
    expected = ar.archive_rows(events).where(
        (F.col("archive") == "orders") & F.col("fecha").between("2026-03-05", "2026-03-06")
    )
    cols = ["archive", *EVENT_FIELDS, "fecha"]
    assert multiset(df, cols) == multiset(expected, cols)


def test_backfill_replaces_only_its_dates_and_is_idempotent(spark, events):
    root = f"{new_run_dir(spark, 'backfill')}/archive"
    rows = ar.archive_rows(events)
    # Start from an archive that is wrong inside the range (those dates lost half their rows).
    damaged = rows.where(~F.col("fecha").between("2026-03-10", "2026-03-12") | (F.xxhash64(*rows.columns) % 2 == 0))
    ar.write_archives(damaged, root)
    cols = ["archive", *EVENT_FIELDS, "fecha"]
    outside_before = multiset(read_archive(spark, root).where(~F.col("fecha").between("2026-03-10", "2026-03-12")), cols)
    ar.backfill_archives(events, root, "2026-03-10", "2026-03-12")
    first = multiset(read_archive(spark, root), cols)
    ar.backfill_archives(events, root, "2026-03-10", "2026-03-12")
    second = multiset(read_archive(spark, root), cols)
    assert first == second == multiset(rows, cols)
    outside_after = multiset(read_archive(spark, root).where(~F.col("fecha").between("2026-03-10", "2026-03-12")), cols)
    assert outside_after == outside_before


def test_backfill_of_a_streamed_archive_empties_dates_and_keeps_later_rows(spark, data_root):
    run = new_run_dir(spark, "backfill-streamed")
    root, cols = f"{run}/out", ["archive", *EVENT_FIELDS, "fecha"]
    records = batch.messages(spark, f"{data_root}/sf0.001")

    def stream():
        pl.await_all(pl.start_typed_archive(message_stream_from_files(spark, f"{run}/landing", None), root, {"availableNow": True}))

    records.write.parquet(f"{run}/landing")
    stream()
    rows = ar.archive_rows(valid_events(records))
    inside = F.col("fecha").between("2026-03-10", "2026-03-12")
    assert multiset(read_archive(spark, root), cols) == multiset(rows, cols)

    # 11 March has lost all of its events.
    fewer = valid_events(records).where(F.to_date("timestamp") != "2026-03-11")
    expected = multiset(rows.where(F.col("fecha") != "2026-03-11"), cols)
    for _ in range(2):
        ar.backfill_archives(fewer, root, "2026-03-10", "2026-03-12")
        assert multiset(read_archive(spark, root), cols) == expected

    # What the stream appends afterwards is added, on backfilled dates too.
    more = records.where("topic = 'orders'")
    more.write.mode("append").parquet(f"{run}/landing")
    stream()
    added = ar.archive_rows(valid_events(more))
    assert added.where(inside).count() > 0
    assert multiset(read_archive(spark, root), cols) == expected + multiset(added, cols)


def test_compaction_keeps_rows_and_cuts_files(spark, events):
    run = new_run_dir(spark, "compact")
    rows = ar.archive_rows(events)
    rows.repartition(12).write.partitionBy("archive", "fecha").parquet(f"{run}/src")
    before = ar.files_per_partition(spark, f"{run}/src")
    compacted = ar.compact_archives(spark, f"{run}/src", f"{run}/dst")
    after = ar.files_per_partition(spark, f"{run}/dst")
    cols = ["archive", *EVENT_FIELDS, "fecha"]
    assert multiset(compacted, cols) == multiset(rows, cols)
    b = {(r.archive, r.fecha): r.files for r in before.collect()}
    a = {(r.archive, r.fecha): r.files for r in after.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] <= b[k] for k in a) and sum(a.values()) < sum(b.values())
    assert max(a.values()) == 1


def test_compaction_gives_no_task_more_than_two_files_of_rows(spark, events):
    run = new_run_dir(spark, "compact")
    rows = ar.archive_rows(events)
    rows.write.partitionBy("archive", "fecha").parquet(f"{run}/src")
    ar.compact_archives(spark, f"{run}/src", f"{run}/dst", rows_per_file=50)
    # A file's name begins with the number of the task that wrote it.
    task = F.regexp_extract(F.input_file_name(), "part-([0-9]+)-", 1)
    written = spark.read.parquet(f"{run}/dst").groupBy(task).count().agg(F.max("count"), F.sum("count")).first()
    assert written[0] <= 2.5 * 50 and written[1] == rows.count() > 500
    files = {(r.archive, r.fecha): r.files for r in ar.files_per_partition(spark, f"{run}/dst").collect()}
    for r in rows.groupBy("archive", "fecha").count().collect():
        assert files[r.archive, r.fecha] <= -(-r["count"] // 50)


def test_replay_round_trip(spark, events):
    run = new_run_dir(spark, "replay")
    root = f"{run}/archive"
    ar.write_archives(ar.archive_rows(events), root)
    written = ar.replay_to_topics(spark, root, f"{run}/topics", "2026-03-01", "2026-03-03")
    folders = sorted(n for n in os.listdir(f"{run}/topics") if n.startswith("topic="))
    assert folders == ["topic=cart_events", "topic=orders", "topic=page_views"]
    back = valid_events(written.select(
        "topic", F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), "payload",
    ))
    source = read_archive(spark, root, from_date="2026-03-01", to_date="2026-03-03")
    assert multiset(back, EVENT_FIELDS) == multiset(source, EVENT_FIELDS)


def test_publish_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    written = ar.publish_events(spark, data_dir)
    back = valid_events(written.select(
        "topic", F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), "payload",
    ))
    assert multiset(back, EVENT_FIELDS) == multiset(batch.valid_events(spark, data_dir), EVENT_FIELDS)
    routed = Counter(r.topic for r in written.collect())
    expected = Counter(r.target_topic for r in batch.route_topics(spark, data_dir).collect())
    assert routed == expected
