"""Averages restored from a stream's state, and the stream going on afterwards."""

from __future__ import annotations

from clickflow.plans import recovery
from clickflow.plans.streams import AVAILABLE_NOW
from clickflow.session import new_run_dir
from clickflow.sources.messages import message_stream_from_files
from clickflow.streaming import pipelines as pl
from clickflow.streaming.sinks import batch_path, free_number

from helpers import event_records


def test_streams_skip_the_numbers_of_restored_batches():
    assert [free_number(n, [2, 3, 6]) for n in range(5)] == [0, 1, 4, 5, 7]


def test_a_restored_batch_outlives_the_next_one(spark):
    run = new_run_dir(spark, "tickets")
    out = f"{run}/out"

    def feed(prices):
        sale = lambda user, price: {"user_id": user, "event_type": "purchase", "price": price, "timestamp": "2024-01-01"}
        event_records(spark, [sale(*p) for p in prices]).write.mode("append").parquet(f"{run}/landing")
        stream = message_stream_from_files(spark, f"{run}/landing", None)
        pl.await_all([pl.start_avg_ticket_changelog(stream, out, AVAILABLE_NOW)])

    served = lambda: {r["user_id"]: r["avg_ticket"] for r in recovery.served_tickets(spark, out).collect()}
    feed([("a", 1.0), ("b", 2.0)])
    feed([("a", 3.0), ("c", None), ("", 5.0)])
    feed([("b", 4.0)])
    assert recovery.restore_tickets(spark, out).count() == 0
    # Made-up damage: the second batch loses its rows.
    lost = spark.createDataFrame([], "user_id string, avg_ticket double")
    lost.write.mode("overwrite").parquet(batch_path(f"{out}/{pl.TICKET_SINK}", 1))
    assert served() == {"a": 1.0, "b": 3.0}
    assert {tuple(r) for r in recovery.restore_tickets(spark, out).collect()} == {("a", 1.0, 2.0), ("c", None, None), ("", None, 5.0)}
    assert served() == {"a": 2.0, "b": 3.0, "c": None, "": 5.0}
    feed([("b", 6.0)])
    assert served() == {"a": 2.0, "b": 4.0, "c": None, "": 5.0}
    assert recovery.restore_tickets(spark, out).count() == 0
