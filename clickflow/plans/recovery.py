"""Restoring served values from what a stream saved for its own restart.

A changelog can lose a batch, for example with a deleted folder. Users who bought
nothing since are then served an old average, or none. The stream's checkpoint
still holds every user's running sum and count, so no message is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import changelog as cl
from clickflow.sources.tables import read_commits, read_table, staged
from clickflow.streaming import pipelines as pl
from clickflow.streaming.sinks import batch_path, restored_batches, restored_sink, write_commit_marker

TICKET_LOG = "batch_id long, user_id string, avg_ticket double"
TOLERANCE = 0.000001


def saved_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Average ticket per user from the running state of the ticket stream under ``root``."""
    state = spark.read.format("statestore").load(pl.checkpoint_path(root, pl.TICKET_SINK))
    average = F.when(F.col("value.count") > 0, F.col("value.sum") / F.col("value.count"))
    return state.select("key.user_id", average.alias("avg_ticket"))


def served_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Average ticket per user as the changelog under ``root`` serves it."""
    log = read_table(spark, f"{root}/{pl.TICKET_SINK}", TICKET_LOG)
    return cl.serve_latest(log, read_commits(spark, pl.commits_path(root)), pl.TICKET_SINK, ["user_id"], ["avg_ticket"])


def differing_tickets(saved: DataFrame, served: DataFrame) -> DataFrame:
    """Users of ``saved`` who are not served, or with another average; ``served_ticket`` is null if absent."""
    served = served.select("user_id", F.col("avg_ticket").alias("served_ticket"), F.lit(True).alias("present"))
    near = F.abs(F.col("served_ticket") - F.col("avg_ticket")) <= TOLERANCE
    both_null = F.col("served_ticket").isNull() & F.col("avg_ticket").isNull()
    right = F.col("present") & F.coalesce(near, both_null)
    return saved.join(served, "user_id", "left").where(~F.coalesce(right, F.lit(False))).select(
        "user_id", "served_ticket", "avg_ticket"
    )


def restore_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Add the averages that the changelog under ``root`` has lost as a new committed batch, and return them.

    The stream must be stopped. When it goes on, its batches follow the restored
    one. If nothing is wrong, nothing is written.
    """
    lost = staged(differing_tickets(saved_tickets(spark, root), served_tickets(spark, root)), "lost-tickets")
    if lost.isEmpty():
        return lost
    commits = pl.commits_path(root)
    done = cl.committed_batches(read_commits(spark, commits), pl.TICKET_SINK).agg(F.max("batch_id")).first()[0]
    number = max([-1 if done is None else done, *restored_batches(spark, commits, pl.TICKET_SINK)]) + 1
    lost.select("user_id", "avg_ticket").write.mode("overwrite").parquet(batch_path(f"{root}/{pl.TICKET_SINK}", number))
    write_commit_marker(spark, commits, restored_sink(pl.TICKET_SINK), number)
    write_commit_marker(spark, commits, pl.TICKET_SINK, number)
    return lost
