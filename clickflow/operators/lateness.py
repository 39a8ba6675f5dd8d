"""Which events a stream with a watermark drops, worked out from stored records.

A stream that reads records in blocks of broker time knows, in each block, the
latest event time of all blocks before. What lies a given delay behind that is
late. The same rule over stored records shows what a delay would have cost, and
finds what a stream has lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.dates import MICROS_PER_MINUTE, floor_div, minute_window_start

# Blocks whose running maximum one task computes.
BLOCKS_PER_GROUP = 1_000


def arrival_block(minutes: float, broker_ts: str = "broker_ts") -> Column:
    """Number of the block of broker time, counted from the epoch, that a record arrives in."""
    return floor_div(F.unix_micros(broker_ts), round(minutes * MICROS_PER_MINUTE))


def latest_before(events: DataFrame, column: Column) -> DataFrame:
    """(block, latest) per ``block`` of ``events``: the maximum of ``column`` over all earlier blocks, or null.

    Events are reduced to one row per block first. Blocks are scanned in groups, in
    parallel, and only the groups' maxima in one place.
    """
    blocks = events.groupBy("block").agg(F.max(column).alias("own"))
    blocks = blocks.withColumn("group", floor_div(F.col("block"), BLOCKS_PER_GROUP))
    before = lambda window: F.max("own").over(window.rowsBetween(Window.unboundedPreceding, -1))
    groups = blocks.groupBy("group").agg(F.max("own").alias("own"))
    groups = groups.select("group", before(Window.orderBy("group")).alias("earlier"))
    within = blocks.select("group", "block", before(Window.partitionBy("group").orderBy("block")).alias("latest"))
    return within.join(groups, "group").select("block", F.greatest("latest", "earlier").alias("latest"))


def with_window_delay(purchases: DataFrame, block_minutes: float) -> DataFrame:
    """``purchases`` with ``block`` and ``behind``: microseconds from the end of their minute to the latest known event."""
    placed = purchases.withColumn("block", arrival_block(block_minutes))
    latest = latest_before(placed, F.unix_micros("timestamp"))
    window_end = F.unix_micros(minute_window_start(F.col("timestamp"))) + MICROS_PER_MINUTE
    return placed.join(latest, "block").withColumn("behind", F.col("latest") - window_end).drop("latest")


def is_dropped(delay_minutes: float) -> Column:
    """Whether a watermark of this delay drops a row of :func:`with_window_delay`."""
    return F.coalesce(F.col("behind") >= round(delay_minutes * MICROS_PER_MINUTE), F.lit(False))


def late_purchases(purchases: DataFrame, block_minutes: float = 1, delay_minutes: float = 2) -> DataFrame:
    """Purchases that sales per minute would lose behind a watermark, and how far behind each was.

    Needs the purchases' record columns. A longer delay than ``behind_seconds``
    would have kept the purchase; a single block loses nothing.
    """
    width = round(block_minutes * MICROS_PER_MINUTE)
    return with_window_delay(purchases, block_minutes).where(is_dropped(delay_minutes)).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        "user_id",
        "price",
        "timestamp",
        F.timestamp_micros(F.col("block") * width).alias("micro_batch"),
        (F.col("behind") / 1_000_000).alias("behind_seconds"),
    )


def conversion_status(
    pairs: DataFrame, carts: DataFrame, purchases: DataFrame, delay_minutes: float = 30
) -> DataFrame:
    """``pairs`` of cart adds and purchases with ``status``: dropped if either came too late for the join, else emitted.

    ``pairs`` hold ``cart_block`` and ``purchase_block``, in which both sides arrived.
    The join waits for the slower of its two inputs, in whole milliseconds.
    """
    micros = F.unix_micros("timestamp")
    sides = carts.select("block", F.lit("c").alias("side"), micros.alias("at")).unionByName(
        purchases.select("block", F.lit("p").alias("side"), micros.alias("at"))
    )
    latest = latest_before(sides, F.when(F.col("side") == "c", F.col("at"))).withColumnRenamed("latest", "cart_latest")
    latest = latest.join(
        latest_before(sides, F.when(F.col("side") == "p", F.col("at"))).withColumnRenamed("latest", "purchase_latest"), "block"
    )
    both = F.when(
        F.col("cart_latest").isNotNull() & F.col("purchase_latest").isNotNull(), F.least("cart_latest", "purchase_latest")
    )
    watermark = floor_div(both, 1_000) * 1_000 - round(delay_minutes * MICROS_PER_MINUTE)
    marks = latest.select("block", watermark.alias("watermark"))
    for side in ("cart", "purchase"):
        own = marks.select(F.col("block").alias(f"{side}_block"), F.col("watermark").alias(f"{side}_watermark"))
        pairs = pairs.join(own, f"{side}_block")
    late = [F.coalesce(F.unix_micros(f"{s}_ts") <= F.col(f"{s}_watermark"), F.lit(False)) for s in ("cart", "purchase")]
    return pairs.withColumn("status", F.when(late[0] | late[1], "dropped").otherwise("emitted"))
