"""Visits: runs of one user's events without a long pause.

Time is cut into slots as long as the pause that ends a visit. Events of one user
in one slot always belong to the same visit, so they are combined before the
shuffle, and only a user's slots are put in order. A very busy user thus costs one
row per slot and product, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.dates import MICROS_PER_MINUTE, floor_div
from clickflow.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE

DEFAULT_PAUSE_MINUTES = 30
COUNTED_TYPES = {"views": PAGE_VIEW, "cart_adds": ADD_TO_CART, "purchases": PURCHASE}


def activity_slots(events: DataFrame, pause_minutes: float = DEFAULT_PAUSE_MINUTES) -> DataFrame:
    """What each user did with each product in each slot: first and last time, counts by type, revenue."""
    at = F.unix_micros("timestamp")
    is_type = lambda name: F.col("event_type") == name
    return events.groupBy(
        "user_id", floor_div(at, round(pause_minutes * MICROS_PER_MINUTE)).alias("slot"), "product_id"
    ).agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.count(F.lit(1)).alias("events"),
        *(F.count_if(is_type(event_type)).alias(name) for name, event_type in COUNTED_TYPES.items()),
        F.sum(F.when(is_type(PURCHASE), F.col("price"))).alias("revenue"),
    )


def user_sessions(slots: DataFrame, pause_minutes: float = DEFAULT_PAUSE_MINUTES) -> DataFrame:
    """One row per visit from the slots of :func:`activity_slots`, which must use the same pause.

    A visit ends where the user's next event comes more than ``pause_minutes``
    later. It may last any time. ``slots`` is read twice, so it should be stored.
    """
    pause = round(pause_minutes * MICROS_PER_MINUTE)
    by_user = Window.partitionBy("user_id").orderBy("slot")
    active = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(by_user)
    active = active.withColumn("opens", F.when(before.isNull() | (F.col("first") - before > pause), F.col("first")))
    started = active.select("user_id", "slot", F.last("opens", ignorenulls=True).over(by_user).alias("start"))
    total = lambda name: F.sum(name).alias(name)
    visits = slots.join(started, ["user_id", "slot"]).groupBy("user_id", "start").agg(
        F.max("last").alias("last"),
        total("events"),
        *map(total, COUNTED_TYPES),
        F.count_distinct("product_id").alias("products"),
        total("revenue"),
    )
    return visits.select(
        "user_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        "events",
        *COUNTED_TYPES,
        "products",
        "revenue",
    )
