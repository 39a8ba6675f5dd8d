"""Aggregates over typed events; each works on a batch table or a stream.

Every aggregate is a plain ``groupBy().agg()``: Spark aggregates partially in each
task and shuffles one row per key and task, so a hot key (a load-test user, a
best-selling product) costs no more than a cold one. Windowed aggregates use
``F.window`` so that a watermark can release their state when streaming; in batch
the watermark argument is ignored by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.dates import utc_date
from clickflow.schema import PARTITION_COLUMN

DEFAULT_WINDOW = "1 minute"
DEFAULT_SALES_WATERMARK = "2 minutes"


def _watermarked(events: DataFrame, watermark: str | None) -> DataFrame:
    return events.withWatermark("timestamp", watermark) if watermark else events


def sales_per_minute(
    purchases: DataFrame, window: str = DEFAULT_WINDOW, watermark: str | None = None
) -> DataFrame:
    """Revenue (non-null prices) and order count (all purchases) per event-time window."""
    return (
        _watermarked(purchases, watermark)
        .groupBy(F.window("timestamp", window).alias("window"))
        .agg(F.sum("price").alias("total_sales"), F.count(F.lit(1)).alias("total_orders"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_sales",
            "total_orders",
        )
    )


def sales_by_product(
    purchases: DataFrame, window: str = DEFAULT_WINDOW, watermark: str | None = None
) -> DataFrame:
    """Order count and revenue per product and event-time window; a null product is a group."""
    return (
        _watermarked(purchases, watermark)
        .groupBy("product_id", F.window("timestamp", window).alias("window"))
        .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("price").alias("product_revenue"))
        .select(
            "product_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "orders_count",
            "product_revenue",
        )
    )


def demand_peaks(product_sales: DataFrame) -> DataFrame:
    """Per product, the window with the most orders, the earliest among equals, and its orders over all time.

    ``product_sales`` is the result of :func:`sales_by_product`.
    """
    # Orders first, then the earlier window; the maximum of such a struct combines in each task.
    rank = F.struct("orders_count", (-F.unix_micros("window_start")).alias("earlier"), "window_start", "window_end", "product_revenue")
    peaks = product_sales.groupBy("product_id").agg(F.max(rank).alias("peak"), F.sum("orders_count").alias("total_orders"))
    return peaks.select(
        "product_id",
        "peak.window_start",
        "peak.window_end",
        F.col("peak.orders_count").alias("peak_orders"),
        F.col("peak.product_revenue").alias("peak_revenue"),
        "total_orders",
    )


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Revenue and order count per UTC calendar date of the event time."""
    return (
        purchases.groupBy(utc_date(F.col("timestamp")).alias(PARTITION_COLUMN))
        .agg(F.sum("price").alias("total_sales"), F.count(F.lit(1)).alias("total_orders"))
    )


REPORT_LEVELS = {
    "store": [PARTITION_COLUMN, "province", "city", "store_id"],
    "city": [PARTITION_COLUMN, "province", "city"],
    "province": [PARTITION_COLUMN, "province"],
    "date": [PARTITION_COLUMN],
}


def store_sales_report(purchases: DataFrame) -> DataFrame:
    """Daily sales, orders and buyers per store, with subtotals per city, province and date.

    ``level`` names what a row stands for; columns that its level does not group by
    are null, while an unknown store is a null of level ``store``. A buyer counts
    once in every group, so buyers of a level do not add up to those of the next.
    All levels come from one pass, combined per group and user before the shuffle.
    """
    columns = REPORT_LEVELS["store"]
    # One bit per column that a level leaves out, the last column's being the lowest.
    bits = {2 ** (len(columns) - len(own)) - 1: name for name, own in REPORT_LEVELS.items()}
    names = F.create_map(*(F.lit(x) for pair in bits.items() for x in pair))
    return (
        purchases.withColumn(PARTITION_COLUMN, utc_date(F.col("timestamp")))
        .groupingSets([[F.col(c) for c in own] for own in REPORT_LEVELS.values()], *columns)
        .agg(
            F.grouping_id().cast("int").alias("left_out"),
            F.sum("price").alias("total_sales"),
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .select(names[F.col("left_out")].alias("level"), *columns, "total_sales", "total_orders", "buyers")
    )


def avg_ticket_per_user(purchases: DataFrame) -> DataFrame:
    """Mean non-null purchase price per user over all time; user ids are exact text."""
    return purchases.groupBy("user_id").agg(F.avg("price").alias("avg_ticket"))


def views_by_category(views: DataFrame) -> DataFrame:
    """Page views per category (exact text; null is one group)."""
    return views.groupBy("category").agg(F.count(F.lit(1)).alias("views_count"))


def views_by_product(views: DataFrame) -> DataFrame:
    """Page views per product (exact text; null is one group); neither sorted nor limited."""
    return views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_count"))


def _ranking():
    return [F.col("views_count").desc(), F.col("product_id").asc_nulls_last()]


def rank_rows(counts: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` rows with the highest views_count, ranked 1..n, ties by product_id, null last.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task keeps
    its ``n`` best rows and only those reach the final merge, so the numbering
    window below sees at most ``n`` rows. ``n=None`` ranks every row and is meant
    for inputs that are already small, such as one stored top-N snapshot.
    """
    top = counts.orderBy(*_ranking()).limit(n) if n is not None else counts
    return top.select(
        F.row_number().over(Window.orderBy(*_ranking())).cast("int").alias("rank"),
        "product_id",
        "views_count",
    )


def top_products(views: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most viewed products over all time."""
    return rank_rows(views_by_product(views), n)


def approx_top_products(views: DataFrame, n: int = 5, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``n`` most viewed products, counted with a frequent-items sketch in bounded memory.

    Each task builds a sketch of at most ``max_items_tracked`` counters and the
    sketches are merged, so memory does not grow with the number of products. The
    count error is at most about 3.5 / ``max_items_tracked`` of all views. The
    sketch counts a null product id as an item of its own, so a null may rank.
    """
    sketch = views.agg(
        F.expr(f"approx_top_k(product_id, {int(n)}, {int(max_items_tracked)})").alias("top"),
    )
    sketched = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("string").alias("product_id"), F.col("t.count").cast("long").alias("views_count")
    )
    return rank_rows(sketched, n)


LAG_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def event_lag_quantiles(
    events_with_record: DataFrame, quantiles: list[float] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of delivery lag (broker time minus event time, seconds) per topic.

    ``percentile_approx`` keeps a bounded quantile summary per task and topic; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the topic's rows.
    """
    qs = quantiles or LAG_QUANTILES
    lag = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    per_topic = events_with_record.groupBy("topic").agg(
        F.percentile_approx(lag, qs, accuracy).alias("lags")
    )
    return per_topic.select(
        "topic",
        F.posexplode("lags").alias("i", "lag_seconds"),
    ).select(
        "topic",
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("lag_seconds").cast("double").alias("lag_seconds"),
    )
