"""Cart-to-purchase interval join.

A purchase ``p`` converts a cart add ``c`` when both have the same user (and by
default the same product) and ``c.ts <= p.ts <= c.ts + horizon``, both bounds
inclusive. Every matching pair is returned.

An equi-join on the user alone would put all of one user's events into one task
and test every cart against every purchase of that user, over all time. Instead,
time is cut into buckets one horizon wide: a purchase can only match carts of its
own bucket or of the bucket before. Each cart is emitted under both of its
candidate buckets and each purchase under its own, and the bucket joins the
equality key. Every pair is found exactly once, the per-key work is bounded by the
events of two buckets, and a hot user is spread over all of their buckets. The
range test stays in the join condition, so a streaming join can release state
behind the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.dates import floor_div
from clickflow.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE

DEFAULT_HORIZON_MINUTES = 20
DEFAULT_JOIN_WATERMARK = "30 minutes"


def _bucket(ts: Column, horizon_micros: int) -> Column:
    return floor_div(F.unix_micros(ts), horizon_micros)


def _pairs(
    carts: DataFrame,
    purchases: DataFrame,
    horizon_minutes: float,
    by_product: bool,
    watermark: str | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    horizon_micros = int(round(horizon_minutes * 60_000_000))
    horizon = F.expr(f"make_dt_interval(0, 0, 0, {horizon_micros / 1_000_000:.6f})")

    if by_product:
        # Such rows match nothing and must not advance a watermark either.
        carts, purchases = (side.where(F.col("product_id").isNotNull()) for side in (carts, purchases))
    if watermark:
        carts = carts.withWatermark("timestamp", watermark)
        purchases = purchases.withWatermark("timestamp", watermark)

    c = carts.select(
        F.col("user_id").alias("c_user"),
        F.col("product_id").alias("c_product"),
        F.col("timestamp").alias("cart_ts"),
        *(F.col(name).alias(f"cart_{name}") for name in carry),
        F.explode(
            F.array(
                _bucket(F.col("timestamp"), horizon_micros),
                _bucket(F.col("timestamp"), horizon_micros) + 1,
            )
        ).alias("c_bucket"),
    )
    p = purchases.select(
        F.col("user_id").alias("p_user"),
        F.col("product_id").alias("p_product"),
        F.col("timestamp").alias("purchase_ts"),
        *(F.col(name).alias(f"purchase_{name}") for name in carry),
        _bucket(F.col("timestamp"), horizon_micros).alias("p_bucket"),
    )
    cond = (
        (F.col("c_user") == F.col("p_user"))
        & (F.col("c_bucket") == F.col("p_bucket"))
        & (F.col("purchase_ts") >= F.col("cart_ts"))
        & (F.col("purchase_ts") <= F.col("cart_ts") + horizon)
    )
    if by_product:
        cond = cond & (F.col("c_product") == F.col("p_product"))
    return c.join(p, cond, "inner")


def cart_conversions(
    carts: DataFrame,
    purchases: DataFrame,
    horizon_minutes: float = DEFAULT_HORIZON_MINUTES,
    watermark: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every (cart add, purchase) pair of the same user and product within the horizon.

    ``carry`` names further columns, returned as ``cart_<name>`` and ``purchase_<name>``.
    """
    return _pairs(carts, purchases, horizon_minutes, True, watermark, carry).select(
        F.col("c_user").alias("user_id"),
        F.col("c_product").alias("product_id"),
        "cart_ts",
        "purchase_ts",
        *(f"{side}_{name}" for name in carry for side in ("cart", "purchase")),
    )


def cart_conversions_by_user(
    carts: DataFrame,
    purchases: DataFrame,
    horizon_minutes: float = DEFAULT_HORIZON_MINUTES,
    watermark: str | None = None,
) -> DataFrame:
    """Every (cart add, purchase) pair of the same user within the horizon, any product."""
    return _pairs(carts, purchases, horizon_minutes, False, watermark).select(
        F.col("c_user").alias("user_id"),
        F.col("c_product").alias("cart_product_id"),
        F.col("p_product").alias("purchase_product_id"),
        "cart_ts",
        "purchase_ts",
    )


def cart_conversion_counts(conversions: DataFrame) -> DataFrame:
    """Number of cart-to-purchase pairs per product."""
    return conversions.groupBy("product_id").agg(F.count(F.lit(1)).alias("conversions"))


# Events of one user and product are followed for this many horizons by one task.
FUNNEL_BLOCK_HORIZONS = 6


def view_cart_purchase_funnel(events: DataFrame, horizon_minutes: float = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Per product: page views, those followed by a cart add, and those whose cart add led to a purchase.

    A cart add follows a view, and a purchase a cart add, of the same user and
    product within the horizon. Only the next matching event matters, so each key
    is sorted once, latest first, and the nearest later event is carried along;
    no pairs are formed. Time is cut into blocks, and carts and purchases from the
    start of a block are shown to the block before, so a hot key is spread over
    many tasks. Views without product match nothing.
    """
    horizon = int(round(horizon_minutes * 60_000_000))
    at = F.unix_micros("timestamp")
    block = floor_div(at, FUNNEL_BLOCK_HORIZONS * horizon)
    is_view = F.col("event_type") == PAGE_VIEW
    # A view reaches carts one horizon ahead, and those reach purchases one more.
    reaches_back = ~is_view & (at - block * (FUNNEL_BLOCK_HORIZONS * horizon) <= 2 * horizon)
    placed = events.where(is_view | F.col("product_id").isNotNull()).select(
        "user_id",
        "product_id",
        "event_type",
        at.alias("at"),
        F.explode(F.when(reaches_back, F.array(block, block - 1)).otherwise(F.array(block))).alias("block"),
    )
    # The frame also holds events of the same instant, in whatever order they come.
    later = (
        Window.partitionBy("user_id", "product_id", "block")
        .orderBy(F.col("at").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_at = lambda wanted: F.min(F.when(wanted, F.col("at"))).over(later)
    soon = lambda column: F.coalesce(F.col(column) - F.col("at") <= horizon, F.lit(False))
    is_cart = F.col("event_type") == ADD_TO_CART
    followed = placed.withColumn("purchase_at", next_at(F.col("event_type") == PURCHASE)).withColumns({
        "cart_at": next_at(is_cart),
        "bought_cart_at": next_at(is_cart & soon("purchase_at")),
    })
    return (
        followed.where(is_view)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_if(soon("cart_at")).alias("carted"),
            F.count_if(soon("bought_cart_at")).alias("purchased"),
        )
    )


def unconverted_carts(
    carts: DataFrame, purchases: DataFrame, horizon_minutes: float = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Cart adds that no purchase of the same user and product follows within the horizon, bounds inclusive.

    Repeated cart adds all stay. Both sides meet per bucket of time, as in the
    conversion join, so a busy user is spread over many tasks.
    """
    horizon = round(horizon_minutes * 60_000_000)
    own = _bucket(F.col("timestamp"), horizon)
    bought = purchases.select(
        F.col("user_id").alias("buyer"),
        F.col("product_id").alias("bought"),
        F.unix_micros("timestamp").alias("bought_at"),
        F.explode(F.array(own, own - 1)).alias("bought_bucket"),
    )
    wait = F.col("bought_at") - F.unix_micros("timestamp")
    same = (F.col("user_id") == F.col("buyer")) & (F.col("product_id") == F.col("bought")) & (own == F.col("bought_bucket"))
    return carts.join(bought, same & wait.between(0, horizon), "left_anti")
