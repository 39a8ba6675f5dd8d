"""Batch jobs over the stored broker records.

Each job takes a session and the folder holding the tables (``shop_messages``
and the changelog tables) and returns a DataFrame; nothing is collected. They
are the batch forms of the streaming metrics, used for backfills, audits and
checking that a stream and a batch over the same records agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import conversions as conv
from clickflow.operators import events as ev
from clickflow.operators import ingest
from clickflow.operators import inventory
from clickflow.operators import lateness as late
from clickflow.operators import metrics as m
from clickflow.operators import related
from clickflow.operators import sessions
from clickflow.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE, RECORD_KEYS
from clickflow.session import ensure_utc
from clickflow.sources.messages import read_messages
from clickflow.sources.tables import staged


def messages(spark: SparkSession, data_dir: str, table: str = "shop_messages") -> DataFrame:
    """A table of broker records of a data folder, in a UTC session."""
    ensure_utc(spark)
    return read_messages(spark, f"{data_dir}/{table}.parquet")


def all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the shop and of the kiosks together."""
    return messages(spark, data_dir).unionByName(messages(spark, data_dir, "kiosk_messages"))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_events(messages(spark, data_dir))


def typed(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    return ingest.events_of_type(messages(spark, data_dir), *event_types)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.decode_messages(messages(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_event_time(messages(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(spark, data_dir)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_messages(messages(spark, data_dir))


def dedup_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dedup_replayed_messages(messages(spark, data_dir))


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(spark, data_dir, PURCHASE)


def filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(spark, data_dir, PAGE_VIEW)


def filter_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(spark, data_dir, ADD_TO_CART)


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_date(valid(spark, data_dir))


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.route_topics(valid(spark, data_dir))


def misrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.misrouted_messages(ingest.valid_events(messages(spark, data_dir), keep=RECORD_KEYS))


def events_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.events_per_topic(valid(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.encode_events(valid(spark, data_dir))


def sales_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.sales_per_minute(typed(spark, data_dir, PURCHASE))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_sales(typed(spark, data_dir, PURCHASE))


def avg_ticket_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.avg_ticket_per_user(typed(spark, data_dir, PURCHASE))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.sales_by_product(typed(spark, data_dir, PURCHASE))


def views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.views_by_category(typed(spark, data_dir, PAGE_VIEW))


def views_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.views_by_product(typed(spark, data_dir, PAGE_VIEW))


def top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return m.top_products(typed(spark, data_dir, PAGE_VIEW), n)


def approx_top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return m.approx_top_products(typed(spark, data_dir, PAGE_VIEW), n)


def approx_event_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ingest.valid_events(messages(spark, data_dir), keep=["topic", "broker_ts"])
    return m.event_lag_quantiles(events)


def _carts_and_purchases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of the conversion joins, decoded once into a stored table."""
    events = typed(spark, data_dir, ADD_TO_CART, PURCHASE).select("user_id", "product_id", "event_type", "timestamp")
    events = staged(events, "carts-and-purchases")
    return ev.filter_cart_events(events), ev.filter_purchases(events)


def cart_conversions(spark: SparkSession, data_dir: str, horizon_minutes: float = 20) -> DataFrame:
    return conv.cart_conversions(*_carts_and_purchases(spark, data_dir), horizon_minutes)


def cart_conversions_by_user(spark: SparkSession, data_dir: str, horizon_minutes: float = 20) -> DataFrame:
    return conv.cart_conversions_by_user(*_carts_and_purchases(spark, data_dir), horizon_minutes)


def cart_conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.cart_conversion_counts(cart_conversions(spark, data_dir))


def product_demand_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.demand_peaks(sales_by_product(spark, data_dir))


def late_purchases(
    spark: SparkSession, data_dir: str, block_minutes: float = 1, delay_minutes: float = 2
) -> DataFrame:
    keep = [*RECORD_KEYS, "broker_ts"]
    purchases = ingest.events_of_type(messages(spark, data_dir), PURCHASE, keep=keep)
    return late.late_purchases(staged(purchases.select(*keep, "user_id", "price", "timestamp"), "purchases"), block_minutes, delay_minutes)


def view_cart_purchase_funnel(spark: SparkSession, data_dir: str, horizon_minutes: float = 20) -> DataFrame:
    events = ingest.events_of_type(all_messages(spark, data_dir), PAGE_VIEW, ADD_TO_CART, PURCHASE)
    return conv.view_cart_purchase_funnel(events, horizon_minutes)


def user_sessions(
    spark: SparkSession, data_dir: str, pause_minutes: float = sessions.DEFAULT_PAUSE_MINUTES
) -> DataFrame:
    slots = sessions.activity_slots(ingest.valid_events(all_messages(spark, data_dir)), pause_minutes)
    return sessions.user_sessions(staged(slots, "activity-slots"), pause_minutes)


def store_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.store_sales_report(ingest.events_of_type(all_messages(spark, data_dir), PURCHASE))


def related_products(spark: SparkSession, data_dir: str, n: int = related.DEFAULT_RELATED) -> DataFrame:
    views = ingest.events_of_type(all_messages(spark, data_dir), PAGE_VIEW).select("user_id", "product_id")
    return related.related_products(staged(views.distinct(), "views"), n)


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    # Producers may repeat a field inside a nested object; such payloads count too.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return inventory.payload_field_inventory(all_messages(spark, data_dir))
