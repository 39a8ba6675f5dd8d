"""Schemas and names shared by every job.

A shop event travels as one UTF-8 JSON object per broker message. Decoding applies
a fixed ten-field schema; unknown fields such as ``location`` or ``user_agent``
are ignored, so producers can add fields without breaking the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten decoded event fields, in output order.
EVENT_FIELDS = [
    "user_id",
    "product_id",
    "category",
    "event_type",
    "price",
    "timestamp",
    "store_id",
    "store_type",
    "city",
    "province",
]

TEXT_FIELDS = [f for f in EVENT_FIELDS if f != "price"]

# Schema used to decode the payload: every text field is a string (a JSON number
# keeps its text, 7 gives "7"), the price is a double and the event time is still text.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "price" else T.StringType(), True)
        for name in EVENT_FIELDS
    ]
)

# Schema of a validated event, after the event time is parsed.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DoubleType()
            if name == "price"
            else T.TimestampType()
            if name == "timestamp"
            else T.StringType(),
            True,
        )
        for name in EVENT_FIELDS
    ]
)

# Broker record columns, as the message table and the landed message files carry them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("payload", T.BinaryType(), True),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
# What identifies a record; rows equal in these are copies of it.
RECORD_KEYS = ["topic", "kafka_partition", "kafka_offset"]

# Event types the jobs act on, and the topic each type is published to.
PURCHASE = "purchase"
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"

TOPIC_PAGE_VIEWS = "page_views"
TOPIC_CART_EVENTS = "cart_events"
TOPIC_ORDERS = "orders"
SHOP_TOPICS = [TOPIC_PAGE_VIEWS, TOPIC_CART_EVENTS, TOPIC_ORDERS]

# Event archives: table name -> the event type it stores.
ARCHIVE_TYPES = {"orders": PURCHASE, "views": PAGE_VIEW, "cart": ADD_TO_CART}
ARCHIVES = list(ARCHIVE_TYPES)
# Topic each archive is replayed to.
ARCHIVE_TOPICS = {"orders": TOPIC_ORDERS, "views": TOPIC_PAGE_VIEWS, "cart": TOPIC_CART_EVENTS}

# Name of the date partition column of the archives.
PARTITION_COLUMN = "fecha"

# Metric sinks and the changelog table each one writes.
SINK_TABLES = {
    "sales_per_minute": "sales_minute_log",
    "orders_avg_ticket": "ticket_log",
    "views_by_category": "category_view_log",
    "top_products": "top_views_snap",
}
