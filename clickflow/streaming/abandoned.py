"""A current list of abandoned carts, kept from a stream whose events may arrive in any order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.dates import MICROS_PER_DAY, MICROS_PER_MINUTE, utc_date
from clickflow.operators import events as ev
from clickflow.operators.conversions import DEFAULT_HORIZON_MINUTES, unconverted_carts
from clickflow.operators.ingest import events_of_type
from clickflow.schema import ADD_TO_CART, PARTITION_COLUMN, PURCHASE
from clickflow.sources.archive import BATCH_COLUMN
from clickflow.sources.tables import read_or_empty
from clickflow.streaming.sinks import ArchiveWriter, batch_path

CART_COLUMNS = ["user_id", "product_id", "cart_ts", "price"]
LIST_SCHEMA = f"user_id string, product_id string, cart_ts timestamp, price double, {PARTITION_COLUMN} date"
EVENTS_SCHEMA = (
    "user_id string, product_id string, event_type string, price double, timestamp timestamp, "
    f"{PARTITION_COLUMN} date, {BATCH_COLUMN} long"
)


def read_abandoned(spark: SparkSession, path: str) -> DataFrame:
    """The current list: one row per abandoned cart add, repeats included."""
    return read_or_empty(spark, f"{path}/list", LIST_SCHEMA).where("user_id is not null").select(*CART_COLUMNS)


class AbandonedCarts:
    """``foreachBatch`` function over broker records that keeps the list of abandoned carts under ``path``.

    A cart add is abandoned once the broker's clock, the latest ``broker_ts`` of any
    record so far, is more than ``after_minutes`` past it and no purchase of the
    same user and product within that time is known. Both may arrive any time later.

    Cart adds and purchases are stored by date (``events/``). Each batch works out
    anew the dates that it can change: those of its own events, and those on which
    time has run out since the batch before (``clock/``). A retry replaces what
    its first attempt stored, so nothing is lost or counted twice.
    """

    def __init__(self, path: str, after_minutes: float = DEFAULT_HORIZON_MINUTES):
        self.path = path
        self.after_minutes = after_minutes
        self.wait = round(after_minutes * MICROS_PER_MINUTE)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        events = events_of_type(records, ADD_TO_CART, PURCHASE).where("product_id is not null")
        events = ev.event_date(events.select("user_id", "product_id", "event_type", "price", "timestamp"))
        ArchiveWriter(f"{self.path}/events")(events, batch_id)

        latest = F.max(F.unix_micros("broker_ts"))
        clock = records.agg(latest.alias("latest"), F.lit(None).cast("long").alias("earlier"))
        if batch_id:
            before = spark.read.schema(clock.schema).parquet(batch_path(f"{self.path}/clock", batch_id - 1))
            clock = clock.select("latest").crossJoin(before.select(F.col("latest").alias("earlier")))
            clock = clock.select(F.greatest("latest", "earlier").alias("latest"), "earlier")
        clock.coalesce(1).write.mode("overwrite").parquet(batch_path(f"{self.path}/clock", batch_id))
        latest, earlier = spark.read.schema(clock.schema).parquet(batch_path(f"{self.path}/clock", batch_id)).first()
        self._list_again(spark, batch_id, latest if earlier is None else earlier, latest)

    def _list_again(self, spark: SparkSession, batch_id: int, earlier: int, latest: int) -> None:
        """Replace the list on all dates that batch ``batch_id`` can have changed."""
        date = F.col(PARTITION_COLUMN)
        stored = spark.read.schema(EVENTS_SCHEMA).parquet(f"{self.path}/events")
        ran_out = date.between(*(utc_date(F.timestamp_micros(F.lit(at - self.wait))) for at in (earlier, latest)))
        # A purchase may answer cart adds of the dates before.
        since = utc_date(F.timestamp_micros(F.unix_micros("timestamp") - self.wait))
        touched = stored.where((F.col(BATCH_COLUMN) == batch_id) | ran_out)
        touched = touched.select(F.explode(F.sequence(since, date)).alias(PARTITION_COLUMN))
        dates = [row[0] for row in touched.distinct().collect()]
        if not dates:
            return
        days = range(self.wait // MICROS_PER_DAY + 2)
        carts = ev.filter_cart_events(stored).where(date.isin(dates))
        purchases = ev.filter_purchases(stored).where(date.isin(sorted({d + dt.timedelta(n) for d in dates for n in days})))
        left = unconverted_carts(carts, purchases, self.after_minutes)
        left = left.where(F.unix_micros("timestamp") + self.wait < latest).withColumnRenamed("timestamp", "cart_ts")
        # A date whose last cart add was bought after all is replaced too: every date gets an empty row.
        empty = spark.createDataFrame([(None, None, None, None, d) for d in dates], LIST_SCHEMA)
        (
            left.select(*CART_COLUMNS, PARTITION_COLUMN)
            .unionByName(empty)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(f"{self.path}/list")
        )
