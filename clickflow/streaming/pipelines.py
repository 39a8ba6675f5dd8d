"""Streaming pipelines from a record stream to stored outputs.

Each ``start_*`` function takes a stream of broker records (Kafka or landed
files, see :mod:`clickflow.sources.messages`), decodes and validates it with the
same operators as the batch jobs, and starts one or more queries. Every stored
output has its own checkpoint, so each restarts independently.

Layout under an output root::

    archive=orders/fecha=.../      event archives (foreachBatch, overwrite per date and batch)
    archive=views/ ... archive=cart/
    sales_per_minute/batch_id=N/   changelogs (foreachBatch, overwrite per batch)
    orders_avg_ticket/ views_by_category/ sales_by_product/
    top_products/batch_id=N/       top-N snapshots
    cart_conversions/              join pairs (file sink, append)
    records/fecha=.../             raw broker records, once each
    abandoned_carts/               cart events by date, and the current list
    _commits/sink=.../batch_id=N/  commit markers
    _checkpoints/<query>/          one checkpoint per query
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.dates import utc_date
from clickflow.operators import conversions as conv
from clickflow.operators import events as ev
from clickflow.operators import metrics as m
from clickflow.operators.ingest import events_of_type
from clickflow.schema import ADD_TO_CART, ARCHIVE_TYPES, PAGE_VIEW, PARTITION_COLUMN, PURCHASE
from clickflow.streaming import sinks
from clickflow.streaming.abandoned import AbandonedCarts

SALES_SINK = "sales_per_minute"
TICKET_SINK = "orders_avg_ticket"
CATEGORY_SINK = "views_by_category"
TOP_SINK = "top_products"
PRODUCT_SALES_SINK = "sales_by_product"


def commits_path(root: str) -> str:
    return f"{root}/_commits"


def checkpoint_path(root: str, query: str) -> str:
    return f"{root}/_checkpoints/{query}"


def archive_path(root: str, archive: str) -> str:
    return f"{root}/archive={archive}"


def start_typed_archive(records: DataFrame, root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append purchases, views and cart adds to three date-partitioned archives.

    Other event types are stored nowhere. The three queries share the source
    definition but each reads it itself and keeps its own checkpoint.
    """
    queries = []
    for archive, event_type in ARCHIVE_TYPES.items():
        typed = ev.event_date(events_of_type(records, event_type))
        queries.append(
            sinks.start_archive(
                typed, archive_path(root, archive), checkpoint_path(root, f"archive_{archive}"), trigger
            )
        )
    return queries


def start_raw_archive(records: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every broker record, readable or not, by the date on which the broker stored it."""
    dated = records.withColumn(PARTITION_COLUMN, utc_date(F.col("broker_ts")))
    return sinks.start_record_archive(dated, f"{root}/records", checkpoint_path(root, "records"), trigger)


def start_abandoned_carts(
    records: DataFrame, root: str, after_minutes: float = conv.DEFAULT_HORIZON_MINUTES, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the current list of cart adds without a purchase in time; see :class:`AbandonedCarts`."""
    return sinks.start_batches(
        records, AbandonedCarts(f"{root}/abandoned_carts", after_minutes), checkpoint_path(root, "abandoned_carts"), trigger
    )


def start_sales_changelog(
    records: DataFrame,
    root: str,
    watermark: str = m.DEFAULT_SALES_WATERMARK,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Sales per minute as a changelog; windows behind the watermark are released."""
    purchases = events_of_type(records, PURCHASE)
    agg = m.sales_per_minute(purchases, watermark=watermark)
    return sinks.start_changelog(
        agg, f"{root}/{SALES_SINK}", commits_path(root), checkpoint_path(root, SALES_SINK), SALES_SINK,
        trigger, query_name,
    )


def start_sales_by_product_changelog(
    records: DataFrame,
    root: str,
    watermark: str = m.DEFAULT_SALES_WATERMARK,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Orders and revenue per product and minute as a changelog, with a watermark."""
    purchases = events_of_type(records, PURCHASE)
    agg = m.sales_by_product(purchases, watermark=watermark)
    return sinks.start_changelog(
        agg, f"{root}/{PRODUCT_SALES_SINK}", commits_path(root), checkpoint_path(root, PRODUCT_SALES_SINK),
        PRODUCT_SALES_SINK, trigger,
    )


def start_avg_ticket_changelog(
    records: DataFrame,
    root: str,
    trigger: dict | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Average ticket per user as a changelog; all-time state, so no row is ever late."""
    purchases = events_of_type(records, PURCHASE)
    agg = m.avg_ticket_per_user(purchases)
    return sinks.start_changelog(
        agg, f"{root}/{TICKET_SINK}", commits_path(root), checkpoint_path(root, TICKET_SINK), TICKET_SINK,
        trigger, after_write=after_write,
    )


def start_category_views_changelog(records: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Page views per category as a changelog; all-time state."""
    views = events_of_type(records, PAGE_VIEW)
    agg = m.views_by_category(views)
    return sinks.start_changelog(
        agg, f"{root}/{CATEGORY_SINK}", commits_path(root), checkpoint_path(root, CATEGORY_SINK), CATEGORY_SINK,
        trigger,
    )


def start_top_products_snapshot(
    records: DataFrame, root: str, n: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Views per product for all time, stored as a top-``n`` snapshot after every batch."""
    views = events_of_type(records, PAGE_VIEW)
    counts = m.views_by_product(views)
    return sinks.start_snapshot(
        counts, f"{root}/{TOP_SINK}", commits_path(root), checkpoint_path(root, TOP_SINK), TOP_SINK, n, trigger
    )


def start_cart_conversions(
    records: DataFrame,
    root: str,
    horizon_minutes: float = conv.DEFAULT_HORIZON_MINUTES,
    watermark: str = conv.DEFAULT_JOIN_WATERMARK,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Cart-to-purchase pairs as they complete; append-only, state released behind the watermark."""
    pairs = conv.cart_conversions(
        events_of_type(records, ADD_TO_CART), events_of_type(records, PURCHASE), horizon_minutes, watermark
    )
    return sinks.start_append_table(
        pairs, f"{root}/cart_conversions", checkpoint_path(root, "cart_conversions"), trigger
    )


def start_console_sales_monitor(
    records: DataFrame,
    query_name: str = "sales_per_minute_console",
    watermark: str = m.DEFAULT_SALES_WATERMARK,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print the sales-per-minute updates of every micro-batch to the console (opt-in)."""
    purchases = events_of_type(records, PURCHASE)
    agg = m.sales_per_minute(purchases, watermark=watermark)
    return sinks.start_console(agg, query_name, "update", trigger, checkpoint)


def start_all(
    records_factory: Callable[[], DataFrame],
    root: str,
    trigger: dict | None = None,
    console: bool = False,
    top_n: int = 5,
) -> list[StreamingQuery]:
    """Start every stored output (archives, changelogs, top-N snapshot, conversions) and optionally the console.

    ``records_factory`` builds a fresh record stream per query. Wait with
    :func:`await_all`, which stops the others and raises as soon as one fails.
    """
    starts = [
        start_typed_archive,
        start_sales_changelog,
        start_avg_ticket_changelog,
        start_category_views_changelog,
        partial(start_top_products_snapshot, n=top_n),
        start_sales_by_product_changelog,
        start_cart_conversions,
    ]
    if console:
        starts.append(
            lambda records, root, trigger: start_console_sales_monitor(
                records, trigger=trigger, checkpoint=checkpoint_path(root, "console")
            )
        )
    queries: list[StreamingQuery] = []
    try:
        for start in starts:
            started = start(records_factory(), root, trigger=trigger)
            queries += started if isinstance(started, list) else [started]
    except Exception:
        stop_all(queries)
        raise
    return queries


def stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.1) -> None:
    """Wait for every query; as soon as one fails, stop the rest and raise its error."""
    running = list(queries)
    try:
        while running:
            for query in [q for q in running if not q.isActive]:
                query.awaitTermination()  # returns at once, or raises what ended the query
                running.remove(query)
            time.sleep(poll_seconds)
    finally:
        stop_all(running)


def run_blocks(blocks: Iterable, start: Callable[[], list[StreamingQuery]]) -> None:
    """Run streams block by block: every query finishes a block before the next one lands.

    ``blocks`` lands one block per step (:func:`clickflow.sources.messages.land_blocks`).
    ``start`` begins all queries, which resume from their checkpoints each time.
    """
    for _ in blocks:
        await_all(start())
