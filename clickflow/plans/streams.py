"""Streaming jobs run over stored broker records.

Each job lands ``shop_messages`` as Parquet files, one per shuffle partition, in a
fresh run folder under the shared work root, reads them as a file stream, runs the streaming
pipeline with an ``availableNow`` trigger until every file is processed, and
returns a batch read of what the pipeline stored. The same pipelines run
unchanged on a Kafka stream (:func:`clickflow.sources.message_stream_from_kafka`).

Jobs whose result depends on a watermark read all files in one micro-batch,
where nothing is late. Jobs with all-time state read a quarter of the files per
micro-batch, so the stored changelog is built over several batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickflow.operators import changelog as cl
from clickflow.operators import conversions as conv
from clickflow.operators import events as ev
from clickflow.operators import metrics as m
from clickflow.operators.ingest import events_of_type, valid_events
from clickflow.operators.lateness import arrival_block, conversion_status
from clickflow.plans.batch import messages
from clickflow.plans.serving import SALES_KEYS, CurrentTable, repair_sales
from clickflow.schema import (
    ADD_TO_CART,
    ARCHIVES,
    EVENT_FIELDS,
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    PARTITION_COLUMN,
    PURCHASE,
    SHOP_TOPICS,
)
from clickflow.session import new_run_dir, shuffle_partitions
from clickflow.sources.archive import read_archive
from clickflow.sources.messages import land_blocks, land_messages, message_stream_from_files
from clickflow.sources.tables import read_commits, read_or_empty, read_table, staged
from clickflow.streaming import pipelines as pl
from clickflow.streaming import sinks
from clickflow.streaming.abandoned import read_abandoned

AVAILABLE_NOW = {"availableNow": True}
MICRO_BATCHES = 4


def _landed_files(spark: SparkSession) -> int:
    return max(MICRO_BATCHES, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _land(spark: SparkSession, data_dir: str, run: str) -> str:
    return land_messages(messages(spark, data_dir), f"{run}/landing", _landed_files(spark))


def _in_batches(spark: SparkSession, landing: str, topics: list[str] | None = None) -> DataFrame:
    """The landed records as a stream of a few micro-batches, each read by many tasks."""
    return message_stream_from_files(spark, landing, -(-_landed_files(spark) // MICRO_BATCHES), topics)


# Every micro-batch commits each state partition as files of its own, however few rows it holds.
RECORDS_PER_STATE_PARTITION = 50_000


def _run_blocks(records: DataFrame, landing: str, block_minutes: float, start: Callable[[], list]) -> None:
    """Land ``records`` in blocks of broker time and run the streams that ``start`` begins over each.

    The state has as many partitions as the records need, at most the session's number for shuffles.
    """
    spark = records.sparkSession
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = math.ceil(records.count() / RECORDS_PER_STATE_PARTITION)

    def start_sized() -> list:
        with shuffle_partitions(spark, max(1, min(most, needed))):
            return start()

    pl.run_blocks(land_blocks(records, landing, block_minutes), start_sized)


def _run(queries) -> None:
    pl.await_all(queries if isinstance(queries, list) else [queries])


def _serve(spark: SparkSession, run: str, sink: str, keys, values) -> DataFrame:
    log = read_table(spark, f"{run}/out/{sink}")
    return cl.serve_latest(log, read_commits(spark, pl.commits_path(f"{run}/out")), sink, keys, values)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed record files read as a stream, decoded, validated and stored exactly once."""
    run = new_run_dir(spark, "stream_ingest_files")
    landing = _land(spark, data_dir, run)
    events = valid_events(_in_batches(spark, landing))
    _run(sinks.start_append_table(events, f"{run}/events", f"{run}/_checkpoints/events", AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/events").select(*EVENT_FIELDS)


def stream_ingest_events(spark: SparkSession, data_dir: str, topics=tuple(SHOP_TOPICS)) -> DataFrame:
    """Records of the three shop topics as a stream from the earliest record, validated and stored.

    Uses the landed-file form of the topics; with a broker, pass
    ``message_stream_from_kafka(..., starting_offsets="earliest")`` to the same
    pipeline instead.
    """
    run = new_run_dir(spark, "stream_ingest_events")
    landing = _land(spark, data_dir, run)
    records = _in_batches(spark, landing, list(topics))
    events = valid_events(records)
    _run(sinks.start_append_table(events, f"{run}/events", f"{run}/_checkpoints/events", AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/events").select(*EVENT_FIELDS)


def typed_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases, views and cart adds into three date-partitioned archives; read them back."""
    run = new_run_dir(spark, "typed_event_archive")
    landing = _land(spark, data_dir, run)
    out = f"{run}/out"
    _run(pl.start_typed_archive(_in_batches(spark, landing), out, AVAILABLE_NOW))
    return read_archive(spark, out)


def stream_sales_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per minute maintained as a changelog with a 2-minute watermark; served current values."""
    run = new_run_dir(spark, "stream_sales_changelog")
    landing = _land(spark, data_dir, run)
    _run(pl.start_sales_changelog(message_stream_from_files(spark, landing, None), f"{run}/out", trigger=AVAILABLE_NOW))
    return _serve(spark, run, pl.SALES_SINK, ["window_start", "window_end"], ["total_sales", "total_orders"])


def stream_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per product and minute as a watermarked changelog; served current values."""
    run = new_run_dir(spark, "stream_sales_by_product")
    landing = _land(spark, data_dir, run)
    _run(
        pl.start_sales_by_product_changelog(
            message_stream_from_files(spark, landing, None), f"{run}/out", trigger=AVAILABLE_NOW
        )
    )
    return _serve(
        spark, run, pl.PRODUCT_SALES_SINK, ["product_id", "window_start", "window_end"],
        ["orders_count", "product_revenue"],
    )


def stream_avg_ticket_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ticket per user maintained over several micro-batches; served current values."""
    run = new_run_dir(spark, "stream_avg_ticket_changelog")
    landing = _land(spark, data_dir, run)
    _run(pl.start_avg_ticket_changelog(_in_batches(spark, landing), f"{run}/out", AVAILABLE_NOW))
    return _serve(spark, run, pl.TICKET_SINK, ["user_id"], ["avg_ticket"])


def stream_category_views_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per category maintained over several micro-batches; served current values."""
    run = new_run_dir(spark, "stream_category_views_changelog")
    landing = _land(spark, data_dir, run)
    _run(pl.start_category_views_changelog(_in_batches(spark, landing), f"{run}/out", AVAILABLE_NOW))
    return _serve(spark, run, pl.CATEGORY_SINK, ["category"], ["views_count"])


def stream_top_products_snapshot(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top-``n`` products snapshot replaced every micro-batch; the newest committed one."""
    run = new_run_dir(spark, "stream_top_products_snapshot")
    landing = _land(spark, data_dir, run)
    out = f"{run}/out"
    _run(pl.start_top_products_snapshot(_in_batches(spark, landing), out, n, AVAILABLE_NOW))
    snaps = read_table(spark, f"{out}/{pl.TOP_SINK}")
    return cl.serve_snapshot(snaps, read_commits(spark, pl.commits_path(out)), pl.TOP_SINK)


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-to-purchase pairs from a stream-stream join with 30-minute watermarks; all emitted pairs."""
    run = new_run_dir(spark, "stream_cart_conversions")
    landing = _land(spark, data_dir, run)
    out = f"{run}/out"
    _run(pl.start_cart_conversions(message_stream_from_files(spark, landing, None), out, trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{out}/cart_conversions")


def console_sales_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print sales-per-minute updates beside the stored changelog; returns the final values.

    Both queries read the same landed files in the same micro-batches, so the last
    printed row of each window equals the changelog's current row.
    """
    run = new_run_dir(spark, "console_sales_monitor")
    landing = _land(spark, data_dir, run)
    out = f"{run}/out"
    console = pl.start_console_sales_monitor(
        message_stream_from_files(spark, landing, None),
        query_name="sales_per_minute_console",
        trigger=AVAILABLE_NOW,
        checkpoint=pl.checkpoint_path(out, "console"),
    )
    stored = pl.start_sales_changelog(message_stream_from_files(spark, landing, None), out, trigger=AVAILABLE_NOW)
    _run([console, stored])
    return _serve(spark, run, pl.SALES_SINK, ["window_start", "window_end"], ["total_sales", "total_orders"])


class InjectedFailure(RuntimeError):
    """Raised on purpose between a batch's write and its commit marker."""


def resume_ticket_changelog(spark: SparkSession, data_dir: str, fail_batch: int = 1) -> DataFrame:
    """Recovery drill: crash after batch ``fail_batch`` writes its rows, restart, finish.

    The retried batch overwrites its own folder, so no batch holds a user twice,
    and the served result equals the batch average per user.
    """
    run = new_run_dir(spark, "resume_ticket_changelog")
    landing = _land(spark, data_dir, run)
    out = f"{run}/out"

    def crash(batch_id: int) -> None:
        if batch_id == fail_batch:
            raise InjectedFailure(f"stopped after writing batch {batch_id}, before its commit")

    first = pl.start_avg_ticket_changelog(
        _in_batches(spark, landing), out, AVAILABLE_NOW, after_write=crash
    )
    try:
        first.awaitTermination()
    except Exception as exc:
        if "InjectedFailure" not in str(exc) and "stopped after writing batch" not in str(exc):
            raise
    _run(pl.start_avg_ticket_changelog(_in_batches(spark, landing), out, AVAILABLE_NOW))
    return _serve(spark, run, pl.TICKET_SINK, ["user_id"], ["avg_ticket"])


# Outputs of the whole application ------------------------------------------

WEEK_MINUTES = 7 * 24 * 60
ALL_OUTPUT_COLUMNS = (
    "output string, user_id string, product_id string, category string, event_type string, price double, "
    "timestamp timestamp, store_id string, store_type string, city string, province string, fecha date, "
    "window_start timestamp, window_end timestamp, total_sales double, total_orders long, orders_count long, "
    "product_revenue double, avg_ticket double, views_count long, rank int, cart_ts timestamp, purchase_ts timestamp"
)


def stored_outputs(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Current content of every output that ``start_all`` keeps under ``out``, by name."""
    commits = read_commits(spark, pl.commits_path(out))
    served = {
        pl.SALES_SINK: (["window_start", "window_end"], ["total_sales", "total_orders"]),
        pl.TICKET_SINK: (["user_id"], ["avg_ticket"]),
        pl.CATEGORY_SINK: (["category"], ["views_count"]),
        pl.PRODUCT_SALES_SINK: (["product_id", "window_start", "window_end"], ["orders_count", "product_revenue"]),
    }
    outputs = {name: read_archive(spark, out, [name]).drop("archive") for name in ARCHIVES}
    for sink, (keys, values) in served.items():
        outputs[sink] = cl.serve_latest(read_table(spark, f"{out}/{sink}"), commits, sink, keys, values)
    outputs[pl.TOP_SINK] = cl.serve_snapshot(read_table(spark, f"{out}/{pl.TOP_SINK}"), commits, pl.TOP_SINK)
    outputs["cart_conversions"] = spark.read.parquet(f"{out}/cart_conversions")
    return outputs


def stream_all_outputs(spark: SparkSession, data_dir: str, block_minutes: float = WEEK_MINUTES) -> DataFrame:
    """All nine outputs kept together over one event stream, fed in blocks of broker time; their union.

    Each output has its own table and checkpoint. If one fails, the others stop and
    the job fails with its error; started again, all resume where they were.
    """
    run = new_run_dir(spark, "stream_all_outputs")
    out, landing = f"{run}/out", f"{run}/landing"
    start = lambda: pl.start_all(lambda: message_stream_from_files(spark, landing, None), out, AVAILABLE_NOW)
    _run_blocks(messages(spark, data_dir), landing, block_minutes, start)
    schema = StructType.fromDDL(ALL_OUTPUT_COLUMNS)
    parts = []
    for name, rows in stored_outputs(spark, out).items():
        rows = rows.withColumn("output", F.lit(name))
        parts.append(rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)))
    return reduce(DataFrame.unionByName, parts)


SIX_HOURS = 6 * 60


def stream_cart_conversions_multi_batch(
    spark: SparkSession, data_dir: str, block_minutes: float = SIX_HOURS
) -> DataFrame:
    """Conversion pairs of the kiosks, which upload late: those the join stream emits, and those it drops.

    The stream keeps its state over one micro-batch per block of broker time. What
    its watermark drops is worked out from the stored records, so that emitted and
    dropped pairs together are the same however the input is cut.
    """
    run = new_run_dir(spark, "stream_cart_conversions_multi_batch")
    records = messages(spark, data_dir, "kiosk_messages")
    landing = f"{run}/landing"
    start = lambda pipeline: [pipeline(message_stream_from_files(spark, landing, None), f"{run}/out", trigger=AVAILABLE_NOW)]
    _run_blocks(records, landing, block_minutes, lambda: start(pl.start_cart_conversions))
    emitted = read_or_empty(spark, f"{run}/out/cart_conversions", PAIR_COLUMNS).withColumn("status", F.lit("emitted"))
    dropped = conversions_by_status(records, block_minutes).where("status = 'dropped'")
    return emitted.unionByName(dropped).select("user_id", "product_id", "cart_ts", "purchase_ts", "status")


PAIR_COLUMNS = "user_id string, product_id string, cart_ts timestamp, purchase_ts timestamp"


def conversions_by_status(records: DataFrame, block_minutes: float) -> DataFrame:
    """All conversion pairs of ``records`` and whether a stream in such blocks would emit or drop them."""
    events = events_of_type(records, ADD_TO_CART, PURCHASE, keep=["broker_ts"]).where("product_id is not null")
    events = events.select("user_id", "product_id", "event_type", "timestamp", arrival_block(block_minutes).alias("block"))
    events = staged(events, "carts-and-purchases")
    carts, purchases = ev.filter_cart_events(events), ev.filter_purchases(events)
    pairs = conv.cart_conversions(carts, purchases, carry=["block"])
    return conversion_status(pairs, carts, purchases).drop("cart_block", "purchase_block", "cart_watermark", "purchase_watermark")


def repair_late_sales(spark: SparkSession, data_dir: str, block_minutes: float = SIX_HOURS) -> DataFrame:
    """Correct the kiosks' sales per minute after the stream has dropped purchases that came late.

    The streamed changelog is merged into a current table, which is compared with
    the sales of all stored records. Returns the windows that were wrong.
    """
    run = new_run_dir(spark, "repair_late_sales")
    records = messages(spark, data_dir, "kiosk_messages")
    landing = f"{run}/landing"
    start = lambda pipeline: [pipeline(message_stream_from_files(spark, landing, None), f"{run}/out", trigger=AVAILABLE_NOW)]
    _run_blocks(records, landing, block_minutes, lambda: start(pl.start_sales_changelog))
    log = read_table(spark, f"{run}/out/{pl.SALES_SINK}")
    current = CurrentTable(spark, f"{run}/current", *SALES_KEYS)
    current.merge(cl.committed_rows(log, read_commits(spark, pl.commits_path(f"{run}/out")), pl.SALES_SINK))
    return repair_sales(current, m.sales_per_minute(events_of_type(records, PURCHASE)))


def arrivals(records: DataFrame, folder: str, block_minutes: float = WEEK_MINUTES) -> Iterator[int | None]:
    """Land every record once, block by block, and then all further copies, as when old segments are delivered again."""
    counted = staged(records.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")), "records")
    yield from land_blocks(counted, folder, block_minutes)
    again = counted.where("copies > 1").withColumn("copy", F.explode(F.sequence(F.lit(2).cast("long"), "copies")))
    again.select(*MESSAGE_COLUMNS).write.mode("append").parquet(folder)
    yield None


def stream_raw_message_archive(
    spark: SparkSession, data_dir: str, block_minutes: float = WEEK_MINUTES
) -> DataFrame:
    """Every broker record stored once by date, byte for byte, though copies of old records arrive at the end."""
    run = new_run_dir(spark, "stream_raw_message_archive")
    landing, out = f"{run}/landing", f"{run}/out"
    start = lambda: [pl.start_raw_archive(message_stream_from_files(spark, landing, None), out, AVAILABLE_NOW)]
    pl.run_blocks(arrivals(messages(spark, data_dir), landing, block_minutes), start)
    return read_raw_archive(spark, out)


def read_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """The stored records with their date."""
    schema = StructType([*MESSAGE_SCHEMA, StructField(PARTITION_COLUMN, DateType())])
    return read_or_empty(spark, f"{root}/records", schema).select(*(F.col(f.name).cast(f.dataType) for f in schema))


def stream_abandoned_carts(spark: SparkSession, data_dir: str, block_minutes: float = SIX_HOURS) -> DataFrame:
    """The kiosks' abandoned carts after the last record, though whole visits are uploaded hours late."""
    run = new_run_dir(spark, "stream_abandoned_carts")
    landing, out = f"{run}/landing", f"{run}/out"
    start = lambda: [pl.start_abandoned_carts(message_stream_from_files(spark, landing, None), out, trigger=AVAILABLE_NOW)]
    pl.run_blocks(land_blocks(messages(spark, data_dir, "kiosk_messages"), landing, block_minutes), start)
    return read_abandoned(spark, f"{out}/abandoned_carts")
