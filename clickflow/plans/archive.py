"""Batch maintenance of the date-partitioned event archives.

The batch writer lays the three archives out as the streaming archive does,
``<root>/archive=<name>/fecha=<date>/batch_id=<n>/``, in a single pass over the
events. Reads by date range prune partitions.

Library operations:

- :func:`write_archives` / :func:`backfill_archives` — write, or replace only the
  dates of a range (a rerun leaves the same table).
- :func:`compact_archives` — rewrite each date partition into fewer files.
- :func:`replay_to_topics` / :func:`publish_to_topics` — encode events to the wire
  format and write them to per-topic folders (or a broker).

The ``(spark, data_dir)`` jobs at the bottom build an archive from the stored
records in a fresh run folder and apply one operation to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.dates import floor_div, utc_date
from clickflow.functions.wire import encode_payload
from clickflow.operators import events as ev
from clickflow.operators import metrics as m
from clickflow.operators.ingest import events_of_type, valid_events
from clickflow.plans.batch import messages
from clickflow.schema import ARCHIVE_TOPICS, ARCHIVE_TYPES, ARCHIVES, PARTITION_COLUMN
from clickflow.session import new_run_dir
from clickflow.sources.archive import (
    ARCHIVE_COLUMNS,
    BATCH_COLUMN,
    DateLike,
    NO_STREAM,
    as_date,
    date_range_filter,
    read_archive,
)

# Rows per file that compaction aims at (about 64 MB of typical events).
DEFAULT_ROWS_PER_FILE = 250_000


def archive_rows(events: DataFrame) -> DataFrame:
    """Archive rows of valid events: the archive name, the ten columns and fecha.

    Event types without an archive are dropped.
    """
    archive = F.lit(None).cast("string")
    for name, event_type in reversed(list(ARCHIVE_TYPES.items())):
        archive = F.when(F.col("event_type") == F.lit(event_type), F.lit(name)).otherwise(archive)
    return (
        ev.event_date(events)
        .withColumn("archive", archive)
        .where(F.col("archive").isNotNull())
        .select(*ARCHIVE_COLUMNS)
    )


def write_archives(rows: DataFrame, root: str) -> None:
    """Write archive rows under ``root`` partitioned by archive and fecha, in one pass.

    The ``rebalance`` hint lets adaptive execution cluster rows by (archive, fecha)
    so each task writes few files per partition, while splitting a large date
    over several tasks instead of sending a whole day to one.
    """
    (
        rows.withColumn(BATCH_COLUMN, F.lit(NO_STREAM))
        .hint("rebalance", "archive", PARTITION_COLUMN)
        .write.mode("errorifexists")
        .partitionBy("archive", PARTITION_COLUMN, BATCH_COLUMN)
        .parquet(root)
    )


def backfill_archives(events: DataFrame, root: str, from_date: DateLike, to_date: DateLike) -> DataFrame:
    """Recompute the archive rows with fecha in the range and replace exactly those dates.

    The new rows are stored first; then Spark overwrites one date of one archive
    after the other. Dates without new rows become empty, others are not touched. A
    rerun leaves the same tables, also after a backfill that broke off. Works on
    streamed archives; backfill dates whose micro-batches are finished. Returns the new rows.
    """
    spark = events.sparkSession
    new = f"{new_run_dir(spark, 'backfill')}/archive"
    write_archives(archive_rows(events).where(date_range_filter(from_date, to_date)), new)
    rows = read_archive(spark, new)
    stored = read_archive(spark, root, ARCHIVES, from_date, to_date)
    dates = stored.unionByName(rows).select("archive", PARTITION_COLUMN).distinct().orderBy("archive", PARTITION_COLUMN)
    for archive, date in dates.collect():
        own = read_archive(spark, new, [archive], date, date).drop("archive", PARTITION_COLUMN)
        partition = f"{root}/archive={archive}/{PARTITION_COLUMN}={date}"
        own.withColumn(BATCH_COLUMN, F.lit(NO_STREAM)).write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(partition)
    return rows


def compact_archives(
    spark: SparkSession, source_root: str, target_root: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Rewrite every (archive, fecha) partition of ``source_root`` into fewer, larger files.

    Each partition gets ``ceil(rows / rows_per_file)`` files. Rows are spread over
    those files by a hash of all their columns, which is deterministic, so a
    retried task writes the same rows. The per-partition counts are one row per
    (archive, date) and are joined back to the rows. Files are dealt to tasks by
    the running number of rows, so that a task gets about ``2 * rows_per_file``
    rows at most, however large the archive. The compacted copy is written
    to ``target_root``; a reader switches over once it is complete, which also
    keeps a streaming archive's own file log valid.
    """
    rows = read_archive(spark, source_root)
    total = rows.count()
    rows_per_task = min(rows_per_file, total // spark.sparkContext.defaultParallelism + 1)
    counts = rows.groupBy("archive", PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("archive", PARTITION_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    slots = counts.select(
        F.col("archive").alias("_archive"),
        F.col(PARTITION_COLUMN).alias("_date"),
        F.ceil(F.col("_rows") / F.lit(rows_per_file)).cast("long").alias("_files"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
    )
    same_partition = (F.col("archive") == F.col("_archive")) & F.col(PARTITION_COLUMN).eqNullSafe(F.col("_date"))
    slot = F.pmod(F.xxhash64(*ARCHIVE_COLUMNS), F.col("_files"))
    task = floor_div(F.col("_before") + slot * rows_per_file, rows_per_task).cast("int")
    (
        rows.join(F.broadcast(slots), same_partition)
        .repartitionById(total // rows_per_task + 1, task)
        .select(*ARCHIVE_COLUMNS, F.lit(NO_STREAM).alias(BATCH_COLUMN))
        .write.mode("errorifexists")
        .partitionBy("archive", PARTITION_COLUMN, BATCH_COLUMN)
        .parquet(target_root)
    )
    return read_archive(spark, target_root)


def files_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Number of data files per (archive, fecha) partition of an archive root."""
    files = spark.read.parquet(root).select(
        F.input_file_name().alias("file"), "archive", PARTITION_COLUMN
    ).distinct()
    return files.groupBy("archive", PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("files"))


def encode_archive_rows(rows: DataFrame) -> DataFrame:
    """(topic, payload) per archive row; each archive replays to its own topic."""
    topic = F.lit(None).cast("string")
    for name, t in ARCHIVE_TOPICS.items():
        topic = F.when(F.col("archive") == F.lit(name), F.lit(t)).otherwise(topic)
    return rows.select(topic.alias("topic"), encode_payload().alias("payload"))


def write_topic_folders(encoded: DataFrame, folder: str) -> None:
    """Write (topic, payload) as JSON lines, one folder per topic (``topic=<name>/``)."""
    (
        encoded.select("topic", F.col("payload").cast("string").alias("value"))
        .hint("rebalance", "topic")
        .write.mode("errorifexists")
        .partitionBy("topic")
        .text(folder)
    )


def read_topic_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by :func:`write_topic_folders` as (topic, payload)."""
    return spark.read.text(folder).select("topic", F.encode(F.col("value"), "UTF-8").alias("payload"))


def publish_to_kafka(encoded: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, payload) rows to a broker, with no message key."""
    (
        encoded.select("topic", F.col("payload").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def replay_to_topics(
    spark: SparkSession, root: str, folder: str, from_date: DateLike = None, to_date: DateLike = None
) -> DataFrame:
    """Replay archive rows of a date range to per-topic folders; returns what was written."""
    rows = read_archive(spark, root, ARCHIVES, from_date, to_date)
    write_topic_folders(encode_archive_rows(rows), folder)
    return read_topic_folders(spark, folder)


def publish_to_topics(events: DataFrame, folder: str) -> DataFrame:
    """Write every event to its routed topic folder; returns what was written."""
    write_topic_folders(ev.encode_events(events), folder)
    return read_topic_folders(events.sparkSession, folder)


# Jobs over a data folder -----------------------------------------------------


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_rows(events_of_type(messages(spark, data_dir), *ARCHIVE_TYPES.values()))


def _build_archive(spark: SparkSession, data_dir: str, run: str) -> str:
    root = f"{run}/archive"
    write_archives(_rows(spark, data_dir), root)
    return root


def read_archive_dates(
    spark: SparkSession, data_dir: str, from_date: DateLike = None, to_date: DateLike = None, archives=ARCHIVES
) -> DataFrame:
    """Stored archive rows of a date range (default: all dates), with their stored types."""
    run = new_run_dir(spark, "read_archive_dates")
    root = _build_archive(spark, data_dir, run)
    return read_archive(spark, root, archives, from_date, to_date)


def archive_rows_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per archive and date partition, counted without storing them."""
    return _rows(spark, data_dir).groupBy("archive", PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def archive_sales_per_minute(
    spark: SparkSession, data_dir: str, from_date: DateLike = None, to_date: DateLike = None
) -> DataFrame:
    """Sales per minute recomputed from the stored orders archive (only partitions in range are read)."""
    run = new_run_dir(spark, "archive_sales_per_minute")
    root = _build_archive(spark, data_dir, run)
    orders = read_archive(spark, root, ["orders"], from_date, to_date)
    return m.sales_per_minute(orders)


def backfill_archive_dates(
    spark: SparkSession, data_dir: str, from_date: DateLike = None, to_date: DateLike = None, days: int = 3
) -> DataFrame:
    """Rebuild the archive dates of a range from the raw records; returns the range's rows as stored.

    By default the range ends on the last day that brought records and has ``days`` days.
    """
    run = new_run_dir(spark, "backfill_archive_dates")
    records = messages(spark, data_dir)
    last = as_date(to_date) or records.agg(utc_date(F.max("broker_ts"))).first()[0] or dt.date.today()
    first = as_date(from_date) or last - dt.timedelta(days=days - 1)
    root = _build_archive(spark, data_dir, run)
    backfill_archives(events_of_type(records, *ARCHIVE_TYPES.values()), root, first, last)
    return read_archive(spark, root, ARCHIVES, first, last)


def compact_archive_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as it is scanned, many tasks adding to each date; compact it, return the compacted rows."""
    run = new_run_dir(spark, "compact_archive_partitions")
    source = f"{run}/archive"
    _rows(spark, data_dir).write.partitionBy("archive", PARTITION_COLUMN).parquet(source)
    return compact_archives(spark, source, f"{run}/compacted")


def replay_archive_to_topics(
    spark: SparkSession, data_dir: str, from_date: DateLike = None, to_date: DateLike = None
) -> DataFrame:
    """Replay archive rows of a date range (default all) to per-topic folders."""
    run = new_run_dir(spark, "replay_archive_to_topics")
    root = _build_archive(spark, data_dir, run)
    return replay_to_topics(spark, root, f"{run}/topics", from_date, to_date)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid event to its routed topic folder; returns the written messages."""
    run = new_run_dir(spark, "publish_events")
    return publish_to_topics(valid_events(messages(spark, data_dir)), f"{run}/topics")

