"""Streaming sinks: archives, changelogs, snapshots and the console.

Changelogs and snapshots are written from ``foreachBatch``. Each micro-batch goes
to its own folder ``<path>/batch_id=<N>/`` with ``overwrite``, so a batch that is
retried after a failure replaces its partial output instead of adding to it.
After the rows are written, a one-row commit marker ``(sink, batch_id,
committed_at)`` is written under ``<commits>/sink=<name>/batch_id=<N>/``. Readers
count a batch only when its marker exists, so they never see a half-written
batch; :mod:`clickflow.operators.changelog` serves the current values.

The event archives are written the same way, each micro-batch under its dates.
Join pairs use Spark's Parquet file sink, which logs committed files; together
with the query checkpoint a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from clickflow.operators.metrics import rank_rows
from clickflow.schema import PARTITION_COLUMN, RECORD_KEYS
from clickflow.sources.archive import BATCH_COLUMN
from clickflow.sources.tables import COMMITS_SCHEMA, read_or_empty

Trigger = dict
# The console sink has no setting for "all"; this is the largest number it takes.
ALL_ROWS = 2**31 - 1


def _apply_trigger(writer, trigger: Trigger | None):
    return writer.trigger(**trigger) if trigger else writer


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={int(batch_id)}"


def write_commit_marker(spark, commits_path: str, sink: str, batch_id: int) -> None:
    """Record that ``batch_id`` of ``sink`` finished writing."""
    marker = spark.createDataFrame(
        [(sink, int(batch_id), dt.datetime.now(dt.timezone.utc))], COMMITS_SCHEMA
    ).select("committed_at")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{commits_path}/sink={sink}/batch_id={int(batch_id)}")


def restored_sink(sink: str) -> str:
    """Name under which batches are marked that a repair, not the stream, added to ``sink``."""
    return f"{sink}.restored"


def restored_batches(spark, commits_path: str, sink: str) -> list[int]:
    """Numbers of the batches that repairs added to ``sink``."""
    markers = read_or_empty(spark, f"{commits_path}/sink={restored_sink(sink)}", "batch_id long")
    return [int(row[0]) for row in markers.select("batch_id").collect()]


def free_number(batch_id: int, restored: Iterable[int]) -> int:
    """Number under which a stream stores its batch ``batch_id``, skipping those that repairs have taken."""
    for taken in sorted(restored):
        batch_id += taken <= batch_id
    return batch_id


class ChangelogWriter:
    """``foreachBatch`` function that stores each batch's changed keys under its batch_id.

    Batches that a repair added while the stream was stopped keep their numbers;
    later batches of the stream move up by as many.

    ``after_write`` is called with the batch id once the rows are written and
    before the commit marker; a failure raised there leaves an uncommitted batch,
    which is how a crash between write and commit is rehearsed.
    """

    def __init__(
        self,
        path: str,
        commits_path: str,
        sink: str,
        after_write: Callable[[int], None] | None = None,
    ):
        self.path = path
        self.commits_path = commits_path
        self.sink = sink
        self.after_write = after_write
        self.restored: list[int] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.restored is None:
            self.restored = restored_batches(batch.sparkSession, self.commits_path, self.sink)
        batch_id = free_number(batch_id, self.restored)
        batch.write.mode("overwrite").parquet(batch_path(self.path, batch_id))
        if self.after_write is not None:
            self.after_write(batch_id)
        write_commit_marker(batch.sparkSession, self.commits_path, self.sink, batch_id)


class SnapshotWriter:
    """``foreachBatch`` function that stores a ranked top-``n`` snapshot of all counts.

    Every batch brings the counts that changed. Counts only grow, so whatever is
    neither in the batch nor in the snapshot before still has no place; the new
    snapshot is the top of these two. It is written under the batch's own folder,
    then committed; the previous snapshot stays readable until then.
    """

    def __init__(self, path: str, commits_path: str, sink: str = "top_products", n: int = 5):
        self.path = path
        self.commits_path = commits_path
        self.sink = sink
        self.n = n

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        counts = changed.select("product_id", "views_count")
        if batch_id:
            before = changed.sparkSession.read.schema(counts.schema).parquet(batch_path(self.path, batch_id - 1))
            counts = counts.unionByName(before).groupBy("product_id").agg(F.max("views_count").alias("views_count"))
        rank_rows(counts, self.n).write.mode("overwrite").parquet(batch_path(self.path, batch_id))
        write_commit_marker(changed.sparkSession, self.commits_path, self.sink, batch_id)


def start_changelog(
    aggregate: DataFrame,
    path: str,
    commits_path: str,
    checkpoint: str,
    sink: str,
    trigger: Trigger | None = None,
    query_name: str | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in ``update`` mode into a batch_id-partitioned changelog."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(ChangelogWriter(path, commits_path, sink, after_write))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _apply_trigger(writer, trigger).start()


def start_snapshot(
    counts: DataFrame,
    path: str,
    commits_path: str,
    checkpoint: str,
    sink: str = "top_products",
    n: int = 5,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Run a streaming count in ``update`` mode, storing a top-``n`` snapshot per batch."""
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(SnapshotWriter(path, commits_path, sink, n))
    )
    return _apply_trigger(writer, trigger).start()


class ArchiveWriter:
    """``foreachBatch`` function that adds each batch's events to their dates.

    A batch has a folder of its own below every date, so a retry replaces what the
    first attempt stored, and a backfill can overwrite the date.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN, BATCH_COLUMN)
            .parquet(self.path)
        )


class RecordWriter(ArchiveWriter):
    """``foreachBatch`` function that archives broker records by date, each of them once.

    A record may be delivered again at any time. Its copies carry the same broker
    time, so a batch is compared with the keys stored under its own dates only;
    no state is kept, however far back copies reach.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keys = [PARTITION_COLUMN, *RECORD_KEYS]
        dates = [row[0] for row in batch.select(PARTITION_COLUMN).distinct().collect()]
        schema = StructType([*batch.schema.fields, StructField(BATCH_COLUMN, LongType())])
        stored = read_or_empty(batch.sparkSession, self.path, schema)
        # A retried batch must not find what its first attempt stored.
        stored = stored.where(F.col(PARTITION_COLUMN).isin(dates) & (F.col(BATCH_COLUMN) < batch_id)).select(*keys)
        super().__call__(batch.dropDuplicates(keys).join(stored, keys, "left_anti"), batch_id)


def start_batches(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Hand every micro-batch of ``rows`` to ``write``, which must give the same result when a batch is retried."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _apply_trigger(writer, trigger).start()


def start_record_archive(
    records: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Store broker records (with their ``fecha``) once each in a date-partitioned Parquet archive."""
    return start_batches(records, RecordWriter(path), checkpoint, trigger)


def start_archive(
    events: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Append events (with their ``fecha``) to a date-partitioned Parquet archive."""
    return start_batches(events, ArchiveWriter(path), checkpoint, trigger)


def start_append_table(
    rows: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Append rows (for example join pairs) to a Parquet table, exactly once per row."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _apply_trigger(writer, trigger).start()


def start_console(
    aggregate: DataFrame,
    query_name: str,
    output_mode: str = "update",
    trigger: Trigger | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print every micro-batch's changed rows, untruncated, under a query name.

    The console sink prints from the driver, so this is meant for monitoring
    small aggregates such as sales per minute, not for event-level output.
    """
    writer = (
        aggregate.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", False)
        .option("numRows", ALL_ROWS)
        .queryName(query_name)
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _apply_trigger(writer, trigger).start()

