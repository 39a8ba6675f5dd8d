"""Broker records: as a Parquet table, as landed files read as a stream, or from Kafka.

All three give the same five columns: ``topic``, ``kafka_partition``,
``kafka_offset``, ``broker_ts`` and ``payload``, so every decoder and metric works
on any of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.lateness import arrival_block
from clickflow.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA, SHOP_TOPICS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def read_messages(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Broker records stored as Parquet; of the five record columns, only those in use are read.

    Decoding JSON is the costliest step of every job and runs in the scan's tasks.
    Where a table consists of a few files that cannot be split, ``spread`` deals
    the records to that many tasks first, at the price of a shuffle.
    """
    records = spark.read.parquet(path).select(*MESSAGE_COLUMNS)
    return records.repartition(spread, "topic", "kafka_partition", "kafka_offset") if spread else records


def message_stream_from_files(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = 1,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Landed record files in ``folder`` as a stream; new files are picked up as they land.

    The checkpoint of the query that reads this stream records which files were
    read, so each file is processed once across restarts. ``topics`` keeps only
    records of those topics, as a subscription would.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(folder)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    return stream


def message_stream_from_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = SHOP_TOPICS,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of the shop topics from Kafka, renamed to the record columns.

    Starting offsets default to ``latest``; pass ``earliest`` to replay a topic.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("payload"),
    )


def land_blocks(messages: DataFrame, folder: str, block_minutes: float) -> Iterator[int]:
    """Add the records of one block of broker time after the other to ``folder``.

    Yields each block's number once it is landed, so that a caller can run its
    streams over it first: they then get the records as they once arrived. Blocks
    are read by broker time, which prunes a table stored in that order.
    """
    width = dt.timedelta(minutes=block_minutes)
    blocks = messages.select(arrival_block(block_minutes).alias("block")).distinct().orderBy("block").collect()
    for (block,) in blocks:
        start, end = (F.lit(EPOCH + n * width) for n in (block, block + 1))
        own = messages.where((F.col("broker_ts") >= start) & (F.col("broker_ts") < end))
        own.select(*MESSAGE_COLUMNS).write.mode("append").parquet(folder)
        yield block


def land_messages(messages: DataFrame, folder: str, files: int) -> str:
    """Write records as ``files`` Parquet files, each a contiguous slice of broker time.

    This is how a file stream is fed from a stored table (a replay or backfill
    through the streaming jobs). Tasks finish in any order, so the stream may read
    the slices in any order too; a job with a watermark should read them at once.
    """
    (
        messages.select(*MESSAGE_COLUMNS)
        .repartitionByRange(files, "broker_ts", "topic", "kafka_partition", "kafka_offset")
        .sortWithinPartitions("broker_ts", "topic", "kafka_partition", "kafka_offset")
        .write.mode("errorifexists")
        .parquet(folder)
    )
    return folder
