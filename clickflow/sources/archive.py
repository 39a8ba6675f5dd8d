"""Reading the date-partitioned event archives.

The archives are Parquet tables ``<root>/archive=orders``, ``<root>/archive=views``
and ``<root>/archive=cart``, each partitioned by ``fecha``. A date range becomes a filter on the
partition column, which Spark turns into partition pruning: folders outside the
range are never listed or opened.

Below each date, every writer has a folder ``batch_id=<n>`` of its own: one per
micro-batch of a stream, and one for what was written in batch. A retried
micro-batch replaces its own folder, a backfill the whole date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.schema import ARCHIVES, EVENT_FIELDS, EVENT_SCHEMA, PARTITION_COLUMN
from clickflow.sources.tables import read_or_empty

ARCHIVE_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields) + [T.StructField(PARTITION_COLUMN, T.DateType(), True)]
)

# Partition of a date that holds what one writer stored, and its value for rows written in batch.
BATCH_COLUMN = "batch_id"
NO_STREAM = -1

ARCHIVE_COLUMNS = ["archive", *EVENT_FIELDS, PARTITION_COLUMN]

DateLike = str | dt.date | None


def as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_range_filter(from_date: DateLike, to_date: DateLike, column: str = PARTITION_COLUMN):
    """Inclusive filter on the partition column; ``None`` leaves that end open."""
    cond = F.lit(True)
    lo, hi = as_date(from_date), as_date(to_date)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return cond


def read_archive_table(
    spark: SparkSession, root: str, archive: str, from_date: DateLike = None, to_date: DateLike = None
) -> DataFrame:
    """One archive's rows with fecha in the range; none if nothing was archived yet."""
    rows = read_or_empty(spark, f"{root}/archive={archive}", ARCHIVE_SCHEMA)
    return rows.where(date_range_filter(from_date, to_date)).select(
        *[F.col(f.name).cast(f.dataType) for f in ARCHIVE_SCHEMA]
    )


def read_archive(
    spark: SparkSession,
    root: str,
    archives: Sequence[str] = ARCHIVES,
    from_date: DateLike = None,
    to_date: DateLike = None,
) -> DataFrame:
    """Rows of the named archives with fecha in the range, tagged with their archive name."""
    parts = [
        read_archive_table(spark, root, name, from_date, to_date).select(
            F.lit(name).alias("archive"), *EVENT_FIELDS, PARTITION_COLUMN
        )
        for name in archives
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
