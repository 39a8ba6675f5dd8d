"""Reading metric changelogs and snapshots back for serving.

A changelog holds, per micro-batch ``batch_id``, the new cumulative value of every
key that changed in that batch. A batch counts only once its commit marker
exists. The current value of a key is the one in the greatest committed batch
that holds it. Retried plain-append writes can repeat rows inside a batch; such
copies are equal, so taking any of them is right.

All operators are aggregates or joins against the commit markers. The markers
number one row per batch, so Spark's size-checked broadcast usually applies to
them; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.metrics import rank_rows


def committed_batches(commits: DataFrame, sink: str) -> DataFrame:
    """Distinct batch ids that have a commit marker for ``sink``."""
    return commits.where(F.col("sink") == F.lit(sink)).select("batch_id").distinct()


def committed_rows(log: DataFrame, commits: DataFrame, sink: str) -> DataFrame:
    """Rows of ``log`` whose batch finished (has a commit marker for ``sink``)."""
    return log.join(committed_batches(commits, sink), "batch_id", "left_semi")


def latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``batch_id``; rows of one batch with equal keys are copies.

    ``max_by`` is an ordinary aggregate, so each task reduces its rows per key before
    the shuffle; a key present in thousands of batches costs one row per task.
    A null key is a key of its own, as in any ``groupBy``.
    """
    return rows.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def serve_latest(
    log: DataFrame, commits: DataFrame, sink: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Current value per key from the committed batches of a changelog."""
    return latest_per_key(committed_rows(log, commits, sink), keys, values)


def serve_snapshot(snapshots: DataFrame, commits: DataFrame, sink: str = "top_products", n: int | None = None) -> DataFrame:
    """Rows of the newest committed snapshot, each once, ranked by views_count.

    The newest committed batch id is a one-row aggregate joined back on
    ``batch_id``, so only that batch's rows survive the join.
    """
    committed = committed_rows(snapshots, commits, sink)
    newest = committed.agg(F.max("batch_id").alias("batch_id"))
    rows = committed.join(newest, "batch_id", "inner").select("product_id", "views_count").distinct()
    return rank_rows(rows, n)


def flatten_window(log: DataFrame) -> DataFrame:
    """Stored sales changelog rows as charted: window bounds as top-level columns.

    Accepts either a ``window`` struct column or already-flat ``window_start`` /
    ``window_end`` columns; every row is kept as stored.
    """
    if "window" in log.columns:
        log = log.withColumn("window_start", F.col("window.start")).withColumn(
            "window_end", F.col("window.end")
        )
    return log.select("window_start", "window_end", "total_sales", "total_orders")


def wrong_windows(current: DataFrame, expected: DataFrame) -> DataFrame:
    """Windows of ``expected`` sales that ``current`` lacks or holds with another number of orders.

    The stored values are returned as ``old_sales`` and ``old_orders``, null where
    the window is missing.
    """
    old = current.select(
        F.col("window_start").alias("old_start"), F.col("total_sales").alias("old_sales"), F.col("total_orders").alias("old_orders")
    )
    compared = expected.join(old, F.col("window_start") == F.col("old_start"), "left")
    return compared.where(~F.col("old_orders").eqNullSafe(F.col("total_orders"))).select(
        "window_start", "window_end", "old_sales", "old_orders", "total_sales", "total_orders"
    )


def orphan_batches(logs: dict[str, DataFrame], commits: DataFrame) -> DataFrame:
    """(sink, batch_id, rows) for batches that hold rows but have no commit marker."""
    parts = []
    for sink, log in logs.items():
        counts = log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
        orphans = counts.join(committed_batches(commits, sink), "batch_id", "left_anti")
        parts.append(orphans.select(F.lit(sink).alias("sink"), "batch_id", "rows"))
    return _union_all(parts)


def retried_batches(logs: dict[str, DataFrame]) -> DataFrame:
    """(sink, batch_id, repeated_rows) for batches holding some row more than once.

    ``repeated_rows`` counts the copies beyond the first of each row. Grouping by
    every column treats nulls as equal, as the copies require.
    """
    parts = []
    for sink, log in logs.items():
        copies = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
        repeated = (
            copies.where(F.col("_n") > 1)
            .groupBy("batch_id")
            .agg(F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"))
        )
        parts.append(repeated.select(F.lit(sink).alias("sink"), "batch_id", "repeated_rows"))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
