"""Serving and maintenance jobs over stored changelogs and snapshots.

The changelog tables (``sales_minute_log``, ``ticket_log``, ``category_view_log``,
``top_views_snap``) hold one folder's worth of rows per micro-batch; commit
markers are in ``sink_commits``. Serving keeps only committed batches and takes
the newest row per key. Maintenance merges committed batches into a current
table, lists orphaned or retried batches, and prunes old snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.dates import floor_div
from clickflow.operators import changelog as cl
from clickflow.schema import SINK_TABLES
from clickflow.session import ensure_utc, new_run_dir
from clickflow.sources.tables import read_commits, read_table, staged

SALES_KEYS = (["window_start", "window_end"], ["total_sales", "total_orders"])
TICKET_KEYS = (["user_id"], ["avg_ticket"])
CATEGORY_KEYS = (["category"], ["views_count"])


LOG_SCHEMAS = {
    "sales_minute_log": "batch_id long, window_start timestamp, window_end timestamp, total_sales double, total_orders long",
    "ticket_log": "batch_id long, user_id string, avg_ticket double",
    "category_view_log": "batch_id long, category string, views_count long",
    "top_views_snap": "batch_id long, product_id string, views_count long",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, f"{data_dir}/{name}.parquet", LOG_SCHEMAS[name])


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_commits(spark, f"{data_dir}/sink_commits.parquet")


def _logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {sink: _table(spark, data_dir, table) for sink, table in SINK_TABLES.items()}


def flatten_sales_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales changelog as charted, every row kept."""
    return cl.flatten_window(_table(spark, data_dir, "sales_minute_log"))


def serve_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales per minute from committed changelog batches."""
    keys, values = SALES_KEYS
    return cl.serve_latest(_table(spark, data_dir, "sales_minute_log"), _commits(spark, data_dir),
                           "sales_per_minute", keys, values)


def serve_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current average ticket per user from committed changelog batches."""
    keys, values = TICKET_KEYS
    return cl.serve_latest(_table(spark, data_dir, "ticket_log"), _commits(spark, data_dir),
                           "orders_avg_ticket", keys, values)


def serve_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current views per category from committed changelog batches."""
    keys, values = CATEGORY_KEYS
    return cl.serve_latest(_table(spark, data_dir, "category_view_log"), _commits(spark, data_dir),
                           "views_by_category", keys, values)


def serve_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest committed top-products snapshot, ranked."""
    return cl.serve_snapshot(_table(spark, data_dir, "top_views_snap"), _commits(spark, data_dir), "top_products")


def orphan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog batches that hold rows but were never committed."""
    return cl.orphan_batches(_logs(spark, data_dir), _commits(spark, data_dir))


def retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog batches written more than once by a plain-append retry."""
    return cl.retried_batches(_logs(spark, data_dir))


# Current tables ------------------------------------------------------------


class CurrentTable:
    """A table with one row per key, kept current by merging changelog batches.

    Each merge writes a new version ``<path>/version=<n>/`` holding every key
    with the values and ``batch_id`` of the newest batch that set it; readers use
    the newest complete version. A merge is a union of the current version and
    the new rows followed by a per-key ``max_by(batch_id)``, so applying batches
    in one merge or in many gives the same table, and reapplying a batch changes
    nothing (its rows are not newer than what they already set).
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], values: list[str]):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.values = values

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm

    def versions(self, finished: bool = True) -> list[int]:
        """Versions with a ``_SUCCESS`` marker, or all that were begun, oldest first."""
        fs, hpath, jvm = self._fs()
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                if not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def read(self, with_batch: bool = False) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        df = self.spark.read.parquet(f"{self.path}/version={versions[-1]}")
        return df if with_batch else df.select(*self.keys, *self.values)

    def merge(self, batches: DataFrame) -> int:
        """Apply changelog rows (with ``batch_id``); returns the new version number."""
        rows = batches.select("batch_id", *self.keys, *self.values)
        current = self.read(with_batch=True)
        if current is not None:
            rows = current.select("batch_id", *self.keys, *self.values).unionByName(rows)
        merged = cl.latest_per_key(rows, self.keys, ["batch_id", *self.values])
        # A merge that broke off leaves an unfinished folder; its number is not used again.
        version = max(self.versions(finished=False), default=-1) + 1
        merged.write.mode("errorifexists").parquet(f"{self.path}/version={version}")
        return version


def repair_sales(current: CurrentTable, expected: DataFrame) -> DataFrame:
    """Bring ``current`` sales per minute in line with ``expected``; returns the windows that were wrong.

    The corrections are merged as a newer batch. A second repair finds nothing.
    """
    wrong = staged(cl.wrong_windows(current.read(), expected), "wrong-windows")
    newest = current.read(with_batch=True).agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("newest"))
    current.merge(wrong.crossJoin(F.broadcast(newest)).withColumn("batch_id", F.col("newest") + 1))
    return wrong


def _upsert(spark: SparkSession, data_dir: str, table: str, sink: str, keys, values, name: str) -> DataFrame:
    log = _table(spark, data_dir, table)
    committed = cl.committed_rows(log, _commits(spark, data_dir), sink)
    current = CurrentTable(spark, f"{new_run_dir(spark, name)}/current", keys, values)
    current.merge(committed)
    # Applying the newest committed batch a second time must change nothing.
    newest = committed.join(committed.agg(F.max("batch_id").alias("batch_id")), "batch_id")
    current.merge(newest)
    return current.read()


def upsert_sales_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge committed sales changelog batches into a current table keyed by window."""
    keys, values = SALES_KEYS
    return _upsert(spark, data_dir, "sales_minute_log", "sales_per_minute", keys, values, "upsert_sales_current")


def upsert_ticket_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge committed average-ticket changelog batches into a current table keyed by user."""
    keys, values = TICKET_KEYS
    return _upsert(spark, data_dir, "ticket_log", "orders_avg_ticket", keys, values, "upsert_ticket_current")


# Snapshot history ------------------------------------------------------------


def snapshots_to_keep(snapshots: DataFrame, commits: DataFrame, keep: int = 3, sink: str = "top_products") -> DataFrame:
    """Batch ids of ``snapshots`` to keep: the ``keep`` newest finished, and newer unfinished ones."""
    finished = cl.committed_batches(commits, sink)
    newest_kept = finished.orderBy(F.col("batch_id").desc()).limit(keep)
    newest_finished = finished.agg(F.max("batch_id")).scalar()
    present = snapshots.select("batch_id").distinct()
    unfinished_newer = (
        present.join(finished, "batch_id", "left_anti")
        .where(newest_finished.isNull() | (F.col("batch_id") > newest_finished))
        .select("batch_id")
    )
    return newest_kept.unionByName(unfinished_newer).distinct()


# Snapshots are small and many: a folder for each would cost far more than its rows.
BATCHES_PER_FOLDER = 10_000
FOLDER_COLUMN = "batches"


class SnapshotStore:
    """Top-N snapshots of many batches, stored in one folder per range of batches: ``<path>/batches=<n>/``.

    A store created by :meth:`create` owns its folder for the rest of the run and
    may delete its own old batches in :meth:`prune`; a store opened on an
    existing folder only reads.
    """

    def __init__(self, spark: SparkSession, path: str, owned: bool = False):
        self.spark = spark
        self.path = path
        self.owned = owned

    @classmethod
    def create(cls, spark: SparkSession, path: str, snapshots: DataFrame) -> "SnapshotStore":
        """Write ``snapshots`` (with ``batch_id``) into a new store folder."""
        store = cls(spark, path, owned=True)
        store._write(snapshots, "errorifexists")
        return store

    def _write(self, snapshots: DataFrame, mode: str) -> None:
        (
            snapshots.withColumn(FOLDER_COLUMN, floor_div(F.col("batch_id"), BATCHES_PER_FOLDER))
            .hint("rebalance", FOLDER_COLUMN)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(FOLDER_COLUMN)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        rows = read_table(self.spark, self.path, LOG_SCHEMAS["top_views_snap"])
        return rows.select("batch_id", "product_id", "views_count")

    def prune(self, commits: DataFrame, keep: int = 3, sink: str = "top_products") -> DataFrame:
        """Delete every batch outside :func:`snapshots_to_keep`; return the kept rows.

        Folders without a kept batch are deleted. Those that hold both kinds are
        replaced by their kept rows.
        """
        if not self.owned:
            raise PermissionError("prune only deletes batches of a store created in this run")
        kept = staged(snapshots_to_keep(self.read(), commits, keep, sink), "kept-batches")
        folder = floor_div(F.col("batch_id"), BATCHES_PER_FOLDER).alias("folder")
        batches = self.read().select("batch_id").distinct().join(kept.withColumn("kept", F.lit(1)), "batch_id", "left")
        counts = batches.groupBy(folder).agg(F.count("kept").alias("kept"), F.count(F.lit(1)).alias("stored"))
        # One row per folder that holds an old batch: the list of folders, not the data, reaches the driver.
        outdated = counts.where("kept < stored").collect()
        mixed = [r.folder for r in outdated if r.kept]
        if mixed:
            rest = self.read().where(folder.isin(mixed)).join(kept, "batch_id", "left_semi")
            self._write(staged(rest, "kept-snapshots"), "overwrite")
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for r in outdated:
            if not r.kept:
                target = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{FOLDER_COLUMN}={r.folder}")
                target.getFileSystem(conf).delete(target, True)
        return self.read()


def prune_snapshot_history(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Copy the snapshot history into a store, delete all but the kept batches, return the rest."""
    snaps = _table(spark, data_dir, "top_views_snap")
    store = SnapshotStore.create(spark, f"{new_run_dir(spark, 'prune_snapshot_history')}/top_products", snaps)
    return store.prune(_commits(spark, data_dir), keep)
