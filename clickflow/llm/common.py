"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import new_run_dir

_HASH_RANGE = 1 << 31


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps start from files that every executor can reach, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str | Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), chosen by a hash of ``key``.

    The choice is repeatable and its expected size does not grow with the table.
    Only models are fitted on such samples; every row is still processed.
    """
    total = df.count()
    if total <= rows:
        return df
    column = F.col(key) if isinstance(key, str) else key
    return df.where(F.pmod(F.xxhash64(column), F.lit(_HASH_RANGE)) < int(rows / total * _HASH_RANGE))


def sample_of_each(df: DataFrame, group: str, key: str, rows: int, least: int) -> DataFrame:
    """Distinct (``group``, ``key``) pairs of ``df``, with some of every group.

    About ``rows`` pairs are shared equally among the groups, but each group has
    about ``least`` at the fewest, or all of its own if it has no more.
    """
    pairs = df.select(group, key)
    sizes = pairs.groupBy(group).agg(F.count_distinct(F.xxhash64(key))).collect()
    if not sizes:
        return pairs
    share = max(least, rows // len(sizes))
    limits = [x for name, n in sizes for x in (F.lit(name), F.lit(int(min(1, share / n) * _HASH_RANGE)).cast("long"))]
    return pairs.where(F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)) < F.create_map(*limits)[F.col(group)]).distinct()
