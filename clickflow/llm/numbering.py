"""Consecutive numbers for the rows of a large table in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import stored

# monotonically_increasing_id holds the partition above these bits and the row's place in it below them.
_PLACE_BITS = 33


def numbered(df: DataFrame, order: Sequence[Column], column: str) -> DataFrame:
    """``df`` with ``column``: each row's place in ``order``, from 1.

    Rows are sorted in ranges, all in parallel. Only the ranges' sizes, one row
    per partition, are added up in one place.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_place", _PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    bases = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    numbers = placed.withColumn("_part", part).join(bases, "_part")
    return numbers.withColumn(column, F.col("_base") + place + 1).select(*df.columns, column)
