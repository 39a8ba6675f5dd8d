"""Products that the same users view, counted by blocks of the catalogue.

Products are dealt into blocks. A user's views in one block are one short array,
and only those arrays are paired, so a user who views the whole catalogue gives a
few rows for every two blocks and not one for every two products. Each task adds
up its own users before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.tables import staged

DEFAULT_RELATED = 5
PRODUCTS_PER_BLOCK = 512
# Pair counts that a task holds before it adds up equal ones.
HELD_PAIRS = 2_000_000

COUNTS = "one long, other long, pairs array<int>, viewers array<long>"
BEST = "one long, slot int, other long, other_slot int, common_viewers long"


def catalogue(views: DataFrame, block_size: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Every viewed product with its ``block`` and its ``slot`` there, in order of ``product_id``."""
    products = staged(views.select("product_id").distinct(), "viewed-products")
    block = F.pmod(F.xxhash64("product_id"), F.lit(products.count() // block_size + 1))
    in_block = Window.partitionBy("block").orderBy("product_id")
    return products.withColumn("block", block).withColumn("slot", F.row_number().over(in_block) - 1)


def related_products(views: DataFrame, n: int = DEFAULT_RELATED, block_size: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """The ``n`` products that most viewers of each product also viewed, ties by ``product_id``.

    Takes ``user_id`` and ``product_id`` of page views; repeated views change
    nothing, and those without a product or user are left out. ``views`` is read
    twice, so it should be stored. Products without a common viewer have no row.
    """
    views = views.select("user_id", "product_id").dropna()
    products = staged(catalogue(views, block_size), "catalogue")
    width = (products.agg(F.max("slot")).first()[0] or 0) + 1
    viewed = views.join(products, "product_id").groupBy("user_id", "block").agg(F.collect_set("slot").alias("slots"))
    viewed = staged(viewed, "viewed-blocks")
    one = viewed.select("user_id", F.col("block").alias("one"), F.col("slots").alias("slots"))
    other = viewed.select("user_id", F.col("block").alias("other"), F.col("slots").alias("other_slots"))
    blocks = one.join(other, "user_id").where("one <= other").select("one", "other", "slots", "other_slots")
    counts = blocks.sortWithinPartitions("one", "other").mapInArrow(lambda b: _count_pairs(b, width), COUNTS)
    counts = counts.repartition("one", "other").sortWithinPartitions("one", "other")
    best = counts.mapInArrow(lambda b: _best_of_blocks(b, width, n), BEST)

    named = products.select(F.col("block").alias("one"), "slot", "product_id")
    related = products.toDF("related_product_id", "other", "other_slot")
    order = Window.partitionBy("product_id").orderBy(F.desc("common_viewers"), "related_product_id")
    return (
        best.join(named, ["one", "slot"])
        .join(related, ["other", "other_slot"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("product_id", "rank", "related_product_id", "common_viewers")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Both blocks of each row, and its two arrays."""
    for batch in batches:
        blocks = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        arrays = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns[2:]]
        for i, key in enumerate(blocks):
            yield key, *(values[offsets[i] : offsets[i + 1]] for offsets, values in arrays)


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of products once, with its viewers added up."""
    pairs, places = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
    viewers = np.zeros(len(pairs), np.int64)
    np.add.at(viewers, places, np.concatenate([v for _, v in held]))
    return pairs, viewers


def _sums(rows) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Adds up rows of (blocks, pairs, viewers) that come in order of their blocks."""
    for key, group in groupby(rows, key=lambda row: row[0]):
        held, size = [], 0
        for _, pairs, viewers in group:
            held.append((pairs, viewers))
            size += len(pairs)
            if size > HELD_PAIRS:
                held = [_added(held)]
                size = len(held[0][0])
        yield key, *_added(held)


def _count_pairs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Viewers that each two products share among the users of one task."""
    pairs = ((key, (a[:, None] * width + b).ravel(), np.ones(len(a) * len(b), np.int64)) for key, a, b in _rows(batches))
    for (one, other), cells, viewers in _sums(pairs):
        yield pa.record_batch(
            [pa.array([one]), pa.array([other]), pa.array([cells], pa.list_(pa.int32())), pa.array([viewers])],
            ["one", "other", "pairs", "viewers"],
        )


def _best_of_blocks(batches: Iterator[pa.RecordBatch], width: int, n: int) -> Iterator[pa.RecordBatch]:
    """The ``n`` best partners of each product within every other block, and within its own."""
    for (one, other), pairs, viewers in _sums(_rows(batches)):
        first, second = np.divmod(pairs, width)
        sides = [(one, first, other, second)]
        if one != other:
            sides.append((other, second, one, first))
        for block, slot, partner_block, partner in sides:
            order = np.lexsort((partner, -viewers, slot))
            if one == other:
                order = order[slot[order] != partner[order]]
            starts = np.searchsorted(slot[order], slot[order])
            order = order[np.arange(len(order)) - starts < n]
            yield pa.record_batch(
                [
                    pa.array(np.full(len(order), block)),
                    pa.array(slot[order].astype(np.int32)),
                    pa.array(np.full(len(order), partner_block)),
                    pa.array(partner[order].astype(np.int32)),
                    pa.array(viewers[order]),
                ],
                ["one", "slot", "other", "other_slot", "common_viewers"],
            )
