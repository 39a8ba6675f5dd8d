"""Near-duplicate documents by SimHash fingerprints, matched through vantage-point trees.

A tree splits fingerprints by their Hamming distance to vantage points. By the
triangle inequality, two fingerprints within ``reach`` bits differ by at most
``reach`` in their distance to any point. So those that lie inside a radius by
less than that also visit the outer branch, and every close pair meets in a leaf.

Shards are dealt by one tree per block of the fingerprint. Of more blocks than
differing bits, at least one is equal in both values, so each tree sends a value
to one leaf only, and every close pair still shares a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import bounded_sample, stored, table
from clickflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# The trees that deal fingerprints to shards are fitted on at most about this many of them.
TREE_SAMPLE = 200_000
SHARD_ROWS = 2_000
LEAF_ROWS = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of ``text``: a bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, stops[:-1] + 1)
    width = min(shingle_words, len(words))
    pairs = zip(starts[: len(words) - width + 1].tolist(), stops[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit integers. Null text has no words and gives 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text.cast("binary"))


class VantageTree:
    """Splits 64-bit values by distance to vantage points until a branch holds ``leaf_rows`` of the fitted values."""

    def __init__(self, values: np.ndarray, leaf_rows: int, reach: int):
        self.reach = reach
        self.nodes: list[tuple | None] = []
        rng = np.random.default_rng(0)
        todo = [(values, None)]
        while todo:
            own, parent = todo.pop()
            number = len(self.nodes)
            if parent is not None:
                node, side = parent
                self.nodes[node][2][side] = number
            self.nodes.append(None)
            split = self._split(own, rng) if len(own) > leaf_rows else None
            if split:
                self.nodes[number] = (*split, [0, 0])
                todo += [(part, (number, side)) for side, part in enumerate(self._parts(own, *split)[0])]

    def _split(self, values: np.ndarray, rng) -> tuple | None:
        """The vantage point and radius for which the fewest values visit both branches; none if no split pays."""
        best = None
        for point in rng.choice(values, 8):
            distance = np.bitwise_count(values ^ point)
            radius = int(np.median(distance))
            outer, inner = np.count_nonzero(distance > radius - self.reach), np.count_nonzero(distance <= radius)
            largest = max(outer, inner)
            if largest < 0.9 * len(values) and (best is None or (outer + inner, largest) < best[:2]):
                best = outer + inner, largest, point, radius
        return best and best[2:]

    def _parts(self, values: np.ndarray, point, radius) -> tuple[list, list]:
        distance = np.bitwise_count(values ^ point).astype(np.int64)
        masks = [distance <= radius, distance > radius - self.reach]
        return [values[m] for m in masks], masks

    def leaves(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, positions of the values that reach it)."""
        todo = [(0, np.arange(len(values)))]
        while todo:
            number, rows = todo.pop()
            if self.nodes[number] is None:
                yield number, rows
            elif len(rows):
                point, radius, children = self.nodes[number]
                masks = self._parts(values[rows], point, radius)[1]
                todo += [(child, rows[m]) for child, m in zip(children, masks, strict=True)]


def blocks_of(values: np.ndarray, number: int) -> list[np.ndarray]:
    """``values`` cut into ``number`` blocks of bits, as even as possible."""
    ends = [64 * i // number for i in range(number + 1)]
    return [values >> np.uint64(a) & np.uint64((1 << b - a) - 1) for a, b in zip(ends, ends[1:], strict=False)]


def close_groups(values: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Groups of two or more distinct ``values`` that chains of steps of at most ``reach`` bits connect."""
    left = values
    while len(left):
        group, left, done = left[:1], left[1:], 0
        while done < len(group) and len(left):
            near = np.bitwise_count(left ^ group[done]) <= reach
            if near.any():
                group, left = np.append(group, left[near]), left[~near]
            done += 1
        if len(group) > 1:
            yield group


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Values that are close to many others get one edge each and not one per pair.
    """
    n_values = fingerprints.count()
    sample = bounded_sample(fingerprints, "fingerprint", TREE_SAMPLE).toPandas()["fingerprint"]
    values = sample.to_numpy(np.int64).view(np.uint64)
    leaf_rows = max(32, SHARD_ROWS * len(values) // max(1, n_values))
    trees = [VantageTree(block, leaf_rows, 0) for block in blocks_of(values, max_bits + 1)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            shards = np.empty((len(trees), len(own)), np.int64)
            for i, (tree, block) in enumerate(zip(trees, blocks_of(own, len(trees)), strict=True)):
                for leaf, rows in tree.leaves(block):
                    shards[i, rows] = leaf * len(trees) + i
            yield pa.RecordBatch.from_pydict({"shard": shards.ravel(), "fingerprint": np.tile(own.view(np.int64), len(trees))})

    def link(shard: pa.Table) -> pa.Table:
        own = shard.column("fingerprint").to_numpy().view(np.uint64)
        inner = VantageTree(own, LEAF_ROWS, max_bits)
        groups = [np.sort(g.view(np.int64)) for _, rows in inner.leaves(own) for g in close_groups(own[rows], max_bits)]
        first = [np.full(len(g) - 1, g[0]) for g in groups]
        none = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([none, *first]), "b": np.concatenate([none, *(g[1:] for g in groups)])})

    dealt = fingerprints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach. Texts without
    words (null, empty, blank) have fingerprint 0 and link like any other. Rows
    without ``doc_id`` take part but name no group unless all its rows lack one.
    """
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct, max_bits))
    grouped = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, fingerprints in hexadecimal."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
