"""Bottom-k sketches of documents: the smallest hashes of their word shingles.

A sketch has at most ``k`` hashes however long the text is. Sketches of parts
merge into that of the whole, and two sketches tell how alike the texts are, how
much of one lies in the other and how many different shingles a text has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_HASHES = 128
# Hashes have 63 bits, so that signed integers keep their order.
HASH_RANGE = float(1 << 63)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits, no two alike."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sketch(text: bytes, k: int = SKETCH_HASHES, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The ``k`` smallest different shingle hashes of ``text``, ascending.

    A-Z count as a-z and white space only separates words. A text of fewer words
    than a shingle is one shingle; a text without words has an empty sketch.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    joined = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            joined = _mixed(joined * np.uint64(3) + hashes[i : i + count])
    joined = (joined >> np.uint64(1)).view(np.int64)
    if count > 4 * k:
        # Repeated shingles may fill the smallest places; then all are looked at.
        few = np.unique(np.partition(joined, 2 * k)[: 2 * k])
        if len(few) >= k:
            return few[:k]
    return np.unique(joined)[:k]


def sketch_column(text: Column, k: int = SKETCH_HASHES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of each whole text as an array of integers. Null counts as empty."""

    @F.arrow_udf("array<long>")
    def sketches(texts: pa.Array) -> pa.Array:
        found = [sketch(text.as_py() or b"", k, shingle_words) for text in texts]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *found])))

    return sketches(text.cast("binary"))


def resemblance(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated share of all shingles of both texts that both have; 1 for two texts without words."""
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, k)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(shared / F.size(smallest))


def containment(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has no words."""
    # Up to the end of the shorter full sketch, both tell of every shingle whether it is there.
    end = lambda s: F.when(F.size(s) >= k, F.array_max(s))
    known = F.filter(a, lambda x: x <= F.coalesce(F.least(end(a), end(b)), F.lit((1 << 63) - 1)))
    shared = F.size(F.array_intersect(known, b))
    return F.when(F.size(a) == 0, 1.0).when(F.size(known) == 0, 0.0).otherwise(shared / F.size(known))


def distinct_shingles(a: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated number of different shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / (F.array_max(a) / HASH_RANGE))


def merge_sketches(sketches: DataFrame, keys: list[str], column: str = "sketch", k: int = SKETCH_HASHES) -> DataFrame:
    """One sketch per group of ``keys``: that of all its texts together, in ``column``.

    Each task keeps the ``k`` smallest hashes of a group before they are shuffled,
    so that a group of any size costs ``k`` rows per task.
    """
    groups = sketches.select(*keys).distinct()
    hashes = sketches.select(*keys, F.explode(column).alias("_hash")).distinct()
    first = Window.partitionBy(*keys).orderBy("_hash")
    smallest = hashes.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k)
    merged = smallest.groupBy(*keys).agg(F.array_sort(F.collect_list("_hash")).alias(column))
    same = [groups[key].eqNullSafe(merged[key]) for key in keys]
    empty = F.array().cast("array<long>")
    return groups.join(merged, same, "left").select(*(groups[key] for key in keys), F.coalesce(column, empty).alias(column))


def sketch_text(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
