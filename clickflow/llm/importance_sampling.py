"""Draws the documents that resemble a target collection, by importance weights.

Words are counted in hashed buckets over both collections. A document's weight is
the mean of its words' log ratios between the target and the corpus; a repeatable
random term turns the highest scores into a weighted draw without replacement.
The lowest drawn score is found by a distributed quickselect, so that only the
drawn documents are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import stored, table
from clickflow.llm.decontamination import words_of
from clickflow.llm.numbering import numbered

MAX_GRAM = 1
BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
# Pivots tried in one pass of the quickselect; each pass leaves about this fraction of the candidates.
PIVOTS = 16


def feature_buckets(words: list[bytes], max_gram: int = MAX_GRAM, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of every run of 1 to ``max_gram`` words, repeats included."""
    runs = (
        words if size == 1 else (b" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
        for size in range(1, max_gram + 1)
    )
    return np.fromiter(map(zlib.crc32, chain.from_iterable(runs)), np.int64) % buckets


def bucket_counts(texts: DataFrame, max_gram: int = MAX_GRAM, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features of ``texts`` (column ``text``) in each bucket.

    Every task adds up its own texts, so at most ``buckets`` rows per task are
    shuffled and at most ``buckets`` reach the caller.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = feature_buckets(words_of(text.as_py() or b""), max_gram, buckets)
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of each bucket in both collections."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weight_column(text: Column, gains: np.ndarray, max_gram: int = MAX_GRAM) -> Column:
    """``n_words``, ``n_features`` and ``weight``, the floored mean gain of all features, of each whole text."""
    kind = pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")])

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py() or b"")
            found = feature_buckets(words, max_gram, len(gains))
            weight = int(gains[found].sum()) // len(found) if len(found) else 0
            rows.append({"n_words": len(words), "n_features": len(found), "weight": weight})
        return pa.array(rows, kind)

    return weigh(text.cast("binary"))


def random_term(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``seed`` and ``doc_id`` alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    digits = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((digits + 0.5) / float(1 << 32))))


def nth_key(keys: DataFrame, n: int) -> tuple | None:
    """The ``n``-th smallest row of ``keys`` in the order of its columns, nulls first; None if ``n`` is 0.

    ``n`` must not exceed the number of rows. Each round draws random rows as
    pivots, counts exactly what lies before and at each of them, and goes on
    between two of them. No more than ``PIVOTS`` rows reach the caller at once.
    """
    if not n:
        return None
    key = F.struct(*keys.columns)
    fixed = lambda row: F.struct(*(F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in keys.schema))
    left, round_ = keys, 0
    while True:
        drawn = left.orderBy(F.xxhash64(F.lit(round_), *keys.columns)).limit(PIVOTS).distinct()
        pivots = drawn.orderBy(*keys.columns).collect()
        tests = ((F.count_if(key < fixed(p)), F.count_if(key == fixed(p))) for p in pivots)
        counts = left.agg(*(c.alias(f"c{i}") for i, c in enumerate(chain.from_iterable(tests)))).first()
        low = high = None
        passed = 0
        for pivot, before, same in zip(pivots, counts[::2], counts[1::2], strict=True):
            if before >= n:
                high = pivot
                break
            if before + same >= n:
                return tuple(pivot)
            low, passed = pivot, before + same
        n -= passed
        if low is not None:
            left = left.where(key > fixed(low))
        if high is not None:
            left = left.where(key < fixed(high))
        round_ += 1


def draw_highest(scored: DataFrame, eligible: Column, percent: int = PERCENT) -> DataFrame:
    """``scored`` with ``rank``: the place of each drawn row, null for all others.

    Of the eligible rows, the ``percent`` (rounded down) with the highest ``score``
    are drawn, ties by smaller ``doc_id``; rows without one come last.
    """
    keys = scored.where(eligible).select(
        (-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"
    )
    n = percent * keys.count() // 100
    last = nth_key(keys, n)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    own = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"))
    limit = F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(last, keys.schema, strict=True)))
    drawn = F.coalesce(eligible, F.lit(False)) & (own <= limit)
    ranked = numbered(scored.where(drawn), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    # Repeated rows that equal the last one drawn may exceed the number to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    max_gram: int = MAX_GRAM,
    buckets: int = BUCKETS,
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn and
    ranked. Null and wordless texts have weight 0. Rows that share a ``doc_id``
    are scored and drawn by themselves.
    """
    gains = bucket_gains(bucket_counts(docs, max_gram, buckets), bucket_counts(target, max_gram, buckets))
    weighed = docs.select("doc_id", weight_column(F.col("text"), gains, max_gram).alias("w")).select("doc_id", "w.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + random_term(F.col("doc_id"), seed)), "scores")
    return draw_highest(scored, F.col("n_words") >= min_words, percent)


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and place in the draw of every document, with the benchmark as the target."""
    drawn = resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
