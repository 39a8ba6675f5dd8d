"""Exact top-k search by inner product over vectors in descending order of length.

The longest vectors give every query its first k results, and so a score that
others must reach. A block of shorter vectors is visited only if the product of
lengths can reach it. Inside a block, vectors are rotated so that their first
coordinates hold most of their length: a partial sum over these plus the product
of the remaining lengths bounds each score (Cauchy-Schwarz), and only candidates
whose bound reaches the k-th score are computed in full, in integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.common import bounded_sample, stored, table

SCALE = 256
BLOCK_ROWS = 8_192
QUERY_ROWS = 4_096
ROTATION_SAMPLE = 20_000
FOUND = "query_id long, vec_id long, score long"


def scaled(vector: Column) -> Column:
    """Components as floor(256 x); null for vectors that are null or hold null or non-finite components."""
    values = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(values, lambda x: F.floor(x * SCALE)))


def rotation(vectors: DataFrame) -> np.ndarray:
    """Singular axes of a bounded sample of ``vectors`` as columns, those that hold the most length first."""
    sample = np.stack(bounded_sample(vectors, "vec_id", ROTATION_SAMPLE).select("vector").toPandas()["vector"])
    return np.linalg.svd(sample.T.astype(float) @ sample)[0]


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, axes: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of ``block`` for each query, leaving out those below the query's ``least`` score."""
    block = block.sort_values(["length", "vec_id"], ascending=[False, True])
    whole, ids, lengths = np.stack(block["vector"]), block["vec_id"].to_numpy(), block["length"].to_numpy()
    asked = np.stack(queries["vector"])
    head = max(1, whole.shape[1] // 4)
    turned, turned_queries = whole @ axes, asked @ axes
    rest = np.linalg.norm(turned[:, head:], axis=1)
    rest_queries = np.linalg.norm(turned_queries[:, head:], axis=1)
    found = []
    for i, (query_id, length, least) in enumerate(queries[["query_id", "length", "least"]].itertuples(index=False)):
        # Vectors are in descending order of length, so those that can reach the score come first.
        reach = np.searchsorted(-lengths * length * (1 + 1e-9), -least, side="right")
        bound = turned[:reach, :head] @ turned_queries[i, :head] + rest[:reach] * rest_queries[i]
        bound += 1e-6 + 1e-9 * length * lengths[:reach]
        own = ids[:reach] != query_id
        bound[~own] = -np.inf
        if own.sum() > k:
            # Any k true scores are a floor for the k-th best one; those of the best bounds are a high floor.
            likely = np.argpartition(-bound, k)[:k]
            least = max(least, (whole[likely] @ asked[i]).min())
        chosen = np.flatnonzero(own & (bound >= least))
        scores = whole[chosen] @ asked[i]
        top = np.lexsort((ids[chosen], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen[top]], "score": scores[top]}))
    return pd.concat(found)


def _search(queries: DataFrame, blocks: DataFrame, axes: np.ndarray, k: int) -> DataFrame:
    """Partial results of ``queries`` (block, part, ...) in the ``blocks`` they name."""
    wanted = queries.select(F.col("block").alias("number"), F.col("part").alias("section")).distinct()
    dealt = blocks.join(wanted, F.col("block") == F.col("number")).drop("block")

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_in_block(asked, block, axes, k)

    return queries.groupBy("block", "part").cogroup(dealt.groupBy("number", "section")).applyInPandas(search, FOUND)


def same_width(vectors: DataFrame) -> DataFrame:
    """``vectors`` with shorter ones padded with zeros, which changes no inner product."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return vectors.withColumn("vector", F.concat("vector", padding))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and integer components in ``vector``; ``is_query``
    marks the queries by ``vec_id``. Equal scores go to the smaller ``vec_id``.
    Rows with a null ``vec_id`` or ``vector`` take no part. Of rows that share a
    ``vec_id``, the one with the smallest vector counts. Shorter vectors count as
    padded with zeros.
    """
    known = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ready = same_width(stored(known, "vectors")).withColumn("length", F.sqrt(squares))
    by_length = ready.repartitionByRange(ready.count() // BLOCK_ROWS + 1, F.desc("length"), "vec_id")
    blocks = stored(by_length.withColumn("block", F.spark_partition_id()), "vector-blocks")
    longest = blocks.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").toPandas()
    if longest.empty:
        return blocks.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    axes = rotation(blocks)
    asked = blocks.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "length")
    parts = asked.count() // QUERY_ROWS + 1
    asked = stored(asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts))), "queries")
    numbers, lengths = longest["block"].tolist(), longest["length"].to_numpy()

    @F.pandas_udf("array<int>")
    def within_reach(length: pd.Series, least: pd.Series) -> pd.Series:
        ends = np.searchsorted(-lengths, -least / length.clip(lower=1e-9) * (1 - 1e-9), side="right")
        return pd.Series([numbers[1:end] for end in np.where(least <= 0, len(lengths), ends)])

    anything = F.lit(float("-inf"))
    start = asked.withColumns({"block": F.lit(numbers[0]), "least": anything})
    first = stored(_search(start, blocks, axes, k), "longest-vectors")
    kth = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("kth"))
    bounded = asked.join(kth, "query_id", "left").withColumn("least", F.coalesce("kth", anything))
    visits = bounded.withColumn("block", F.explode(within_reach("length", "least")))
    found = first.unionByName(_search(visits, blocks, axes, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth stored embedding among all others."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
