from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm.vector_search import scaled, top_k


def test_results_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("clickflow.llm.vector_search.BLOCK_ROWS", 60)
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 1, (400, 8)) * rng.uniform(0.1, 3, (400, 1)) * 256).astype(int)
    vectors[40:60] = vectors[40]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k(rows, F.col("vec_id") % 20 == 0, 5).collect()}
    expected = {}
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, n): (i, scores[i]) for n, i in enumerate(best, 1)}
    assert found == expected


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [-0.001, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<float>").select("vec_id", scaled(F.col("x")).alias("vector"))
    found = top_k(vectors, F.col("vec_id") == 0, 5).collect()
    assert [tuple(r) for r in found] == [(0, 1, 5, -256 + 128 * 256)]
    assert top_k(vectors.limit(0), F.col("vec_id") == 0, 5).collect() == []
