from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clickflow.llm.importance_sampling import drawn_documents, feature_buckets, nth_key, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_draw(docs, target, percent=10, min_words=20):
    """(doc_id, n_features, weight, score, rank) of each document, computed row by row."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    buckets = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in WORD.findall((text or "").translate(lower))]
    own, wanted = [buckets(t) for _, t in docs], Counter(b for _, t in target for b in buckets(t))
    corpus = Counter(b for found in own for b in found)
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    rows = []
    for (doc_id, _), found in zip(docs, own, strict=True):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(eligible[: percent * len(eligible) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_documents_match_a_plain_draw(spark, data_root, size):
    read = lambda name, key: list(map(tuple, spark.read.parquet(f"{data_root}/{size}/{name}.parquet").select(key, "text").collect()))
    expected = plain_draw(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert sorted(map(tuple, drawn_documents(spark, f"{data_root}/{size}").collect())) == expected


def test_runs_of_words_are_features():
    runs = [b"a", b"b", b"a", b"a b", b"b a"]
    assert feature_buckets([b"a", b"b", b"a"], 2).tolist() == [zlib.crc32(r) % 10_000 for r in runs]


def test_every_place_is_found_among_ties_and_nulls(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), None if b == 0 else int(b)) for a, b in rng.integers(0, 12, (400, 2))]
    keys = spark.createDataFrame(rows, "a long, b long")
    in_order = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    assert [nth_key(keys, n) for n in (1, 57, 233, 400)] == [in_order[n - 1] for n in (1, 57, 233, 400)]
    assert nth_key(keys, 0) is None


def test_repeated_rows_null_texts_extra_columns_and_empty_tables(spark):
    schema = "doc_id long, text string, rank string, score string"
    words = " ".join(f"w{i}" for i in range(25))
    rows = [(1, words, "x", "y")] * 5 + [(None, words, "x", "y"), (2, None, "x", "y"), (3, "", None, None)]
    docs, target = spark.createDataFrame(rows, schema), spark.createDataFrame([("w1 w2",), (None,)], "text string")
    found = resample(docs, target, percent=50).collect()
    assert len(found) == 8
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [(r["n_features"], r["weight"]) for r in found if r["doc_id"] in (2, 3)] == [(0, 0)] * 2
    assert resample(docs.limit(0), target).collect() == []
    assert all(r["rank"] is None for r in resample(docs.where("doc_id > 1"), target.limit(0)).collect())
