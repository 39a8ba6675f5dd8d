from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm.sketches import containment, distinct_shingles, merge_sketches, resemblance, sketch, sketch_column


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_close_to_exact_shares(spark, sf001):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts = [t for t in texts if len(t.split()) > 50]
    rng = np.random.default_rng(5)
    pairs = []
    for a, b in rng.choice(len(texts), (150, 2)):
        cut = int(rng.integers(0, len(texts[a])))
        pairs.append((texts[a], texts[a][:cut] + " " + texts[b]))
    a, b = F.col("sa"), F.col("sb")
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", sketch_column(F.col("a")).alias("sa"), sketch_column(F.col("b")).alias("sb"))
    found = rows.select("a", "b", resemblance(a, b).alias("r"), containment(a, b).alias("c"), distinct_shingles(a).alias("n")).collect()
    errors = []
    for row in found:
        own, other = shingles(row["a"]), shingles(row["b"])
        errors.append((row["r"] - len(own & other) / len(own | other), row["c"] - len(own & other) / len(own), row["n"] / len(own) - 1))
    # The standard error of a share from 128 hashes is at most 0.044, that of a count about 9 percent.
    assert (np.abs(np.mean(errors, 0)) < [0.015, 0.03, 0.03]).all()
    assert (np.max(np.abs(errors), 0) < [0.2, 0.4, 0.4]).all()


def test_merged_parts_equal_the_whole(spark):
    rng = np.random.default_rng(1)
    parts = [(g, " ".join(map(str, rng.integers(0, 9999, n)))) for g in ("a", None) for n in (3, 40, 700, 700)] + [("c", None), ("c", " ")]
    sketches = spark.createDataFrame(parts, "g string, text string").select("g", sketch_column(F.col("text")).alias("sketch"))
    merged = {r["g"]: r["sketch"] for r in merge_sketches(sketches, ["g"]).collect()}
    whole = lambda g: sorted({h for k, t in parts if k == g for h in sketch((t or "").encode(), 10**6).tolist()})[:128]
    assert merged == {g: whole(g) for g in ("a", None, "c")}
    assert merged["c"] == []


def test_repeated_shingles_long_and_blank_texts(spark):
    assert len(sketch(b"w " * 300_000)) == 1
    assert len(sketch(b"a b c d e f " * 50_000)) == 6
    assert sketch(b" A  b\n").tolist() == sketch(b"a b").tolist() != sketch(b"b a").tolist()
    blank = spark.createDataFrame([(None, ""), ("a b", None)], "a string, b string")
    a, b = sketch_column(F.col("a")), sketch_column(F.col("b"))
    found = blank.select(a.alias("a"), b.alias("b")).select(resemblance(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b")))
    assert list(map(tuple, found.collect())) == [(1.0, 1.0), (0.0, 0.0)]
