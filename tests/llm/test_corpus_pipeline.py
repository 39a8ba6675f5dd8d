from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Sentences made up for the test.
PROSE = "The council met on Tuesday to discuss the new bridge over the river, which has been closed since the spring floods damaged two of its pillars."
OTHER = "A recipe for bread needs flour, water, salt and a little patience, because the dough has to rest overnight before it goes into the oven."


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a.example", len(t or "")) for i, t in rows], SCHEMA)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_texts_without_language_go(spark, sf001):
    docs = documents(spark, [(i, f"{PROSE} {i}") for i in range(30)] + [(90, "1234 --- 5678"), (91, None)])
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, sf001)
    assert kept.columns == docs.columns and ids(kept) == sorted(range(30), key=str)


def test_repeated_lines_stay_in_one_document(spark, sf001):
    kept = corpus_pipeline.drop_lines(spark, documents(spark, [(i, f"own {i}\n{PROSE}") for i in range(6)]), sf001)
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {i: f"own {i}" + f"\n{PROSE}" * (i == 5) for i in range(6)}
    assert all(r["n_chars"] == len(r["text"]) for r in kept.collect())


def test_one_document_of_each_group_stays_whatever_its_id(spark, sf001):
    rows = [(3, PROSE), (2, PROSE), (2, PROSE), (2, OTHER), (None, PROSE), (None, "No other text is like this one."), (None, "No other text is like this one.")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), sf001)
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(2, PROSE), (2, OTHER), (None, rows[5][1])], key=str)


def test_contaminated_documents_go(spark, sf001):
    item = next(r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect() if len(r["text"].split()) > 20)
    kept = corpus_pipeline.drop_contaminated(spark, documents(spark, [(1, f"{PROSE} {item}"), (2, PROSE), (3, None)]), sf001)
    assert ids(kept) == [2, 3]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_all_stages_in_a_row(spark, data_root, size):
    found = corpus_pipeline.run(spark, f"{data_root}/{size}").cache()
    texts = found.where("length(text) > 0")
    assert texts.count() == texts.select("text").distinct().count() > 0
    assert found.where(~F.col("lossless")).count() == 0
