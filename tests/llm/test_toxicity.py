from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import toxicity
from clickflow.llm.common import stored

# Invented words; "grubnak" stands for an insult.
WORDS = ["alo", "bemi", "cotu", "dafe", "enip", "fosa", "giru", "hule"]


def _texts(seed: int, n: int = 600):
    rng = np.random.default_rng(seed)
    labels = (rng.random(n) < 0.3).astype(int)
    texts = [" ".join([*rng.choice(WORDS, 30), *["grubnak"] * label, *rng.choice(WORDS, 10)]) for label in labels]
    return texts, labels


def test_held_out_texts_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_STEPS", 3_000)
    texts, labels = _texts(1)
    model = toxicity.train(texts, labels, ["xx"] * len(texts))
    unseen, expected = _texts(2, 200)
    odd = [None, "", "   ", "alo " * 100_000]
    rows = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*unseen, *odd])], "doc_id long, text string, lang string")
    scores = [r["score"] for r in toxicity.score_documents(rows, model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert np.mean((np.array(scores[:200]) >= toxicity.DECISION) == expected) > 0.95
    assert max(scores[200:]) < toxicity.DECISION


def test_no_labels(spark):
    model = toxicity.train([], np.zeros(0, int), [])
    assert spark.range(1).select(toxicity.score_column(F.lit("x"), model).alias("s")).first()["s"] is not None


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 6_000)
    rng = np.random.default_rng(3)
    # 200 made-up insults, each in only a dozen of 24,000 texts.
    insults = ["".join(rng.choice(list("bdgklmnprtvz"), 7)) for _ in range(200)]
    plain = rng.choice(WORDS, (24_000, 5))
    rows = [(i, " ".join([*plain[i], *([insults[i // 10 % 200]] if i % 10 == 0 else [])]), "xx") for i in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(24_000)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    assert np.mean(model.score([f"alo bemi {x} cotu" for x in insults]) >= toxicity.DECISION) > 0.9
    assert np.mean(model.score([" ".join(x) for x in plain[:500]]) >= toxicity.DECISION) < 0.02


def test_texts_are_shuffled_once_on_their_way_to_the_classifier(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 200)
    monkeypatch.setattr(toxicity, "TRAINING_STEPS", 0)
    texts, labels = _texts(5)
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    marked = spark.createDataFrame(list(enumerate(labels.tolist())), "doc_id long, toxic int")
    kept = []
    monkeypatch.setattr(toxicity, "stored", lambda df, name: kept.append(df) or stored(df, name))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        toxicity.fit_on_labels(docs, marked)
        plan = kept[0]._jdf.queryExecution().executedPlan().toString()
        found = sorted((r["text"], r["toxic"]) for r in kept[0].collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One shuffle for the texts, one for the labels.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert found == sorted(zip(texts, labels.tolist(), strict=True))


def test_no_labelled_texts(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    model = toxicity.fit_on_labels(docs, spark.createDataFrame([(None, 1), (2, 0)], "doc_id long, toxic int"))
    assert 0 <= toxicity.score_documents(docs, model).first()["score"] <= 1


def test_words_beyond_a_text_do_not_change_its_score():
    model = toxicity.train(*_texts(4, 50), ["xx"] * 50)
    texts = ["grubnak", "", "alo bemi grubnak", "É x_1 grubnak2hule", "hule"]
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts])
