from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.llm import language_id as li

SCHEMA = "doc_id long, text string, host string, lang string"
ENGLISH, GERMAN = "the cat sat on the mat with the other cat", "der hund und die katze sitzen auf der matte"


def _rows(spark, extra=()):
    rows = [(i, f"{ENGLISH} {i}", "a.com", "en") for i in range(20)]
    rows += [(i, f"{GERMAN} {i}", "b.de", "de") for i in range(20, 40)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


def test_text_host_and_markup_are_weighed_together(spark):
    model = li.fit_text_model(_rows(spark).select("text", "lang"))
    pages = _rows(spark, [(50, GERMAN, None, None), (51, "", "b.de", "de"), (52, None, "b.de", "de"), (52, "12 34", "b.de", "de")])
    found = li.identify(pages, "doc_id", F.col("text"), F.col("host"), F.col("lang"), model).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == pages.count()
    assert all(by_id[i]["lang"] == ("en" if i < 20 else "de") for i in range(40))
    assert by_id[50]["lang"] == "de" and by_id[50]["accepted"]
    assert not any(r["accepted"] for r in found if r["doc_id"] in (51, 52))


def test_rare_languages_are_known_in_large_tables(spark):
    rare = {"fi": "kissa istuu matolla ja koira nukkuu", "es": "el gato duerme sobre la mesa", "pl": "kot siedzi na macie"}
    common = spark.range(9_000).selectExpr("id as doc_id", f"concat('{ENGLISH} ', id) as text", "'a.com' as host", "'en' as lang")
    rows = common.union(spark.createDataFrame([(-i, t, "b.org", x) for i, (x, t) in enumerate(rare.items(), 1)], SCHEMA))
    model = li.fit_text_model(rows.select("text", "lang"))
    assert model.languages == ["en", "es", "fi", "pl"]
    found = li.identify(rows.where("doc_id < 0"), "doc_id", F.col("text"), F.col("host"), F.col("lang"), model).collect()
    assert {r["declared"]: r["lang"] for r in found} == {x: x for x in rare}


def test_accepted_rows_keep_their_columns_and_repeats(spark):
    extra = [(None, ENGLISH, None, None), (3, ENGLISH, "a.com", "en"), (3, ENGLISH, "a.com", "en"), (60, None, "a.com", "en")]
    rows = _rows(spark, extra).withColumn("key", F.lit("own"))
    kept = li.accepted_rows(rows, F.col("text"), F.col("host"), F.col("lang"))
    assert kept.columns == rows.columns
    assert kept.exceptAll(rows).isEmpty()
    assert [r["doc_id"] for r in rows.exceptAll(kept).collect()] == [60]
    assert li.accepted_rows(rows.limit(0), F.col("text"), F.col("host"), F.col("lang")).isEmpty()


def test_markup_and_scripts_are_not_text():
    assert li.page_text(b"<p>one<script>two</script> three</p>").split() == [b"one", b"three"]
    assert li.DECLARED.search(b'<!doctype html><HTML class="x" lang="de-AT">')[1] == b"de"
