from __future__ import annotations

from clickflow.llm.url_filter import judge_urls


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    urls = {
        1: "https://shop.com/x", 2: "http://m.Example.com/en/1?a=1", 3: "http://www.example.com/en/2", 4: "http://a.net/es/",
        5: "http://a.net/de/", 6: "no address", 7: None, 8: "http://example.com/english", 9: "http://notexample.com/en/", 10: "",
    }
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), "page_id").collect()}
    rules = {1: "com/", 2: "example.com/en/", 3: "www.example.com/en/", 4: "net/es/", 8: "com/", 9: "com/"}
    assert {i: r["rule"] for i, r in found.items()} == {i: rules.get(i) for i in urls}
    assert [found[i]["verdict"] for i in (1, 2, 3, 4)] == ["allow", "block", "allow", "block"]
    assert {r["verdict"] for r in found.values()} == {"allow", "block"}
    assert (found[2]["host"], found[2]["path"]) == ("m.example.com", "/en/1")
    assert all((found[i]["host"], found[i]["path"]) == ("", "") for i in (6, 7, 10))


def test_without_labelled_urls(spark):
    urls = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(urls, "page_id").collect()] == ["allow", "allow"]
    assert judge_urls(urls.limit(0), "page_id").collect() == []
