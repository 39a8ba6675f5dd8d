from __future__ import annotations

import hashlib
import re

import pytest

from clickflow.llm.decontamination import build_automaton, document_contamination, scan_documents, scan_text

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def plain(docs, items, window=13):
    windows = {}
    for item_id, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(item_id)
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if (w := tuple(own[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[w]
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        yield (doc_id, len(own), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(),
               bool(hit) and 20 * len(hit) >= len(own))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_documents_match_a_plain_computation(spark, data_root, size):
    read = lambda name, *c: list(map(tuple, spark.read.parquet(f"{data_root}/{size}/{name}.parquet").select(*c).collect()))
    expected = list(plain(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text")))
    assert any(r[-1] for r in expected)
    assert sorted(map(tuple, document_contamination(spark, f"{data_root}/{size}").collect())) == sorted(expected)


ITEMS = [(1, "One, two; THREE"), (2, " ".join(f"w{i}" for i in range(20))), (3, None), (4, "!"), (None, "é-7")]
TEXT = "Ünd one TWO\nthree. w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15! é 7 one two threes"


def test_spans_point_into_the_original_text(spark):
    docs = spark.createDataFrame([(TEXT, "s")], "text string, scan string")
    scan = scan_documents(docs, spark.createDataFrame(ITEMS, "item_id int, text string")).first()["scan"]
    data = TEXT.encode()
    covered = " ".join(data[s["start"] : s["stop"]].decode() for s in sorted(scan["spans"]))
    assert words(covered) == words(TEXT)[1:-3]
    assert scan["items"] == ["1", "2"]


def test_one_automaton_holds_a_large_benchmark():
    # Made-up items: 2,000 runs of 40 numbered words, each run sharing half its words with the next.
    items = tuple((str(i), " ".join(f"w{j}" for j in range(20 * i, 20 * i + 40)).encode()) for i in range(2000))
    signs, automaton = build_automaton(items)
    assert len(signs) == 20 * 2001
    text = b"start " + b" ".join(b"w%d" % j for j in range(19_995, 20_010)) + b" w1 w2 end"
    assert scan_text(text, signs, automaton) == (19, {"999"}, [(1, 15)])


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r["scan"]["n_words"] for r in scan_documents(docs, none).collect()] == [0, 0]
    assert scan_documents(docs.limit(0), none).collect() == []
