from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from clickflow.llm.line_dedup import LineRuns, documents_without_repeated_lines, drop_repeated_lines

LONG = "A line that is certainly longer than forty characters, number "


def plain(rows, min_docs=5, min_chars=40):
    """Kept text and number of dropped lines of each (doc_id, text), computed line by line."""
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line).translate(upper)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id
        ]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def test_matches_a_plain_computation(spark):
    common = [LONG + c for c in "abcÄ"]
    rows = [(i, "\n".join([f"short {i}", common[i % 4], common[0].upper() + "\t", common[0], ""])) for i in range(12)]
    rows += [(20, None), (21, ""), (22, common[3].replace("Ä", "ä")), (23, "\n\n"), (24, LONG + "once\n" * 3)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect())) == sorted(plain(rows))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_documents_match_a_plain_computation(spark, data_root, size):
    rows = spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()
    rows = list(map(tuple, rows))
    expected = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, k in plain(rows)]
    found = documents_without_repeated_lines(spark, f"{data_root}/{size}").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_runs_are_compacted_into_higher_levels(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, bytearray(b"x")), (batch + 10, bytearray([batch]))], "doc_id long, line_hash binary"))
    assert {level: len(paths) for level, paths in runs.levels.items() if paths} == {0: 1, 2: 1}
    assert [tuple(r) for r in runs.repeated(5).select("n_docs", "last_doc").collect()] == [(5, 4)]


def test_extra_columns_repeated_ids_and_empty_tables(spark):
    schema = "doc_id long, kept string, text string, row int, n_lines int"
    rows = [(1, "a", LONG + "\nown 1", 1, 9), (1, "b", LONG + "\nown 2", 2, 9), (None, "c", LONG, 3, 9)]
    found = drop_repeated_lines(spark.createDataFrame([*rows, (2, "d", LONG, 4, 9)], schema), min_docs=2)
    assert found.columns == ["doc_id", "kept", "text", "row", "n_lines", "n_dropped"]
    assert sorted((r["kept"], r["text"], r["n_dropped"]) for r in found.collect()) == [
        ("a", "own 1", 1), ("b", "own 2", 1), ("c", LONG, 0), ("d", LONG, 0)
    ]
    assert drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []


def test_no_python_in_the_plan(spark, data_root):
    plan = documents_without_repeated_lines(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
