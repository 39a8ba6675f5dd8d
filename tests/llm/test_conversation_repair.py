from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest

from clickflow.llm.conversation_repair import conversation_reports, repair_conversations, tables

GOAL = re.compile("(s?(ua)+)?")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAME = {"u": "user", "a": "assistant"}


def cheapest(rows, faults):
    """(cost, edits, turns) found by trying all edits in the order of their cost and letters."""
    agenda, seen = [(0, "", 0, "", ())], set()
    while agenda:
        cost, audit, i, last, turns = heapq.heappop(agenda)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, turns
        add = NEXT[last]
        heapq.heappush(agenda, (cost + 2, audit + "I", i, add, (*turns, f"{NAME[add]}:")))
        if i < len(rows):
            role, text = rows[i]
            extra = faults[i] == "truncated"
            heapq.heappush(agenda, (cost + 3, audit + "D", i + 1, last, turns))
            if faults[i] not in ("blank", "duplicate"):
                heapq.heappush(agenda, (cost + 2 + extra, audit + "R", i + 1, add, (*turns, f"{NAME[add]}:{text}")))
                if role[:1] == add or (role[:1], last) == ("s", ""):
                    heapq.heappush(agenda, (cost + extra, audit + "K", i + 1, role[0], (*turns, f"{role}:{text}")))
    raise AssertionError


def plain_report(rows):
    """What a conversation's (turn, role, text) rows, in order, should give."""
    numbers = {t for t, _, _ in rows if t is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    cost, audit, turns = cheapest([r[1:] for r in rows], faults)
    assert GOAL.fullmatch("".join(t[0] for t in turns))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest())


def made_up_rows(n, seed):
    """Random turns, made up for the test: (conv_id, turn, role, text)."""
    rng = np.random.default_rng(seed)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", " "], ["", " \n", "Yes.", "No", "Why?", "So. ", "é!", "a b"]
    rows = []
    for conv_id in range(n):
        for _ in range(int(rng.integers(1, 12))):
            turn = int(rng.integers(0, 15))
            text = texts[rng.integers(0, 8)] + (str(rng.integers(0, 99)) + "." if rng.random() < 0.5 else "")
            rows.append((conv_id or None, turn or None, roles[rng.integers(0, 8)], text))
    return rows


@pytest.mark.parametrize("part_turns", [1, 3, 4096])
def test_reports_match_a_search_over_all_edits(spark, part_turns):
    rows = made_up_rows(300, 4)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r[0]: tuple(r[1:]) for r in conversation_reports(repair_conversations(frame, part_turns)).collect()}
    expected = {}
    for conv_id in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == conv_id]
        expected[conv_id] = plain_report(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])))
    assert found == expected


def test_one_long_conversation_is_solved_in_parts(spark):
    rows = [("c", i, ("user", "assistant")[i % 2], f"{'long ' * 50}{i}.") for i in range(5000)]
    del rows[2501]
    parts = repair_conversations(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string"), part_chars=50_000).cache()
    assert parts.count() > 20
    (report,) = conversation_reports(parts).collect()
    assert (report["gaps"], report["illegal"], report["cost"]) == (1, 1, 2)
    assert report["audit"] == "K" * 2501 + "I" + "K" * 2498


def test_few_vectors_cover_all_conversations():
    assert len(tables().vectors) < 40


def test_nulls_extra_columns_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string, cost string, part string"
    rows = spark.createDataFrame([(None, None, None, None, "x", "y"), (1, 2, "user", None, "x", "y")], schema)
    found = {r["conv_id"]: (r["blank"], r["cost"], r["audit"]) for r in conversation_reports(repair_conversations(rows)).collect()}
    assert found == {None: (1, 3, "D"), 1: (1, 3, "D")}
    assert conversation_reports(repair_conversations(rows.limit(0))).collect() == []
