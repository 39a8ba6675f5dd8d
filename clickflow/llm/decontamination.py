"""Finds benchmark questions and answers that documents repeat.

One Aho-Corasick automaton holds every run of 13 words of the normalised test
items. Each text is scanned once, and matches map back to its words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import table

WINDOW_WORDS = 13

WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
# Lower-cases A-Z and turns every other byte that is not part of a word into a blank.
NORMAL = bytes(b if b in WORD_BYTES else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SPAN = "array<struct<first:int,last:int,start:int,stop:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def _sign(number: int) -> str:
    return chr(number).encode("utf-8", "surrogatepass").decode("latin-1")


@lru_cache(maxsize=1)
def build_automaton(items: tuple[tuple[str | None, bytes | None], ...], window: int = WINDOW_WORDS):
    """A sign for each word of ``items`` (item_id, text), and the automaton over all their windows.

    Signs are the UTF-8 bytes of numbered characters, one to four letters. They
    take less memory than the words, and a match can only begin where a word does.
    Each window leads to its number of words and the items that hold it. There is
    no automaton if the items hold no word. A worker process keeps it from task to
    task.
    """
    signs: dict[bytes, str] = {}
    owners: dict[str, set] = defaultdict(set)
    lengths: dict[str, int] = {}
    for item_id, text in items:
        words = [signs.setdefault(word, _sign(len(signs) + 1)) for word in words_of(text or b"")]
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            run = "".join(words[i : i + size])
            owners[run].add(item_id)
            lengths[run] = size
    automaton = ahocorasick.Automaton()
    for run, ids in owners.items():
        automaton.add_word(run, (lengths[run], ids - {None}))
    automaton.make_automaton()
    return signs, automaton if signs else None


def scan_text(text: bytes, signs: dict[bytes, str], automaton) -> tuple[int, set, list[tuple[int, int]]]:
    """Number of words, items found, and the stretches of words (first, last) that matches cover."""
    words = words_of(text)
    if automaton is None or not words:
        return len(words), set(), []
    items, matches = set(), []
    # Words that no item holds share a sign that no window has.
    found = list(map(signs.get, words, repeat("\0")))
    stops = None
    for end, (size, ids) in automaton.iter("".join(found)):
        if stops is None:
            stops = np.cumsum(list(map(len, found)))
        last = int(np.searchsorted(stops, end + 1))
        matches.append((last - size + 1, last))
        items |= ids
    stretches: list[tuple[int, int]] = []
    for first, last in sorted(matches):
        if stretches and first <= stretches[-1][1] + 1:
            stretches[-1] = stretches[-1][0], max(last, stretches[-1][1])
        else:
            stretches.append((first, last))
    return len(words), items, stretches


def byte_spans(text: bytes, stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where ``stretches`` of words start and stop in the bytes of the original ``text``."""
    if not stretches:
        return []
    places = [m.span() for m in WORD.finditer(text)]
    return [(places[first][0], places[last][1]) for first, last in stretches]


def scan_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``scan``: words, items found and the matched spans of each text.

    A span gives its first and last word and its first and last byte offset in
    the original text. Items shorter than ``window`` words match as a whole; null
    or wordless items and texts match nothing. An item without ``item_id`` marks
    spans but is not listed. Columns pass through; one named ``scan`` is replaced.

    The benchmark is a chosen set of test items that does not grow with ``docs``:
    every worker holds all of it, in about 190 MB for each million characters.
    It may hold 1.1 million different words, as many as there are characters;
    with more, the job fails.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator()
    own = tuple((item_id, text and bytes(text)) for item_id, text in items)
    return docs.withColumn("scan", _scanner(own, window)(F.col("text").cast("binary")))


def _scanner(items: tuple, window: int):
    """The scan of a text column for ``items``."""
    span = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "stop")])
    kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))])

    def scan(texts: pa.Array) -> pa.Array:
        signs, automaton = build_automaton(items, window)
        rows = []
        for text in texts.to_pylist():
            n_words, found, stretches = scan_text(text or b"", signs, automaton)
            places = byte_spans(text or b"", stretches)
            spans = [{"first": a, "last": b, "start": c, "stop": d} for (a, b), (c, d) in zip(stretches, places, strict=True)]
            rows.append({"n_words": n_words, "items": sorted(found), "spans": spans})
        return pa.array(rows, kind)

    # Otherwise a filter on the result would scan every text again.
    return F.arrow_udf(scan, f"struct<n_words:long,items:array<string>,spans:{SPAN}>").asNondeterministic()


def hit_words(scan: str = "scan") -> Column:
    """Number of words that lie inside a matched span."""
    covered = F.transform(F.col(f"{scan}.spans"), lambda s: F.sequence(s["first"], s["last"]))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def is_contaminated(scan: str = "scan") -> Column:
    """At least one word in twenty of the text comes from the benchmark."""
    hits = hit_words(scan)
    return (hits > 0) & (20 * hits >= F.col(f"{scan}.n_words"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it counts as contaminated."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_documents(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        F.col("scan.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("scan.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("scan.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
