"""Drops lines that many documents repeat, keeping them in one document.

The hashes of long lines are kept in levelled sorted runs: every batch of
documents adds a run at level 0, and whenever a level holds ``fanout`` runs they
are merged into one run of the next level. A line survives if it passes a
merge-anti-join against the runs' repeated lines.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import stored, table
from clickflow.session import new_run_dir

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased. Pure ASCII text takes the faster built-in."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _is_long(line: Column, min_chars: int) -> Column:
    return F.char_length(F.btrim(line, F.lit(BLANKS))) >= min_chars


class LineRuns:
    """Levelled sorted runs of (line_hash, n_docs, last_doc) under one new folder."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark = spark
        self.fanout = fanout
        self.root = new_run_dir(spark, "line-runs")
        self.levels: dict[int, list[str]] = defaultdict(list)
        self._written = 0

    def add(self, lines: DataFrame) -> None:
        """Adds the lines (line_hash, doc_id) of one batch, one row per line and document."""
        run = lines.groupBy("line_hash").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._append(0, run)

    def _append(self, level: int, run: DataFrame) -> None:
        path = f"{self.root}/run-{self._written}"
        self._written += 1
        run.sortWithinPartitions("line_hash").write.parquet(path)
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels.pop(level))
            self._append(level + 1, merged)

    def _merged(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.parquet(*paths)
            .groupBy("line_hash")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        )

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines that at least ``min_docs`` documents of all batches hold."""
        return self._merged([p for runs in self.levels.values() for p in runs]).where(F.col("n_docs") >= min_docs)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4, fanout: int = 2
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without surrounding blanks and with A-Z lower-cased. A
    line of at least ``min_chars`` characters that ``min_docs`` documents hold
    stays only in the document with the largest ``doc_id``. Null text counts as
    one empty line and comes back as an empty string. Rows that share a
    ``doc_id`` count as separate documents; a row without ``doc_id`` keeps all of
    its lines. Other columns pass through unchanged, except that columns named
    ``n_lines`` or ``n_dropped`` are replaced. An empty table gives an empty one.
    """
    text_key = F.xxhash64("text")
    hashes = F.transform(
        F.split(lower_ascii(F.coalesce("text", F.lit(""))), "\n", -1),
        lambda line: F.when(_is_long(line, min_chars), F.md5(F.btrim(line, F.lit(BLANKS)).cast("binary"))),
    )
    hashed = docs.select(
        "doc_id", text_key.alias("text_key"), hashes.alias("hashes"),
        F.pmod(F.xxhash64("doc_id", text_key), F.lit(batches)).cast("int").alias("batch"),
    ).where(F.exists("hashes", lambda h: h.isNotNull()))
    hashed = stored(hashed, "line-hashes")

    runs = LineRuns(docs.sparkSession, fanout)
    for batch in range(batches):
        own = hashed.where(F.col("batch") == batch)
        once = own.select("doc_id", F.explode(F.array_distinct("hashes")).alias("hex")).where("hex is not null")
        runs.add(once.select("doc_id", F.unhex("hex").alias("line_hash")))

    lines = hashed.select("doc_id", "text_key", F.posexplode("hashes").alias("pos", "hex")).where("hex is not null")
    lines = lines.select("doc_id", "text_key", "pos", F.unhex("hex").alias("line_hash")).alias("l")
    repeated = runs.repeated(min_docs).alias("r")
    surplus = (F.col("l.line_hash") == F.col("r.line_hash")) & (F.col("l.doc_id") < F.col("r.last_doc"))
    kept = (
        lines.join(repeated.hint("merge"), surplus, "left_anti")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("pos").alias("kept"))
    ).alias("k")

    rows = docs.select(F.struct("*").alias("row"), text_key.alias("text_key")).alias("d")
    same = F.col("row.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_key") == F.col("k.text_key"))
    joined = rows.join(kept, same, "left").select("row", "kept", split_lines(F.col("row.text")).alias("lines"))
    long_lines = F.filter(
        F.sequence(F.lit(0), F.size("lines") - 1), lambda i: _is_long(F.col("lines")[i], min_chars)
    )
    dropped = F.array_sort(F.array_except(long_lines, F.coalesce("kept", F.array().cast("array<int>"))))
    marked = joined.select("row", "lines", dropped.alias("dropped"))
    # The kept lines are the stretches between one dropped line and the next.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    marked = marked.select("row", "lines", "dropped", edges.alias("edges"))
    stretches = F.transform(
        F.sequence(F.lit(0), F.size("dropped")),
        lambda i: F.slice("lines", F.col("edges")[i] + 2, F.col("edges")[i + 1] - F.col("edges")[i] - 1),
    )
    text = F.when(F.size("dropped") == 0, F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.flatten(stretches), "\n")
    )
    new = {"text": text, "n_lines": F.size("lines").cast("long"), "n_dropped": F.size("dropped").cast("long")}
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in new]
    result = marked.select(*others, *[value.alias(name) for name, value in new.items()])
    return result.select(*docs.columns, *[c for c in new if c not in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text for every document."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
