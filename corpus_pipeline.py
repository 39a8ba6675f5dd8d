"""Turns raw documents into training text, one stored stage after another.

``STAGES`` lists (name, function) pairs. Each function takes (spark, docs,
data_dir) and returns a DataFrame, which is written and read again as the next
stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import stored, table
from clickflow.llm.decontamination import is_contaminated, scan_documents
from clickflow.llm.language_id import accepted_rows
from clickflow.llm.line_dedup import drop_repeated_lines
from clickflow.llm.piece_encoding import default_model, encode_documents
from clickflow.llm.simhash import near_duplicate_groups


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents whose text has no letters or no language that stands out.

    ``lang`` counts as the declared language and ``source`` as the host.
    """
    return accepted_rows(docs, F.col("text"), F.col("source"), F.col("lang"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that many documents repeat; ``n_chars`` follows the shorter text."""
    cleaned = drop_repeated_lines(docs).drop("n_lines", "n_dropped")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, that with the smallest ``doc_id``.

    Different texts that share a ``doc_id`` are documents of their own; rows that
    agree in both are one. Rows without ``doc_id`` come last.
    """
    last = F.lit((1 << 63) - 1)
    key = F.struct(F.coalesce("doc_id", last).alias("id"), F.xxhash64("text").alias("text"))
    keys = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    kept = keys.where("doc_id = component_id").select(F.col("doc_id").alias("kept"))
    return docs.withColumn("kept", key).join(kept, "kept", "left_semi").dropDuplicates(["kept"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents of which one word in twenty comes from the benchmark."""
    scanned = scan_documents(docs, table(spark, data_dir, "benchmark"))
    return scanned.where(~is_contaminated()).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each document's piece ids under merge-dropout, and whether they decode to its text."""
    return encode_documents(docs, default_model())


STAGES = [
    ("language identification", drop_unknown_languages),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
