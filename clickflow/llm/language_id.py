"""Language identification that weighs a page's text against what surrounds it.

The text's likelihood under each language is combined, by Bayes' rule, with the
language that the markup declares and with a prior for the host. The priors are
shares counted over all rows, smoothed from host to address suffix to all rows;
a row's own text does not count towards its prior.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import sample_of_each, stored, table
from clickflow.llm.url_filter import ADDRESS

BUCKETS = 1 << 16
# The text model is fitted on about this many distinct labelled texts, shared equally among all languages.
TRAINING_ROWS = 4_000
# With many languages, each still has this many texts, or all that it has.
LEAST_TEXTS = 200
# Neighbouring trigrams overlap, so that a text counts as no more than this many independent ones.
EVIDENCE_CAP = 60
PRIOR_ROWS = 10.0
LEAST_CONFIDENCE = 0.5

LETTERS = bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
LETTERS_ONLY = bytes(b if b in LETTERS else 32 for b in bytes(range(256)).lower())
CODE = re.compile(rb"(?i)<(/?)(?:script|style)\b[^<>]*>")
TAG = re.compile(rb"<[^<>]*>")
DECLARED = re.compile(rb"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([a-z]+)")


def page_text(html: bytes) -> bytes:
    """Text of a page without tags, scripts and styles."""
    first, *rest = CODE.split(html)
    return TAG.sub(b" ", b" ".join([first, *(text for closing, text in zip(rest[::2], rest[1::2], strict=True) if closing)]))


def trigrams(text: bytes) -> np.ndarray:
    """Hash buckets of the letter trigrams of ``text``, with A-Z lower-cased and one blank between words."""
    words = text.translate(LETTERS_ONLY).split()
    if not words:
        return np.empty(0, np.uint32)
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    return ((letters[:-2] * 0x10001 + letters[1:-1] * 0x101 + letters[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class TextModel:
    """Log probability of each trigram bucket in each language."""

    languages: list[str]
    log_shares: np.ndarray

    def evidence(self, text: bytes) -> list[float] | None:
        """Log likelihood of ``text`` by language, relative to the best; None for a text without letters."""
        found = trigrams(text)
        if not len(found):
            return None
        total = self.log_shares[found].sum(0, dtype=float) * min(1, EVIDENCE_CAP / len(found))
        return (total - total.max()).tolist()


def fit_text_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> TextModel:
    """Counts trigrams over a sample of the texts of every language in ``labelled`` (text, lang)."""
    known = labelled.where("text is not null and trim(lang) <> ''").select(F.col("text").cast("binary").alias("text"), "lang")
    counts: dict[str, np.ndarray] = {}
    for lang, text in sample_of_each(known, "lang", "text", rows, LEAST_TEXTS).toPandas().itertuples(index=False):
        counts.setdefault(lang, np.full(BUCKETS, 0.5))
        counts[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
    languages = sorted(counts)
    shares = np.array([counts[x] / counts[x].sum() for x in languages]).reshape(-1, BUCKETS).T
    return TextModel(languages, np.log(shares).astype(np.float32))


def evidence_column(text: Column, model: TextModel, is_html: bool = False) -> Column:
    """``declared`` (the markup's language, if any) and ``likelihood`` of each whole text."""
    kind = pa.struct([("declared", pa.string()), ("likelihood", pa.list_(pa.float64()))])

    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            declared = DECLARED.search(text or b"") if is_html else None
            plain = page_text(text or b"") if is_html else text or b""
            rows.append({"declared": declared and declared[1].decode().lower(), "likelihood": model.evidence(plain)})
        return pa.array(rows, kind)

    return F.arrow_udf(weigh, "struct<declared:string,likelihood:array<double>>").asNondeterministic()(text.cast("binary"))


def fuse(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """``evidence`` with ``lang`` and ``confidence``, the most probable language and its probability.

    ``evidence`` has ``likelihood`` (log likelihoods by language), ``declared``,
    ``host`` and ``suffix``. Missing declarations say nothing; missing hosts and
    suffixes count as one host and suffix. Rows without a likelihood get no
    language.
    """
    number = range(len(languages))
    total = F.aggregate("likelihood", F.lit(0.0), lambda a, x: a + F.exp(x))
    rows = evidence.fillna("", ["host", "suffix"])
    rows = rows.withColumns({f"p{i}": F.exp(F.col("likelihood")[i]) / total for i in number})

    def shares(key: str, name: str) -> DataFrame:
        counted = rows.where("likelihood is not null").groupBy(key)
        return counted.agg(*[F.sum(f"p{i}").alias(f"{name}{i}") for i in number])

    summed = [F.coalesce(F.sum(f"p{i}"), F.lit(0.0)).alias(f"a{i}") for i in number]
    overall = rows.agg(*summed).first()
    n_rows = max(1e-9, sum(overall))
    n_declared = rows.where("declared is not null").agg(*summed).first()
    for key, name in (("suffix", "s"), ("host", "h"), ("declared", "d")):
        rows = rows.join(shares(key, name), key, "left")

    rows = rows.withColumns({f"{name}_all": sum((F.col(f"{name}{i}") for i in number), F.lit(0.0)) for name in "shd"})
    weights = []
    for i, share in enumerate(overall):
        by_suffix = (F.col(f"s{i}") + PRIOR_ROWS * share / n_rows) / (F.col("s_all") + PRIOR_ROWS)
        others = F.greatest(F.col(f"h{i}") - F.col(f"p{i}"), F.lit(0.0))
        by_host = (others + PRIOR_ROWS * by_suffix) / (F.greatest(F.col("h_all") - 1, F.lit(0.0)) + PRIOR_ROWS)
        usual = F.col("d_all") / max(1e-9, sum(n_declared))
        declares = (F.col(f"d{i}") + PRIOR_ROWS * usual) / (n_declared[i] + PRIOR_ROWS)
        weights.append(F.exp(F.col("likelihood")[i]) * by_host * F.coalesce(declares, F.lit(1.0)))
    rows = rows.withColumn("weights", F.array(*weights))
    best = F.array_max("weights")
    names = F.array(*[F.lit(x) for x in languages])
    return rows.select(
        *evidence.columns,
        F.when(F.col("likelihood").isNotNull(), F.get(names, F.array_position("weights", best).cast("int") - 1)).alias("lang"),
        (best / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)).alias("confidence"),
    )


def identify(rows: DataFrame, key: str, text: Column, address: Column, declared: Column | None, model: TextModel) -> DataFrame:
    """(key, lang, confidence, declared, host, accepted) for every row of ``rows``.

    ``address`` is a URL or a bare host name. Without a ``declared`` column,
    ``text`` is HTML and its markup declares the language. A row is accepted if
    its text has letters and its language a probability of at least
    ``LEAST_CONFIDENCE``; null and empty texts are not. A model without languages
    accepts nothing.
    """
    found = evidence_column(text, model, is_html=declared is None)
    host = F.lower(F.when(address.contains("://"), F.regexp_extract(address, ADDRESS, 1)).otherwise(address))
    evidence = rows.select(F.col(key), host.alias("host"), (F.lit(None) if declared is None else declared).cast("string").alias("said"), found.alias("found"))
    evidence = evidence.select(
        key, "host", F.substring_index("host", ".", -1).alias("suffix"),
        F.coalesce("said", "found.declared").alias("declared"), F.col("found.likelihood").alias("likelihood"),
    )
    evidence = stored(evidence, "language-evidence")
    if not model.languages:
        fused = evidence.withColumns({"lang": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    else:
        fused = fuse(evidence, model.languages)
    accepted = F.coalesce(F.col("lang").isNotNull() & (F.col("confidence") >= LEAST_CONFIDENCE), F.lit(False))
    return fused.select(key, "lang", "confidence", "declared", "host", accepted.alias("accepted"))


def accepted_rows(rows: DataFrame, text: Column, address: Column, declared: Column) -> DataFrame:
    """``rows`` without those that ``identify`` rejects; the text model is learnt from the rows themselves.

    Rows without a declared language teach nothing but are judged like the rest.
    If no row declares one, nothing can be told apart and all rows stay.
    """
    model = fit_text_model(rows.select(text.alias("text"), declared.alias("lang")))
    if not model.languages:
        return rows
    # Equal texts from the same place share a key and get the same judgement.
    key = F.xxhash64(text, address, declared)
    parts = rows.select(key.alias("key"), text.alias("text"), address.alias("address"), declared.alias("lang"))
    judged = identify(parts, "key", F.col("text"), F.col("address"), F.col("lang"), model)
    rejected = stored(judged.where(~F.col("accepted")).select("key").distinct(), "rejected-texts")
    return rows.join(rejected, key == rejected["key"], "left_anti")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page; the text model is learnt from the labelled documents."""
    model = fit_text_model(table(spark, data_dir, "documents").select("text", "lang"))
    return identify(table(spark, data_dir, "pages"), "page_id", F.col("html"), F.col("url"), None, model)
