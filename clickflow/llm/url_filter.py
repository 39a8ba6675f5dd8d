"""Judges URLs by host and path rules, and the rest by gradient-boosted trees on lexical features.

The rules label the URLs they fit. The trees learn from those labels and decide
about the URLs that no rule fits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickflow.llm.common import bounded_sample, stored, table
from clickflow.llm.line_dedup import lower_ascii

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# The trees are fitted on at most about this many labelled URLs.
TRAINING_ROWS = 20_000
SMOOTHING = 20.0
FEATURES = ["url_chars", "host_chars", "depth", "labels", "digit_share", "entropy", "parameters", "hyphens", "suffix_blocked", "suffix_rows"]


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a parent of ``host``, and a beginning of ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


@F.pandas_udf(DoubleType())
def _entropy(urls: pd.Series) -> pd.Series:
    """Bits per character."""

    def bits(url: str) -> float:
        if not url:
            return 0.0
        share = np.unique(np.frombuffer(url.encode(), np.uint8), return_counts=True)[1] / len(url.encode())
        return float(-(share * np.log2(share)).sum())

    return urls.map(bits)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, ...) with its lexical features and the host's last label as ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    chars = F.char_length(url)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "url_chars": chars.cast("double"),
        "host_chars": F.char_length("host").cast("double"),
        "depth": count(F.col("path"), "/[^/]"),
        "labels": count(F.col("host"), r"\."),
        "digit_share": count(url, "[0-9]") / F.greatest(chars, F.lit(1)),
        "entropy": _entropy(url),
        "parameters": count(url, "[?&][^=&#]+="),
        "hyphens": count(F.col("host"), "-"),
    })


def suffix_statistics(judged: DataFrame) -> DataFrame:
    """Per suffix: the logarithm of its number of URLs, and the smoothed share of its labelled URLs that are blocked."""
    blocked, labelled = F.sum("label"), F.count("label")
    return judged.groupBy("suffix").agg(
        ((blocked + SMOOTHING / 2) / (labelled + SMOOTHING)).alias("share"), F.log1p(F.count("*")).alias("suffix_rows")
    ).select("suffix", F.coalesce("share", F.lit(0.5)).alias("suffix_blocked"), "suffix_rows")


def judge_urls(
    urls: DataFrame, key: str, rules: dict[str, str] = RULES, rows: int = TRAINING_ROWS, trees: int = 12, depth: int = 4
) -> DataFrame:
    """(key, host, path, rule, verdict) for every row of ``urls`` (key, url).

    The verdict is the longest fitting rule's, or else the trees'. Null URLs and
    those without ``://`` have an empty host and path and fit no rule. If the
    rules label no URL or give one verdict only, the trees have nothing to tell
    apart: other URLs then get that verdict, or ``allow``.
    """
    address = urls.select(
        F.col(key), "url",
        lower_ascii(F.coalesce(F.regexp_extract("url", ADDRESS, 1), F.lit(""))).alias("host"),
        F.coalesce(F.regexp_extract("url", ADDRESS, 2), F.lit("")).alias("path"),
    )
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = address.withColumn("rule", rule).withColumn("ruled", F.element_at(verdict, F.col("rule")))
    judged = judged.withColumn("label", F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("double")))
    judged = stored(lexical_features(judged).drop("url"), "url-features")

    statistics = stored(suffix_statistics(judged), "suffix-statistics")
    rated = judged.join(statistics, "suffix")
    known = [r["ruled"] for r in judged.where("ruled is not null").select("ruled").distinct().collect()]
    if len(known) < 2:
        learned = rated.withColumn("learned", F.lit(known[0] if known else "allow"))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)
        sample = bounded_sample(vectors.where("label is not null"), key, rows).select("features", "label")
        trainer = GBTClassifier(maxIter=trees, maxDepth=depth, seed=0)
        scored = trainer.fit(stored(sample, "url-sample")).transform(vectors)
        learned = scored.withColumn("learned", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return learned.select(key, "host", "path", "rule", F.coalesce("ruled", "learned").alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), "page_id")
