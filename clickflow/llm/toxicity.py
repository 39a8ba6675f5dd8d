"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is the sum of hashed vectors for the word and its beginnings,
so that compounds of a known stem are recognised. Filters of several widths slide
over the words of a text, and the strongest response of each filter decides.

The classifier learns from every labelled text: tasks descend side by side, each
over its own texts, and their parameters are averaged after each pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import stored, table

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7, 8)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
WIDTHS = (1, 2, 3)
DIMENSIONS, FILTERS = 8, 8
# Few texts are passed over more often, up to about this many texts in all.
TRAINING_STEPS = 15_000
LEAST_PASSES, MOST_PASSES = 3, 10
# Labelled texts that one task descends over before parameters are averaged.
TASK_TEXTS = 5_000
# Texts of one gradient step.
STEP_TEXTS = 8
DECISION = 0.7
# Characters of the texts that are taken apart at a time.
STRETCH_CHARS = 200_000

PADDING = max(WIDTHS)
# A polynomial's base for hashing letters, its inverse modulo 2^64, and multipliers that mix the result.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WHOLE, BEGINNING = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _letters() -> np.ndarray:
    """Which code points ``WORD`` takes for letters."""
    found = np.zeros(0x110000, bool)
    for run in WORD.finditer("".join(map(chr, range(len(found))))):
        found[run.start() : run.end()] = True
    return found


LETTERS = _letters()


def word_units(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of the words of all ``texts`` in a row, and where each text's words start and stop.

    A word has a bucket for itself and one for each of its beginnings; 0 stands for
    missing beginnings, and for the padding that follows each text.
    """
    lowered = [t.lower() for t in texts]
    joined = "\n".join([*lowered, "\n" * max(PREFIXES)])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    edges = np.flatnonzero(np.diff(LETTERS[codes], prepend=False))
    starts, stops = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(codes), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    back = np.cumprod(np.full(len(codes), INVERSE, np.uint64))[starts]
    hashed = lambda ends, mix: (((sums[ends] - sums[starts]) * back * mix) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    bounds = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    firsts = np.searchsorted(starts, bounds)
    counts = np.diff(firsts)
    at = np.arange(len(texts)) * PADDING + firsts[:-1]
    places = np.arange(len(starts)) + np.repeat(np.arange(len(texts)) * PADDING, counts)
    units = np.zeros((len(starts) + PADDING * len(texts), 1 + len(PREFIXES)), np.int32)
    units[places, 0] = hashed(stops, WHOLE)
    for i, n in enumerate(PREFIXES, 1):
        units[places, i] = np.where(stops - starts >= n, hashed(starts + n, BEGINNING), 0)
    return units, at, at + counts


def _stretches(texts: list[str]) -> Iterator[slice]:
    """Successive runs of ``texts`` of at most ``STRETCH_CHARS`` characters, or one longer text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > STRETCH_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


class TextClassifier:
    """Embeddings by hash bucket, filters by width, and the weights of their pooled responses.

    All of them are views of the rows of ``parameters``.
    """

    def __init__(self, parameters: np.ndarray, thresholds: dict[str, float] | None = None):
        self.parameters, self.thresholds = parameters, thresholds or {}
        self.embeddings, rest = parameters[:BUCKETS], parameters[BUCKETS:].reshape(-1)
        sizes = [w * DIMENSIONS * FILTERS for w in WIDTHS]
        *filters, last = np.split(rest, np.cumsum(sizes))
        self.filters = [f.reshape(w, DIMENSIONS, FILTERS) for f, w in zip(filters, WIDTHS, strict=True)]
        self.weights, self.bias = last[: FILTERS * len(WIDTHS)], last[FILTERS * len(WIDTHS) :][:1]

    def __reduce__(self):
        return TextClassifier, (self.parameters, self.thresholds)

    def copy(self) -> TextClassifier:
        return TextClassifier(self.parameters.copy(), dict(self.thresholds))

    def embed(self, units: np.ndarray) -> np.ndarray:
        return sum(self.embeddings[units[:, i]] for i in range(units.shape[1]))

    def responses(self, words: np.ndarray) -> list[np.ndarray]:
        """Response of each filter at each position of word embeddings that end in padding."""
        n = len(words) - max(WIDTHS) + 1
        return [sum(words[k : k + n] @ own[k] for k in range(len(own))) for own in self.filters]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled.astype(float) @ self.weights + self.bias, -30, 30)))

    def score(self, texts: list[str]) -> np.ndarray:
        """Score from 0 to 1 of each whole text."""
        found = [np.zeros(0)]
        for part in _stretches(texts):
            units, starts, stops = word_units(texts[part])
            responses = np.concatenate(self.responses(self.embed(units)), axis=1)
            # One position after a text's last word counts too; the rest of its padding does not.
            limits = np.column_stack([starts, stops + 1]).reshape(-1)[:-1]
            found.append(self.scores(np.maximum(np.maximum.reduceat(responses, limits)[::2], 0)))
        return np.concatenate(found)


def _step(model: TextClassifier, units: np.ndarray, starts: np.ndarray, stops: np.ndarray, labels: np.ndarray, rate: float) -> None:
    """One gradient step over a few texts; only the words where a filter responded most strongly learn."""
    embedded = model.embed(units)
    responses = np.concatenate(model.responses(embedded), axis=1)
    places = np.array([start + responses[start : stop + 1].argmax(0) for start, stop in zip(starts, stops, strict=True)])
    pooled = np.maximum(responses[places, np.arange(places.shape[1])], 0)
    errors = (model.scores(pooled) - labels)[:, None]
    back = errors * model.weights * (pooled > 0)
    model.weights -= rate * ((errors * pooled / (1 + pooled.max(1, keepdims=True))).sum(0) + 1e-4 * len(labels) * model.weights)
    model.bias -= rate * errors.sum()
    for own, at, slope in zip(model.filters, np.split(places, len(WIDTHS), 1), np.split(back, len(WIDTHS), 1), strict=True):
        for k in range(len(own)):
            moved = np.clip(rate * slope[:, :, None] * own[k].T, -0.1, 0.1) / units.shape[1]
            own[k] -= np.clip(rate * slope[:, :, None] * embedded[at + k], -0.1, 0.1).sum(0).T * 0.1
            cells = units[at + k][..., None] * DIMENSIONS + np.arange(DIMENSIONS)
            moved = np.broadcast_to(moved[:, :, None], cells.shape)
            np.subtract.at(model.embeddings.reshape(-1), cells.reshape(-1), moved.reshape(-1).astype(np.float32))
    model.embeddings[0] = 0


def descend(model: TextClassifier, texts: list[str], labels: np.ndarray, rate: float) -> None:
    """One pass of stochastic gradient descent over ``texts`` and their 0/1 ``labels``."""
    for part in _stretches(texts):
        units, starts, stops = word_units(texts[part])
        for i in range(0, len(starts), STEP_TEXTS):
            own = slice(i, i + STEP_TEXTS)
            first, last = starts[i], stops[own][-1] + PADDING
            _step(model, units[first:last], starts[own] - first, stops[own] - first, labels[part][own], rate)


def count_buckets(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Number of texts that hold each bucket, by label."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for part in _stretches(texts):
        units, starts, stops = word_units(texts[part])
        owner = np.repeat(np.arange(len(starts)), stops - starts + PADDING)
        held = np.unique(owner[:, None] * BUCKETS + units)
        own = np.asarray(labels[part])[held // BUCKETS]
        for label in (0, 1):
            counts[label] += np.bincount(held[own == label] % BUCKETS, minlength=BUCKETS)
    return counts


def new_classifier(counts: np.ndarray, toxic: int, total: int, seed: int = 0, least: int = 5) -> TextClassifier:
    """An untrained classifier that knows how much more often than usual texts with a bucket are toxic.

    The first embedding dimension starts at these log odds (0 for buckets in under
    ``least`` texts), the rest at small random values.
    """
    rng = np.random.default_rng(seed)
    small = FILTERS * (sum(WIDTHS) * DIMENSIONS + len(WIDTHS)) + 1
    model = TextClassifier(rng.normal(0, 0.05, (BUCKETS + -(-small // DIMENSIONS), DIMENSIONS)).astype(np.float32))
    usual = np.clip(toxic / total if total else 0.5, 0.01, 0.99)
    share = (counts[1] + 5 * usual) / (counts.sum(0) + 5)
    odds = np.log(share / (1 - share)) - np.log(usual / (1 - usual))
    model.embeddings[:, 0] = np.where(counts.sum(0) < least, 0, odds)
    model.embeddings[0] = 0
    for own in model.filters:
        own *= 2
        own[:, 0, :] = np.abs(own[:, 0, :]) + 0.1
    model.weights[:] = 0.05
    model.bias[:] = np.log(usual / (1 - usual))
    return model


def _passes(texts: int) -> int:
    return min(MOST_PASSES, max(LEAST_PASSES, TRAINING_STEPS // max(1, texts)))


def _rate(done: int) -> float:
    return 0.05 / (1 + done)


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> float:
    """Middle of the gap between scores at which a cut gives the best F1.

    ``toxic`` of the ``total`` texts with each score are toxic; no score comes twice.
    """
    order = np.argsort(-scores)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(total[order]) + toxic.sum())
    cut = int(f1.argmax())
    below = scores[order[cut + 1]] if cut + 1 < len(hits) else 0.0
    return float(np.clip((scores[order[cut]] + below) / 2, 0.01, 0.99))


def _calibrate(model: TextClassifier, scored) -> None:
    """Shifts the bias so that ``DECISION`` cuts best over all texts, then finds each language's own best cut.

    ``scored`` counts the ``toxic`` and ``total`` texts of each ``lang`` and ``score``.
    """
    every = scored.groupby("score", as_index=False)[["toxic", "total"]].sum()
    if not 0 < every["toxic"].sum() < every["total"].sum():
        return
    logit = lambda share: float(np.log(share / (1 - share)))
    cut_of = lambda rows: logit(_best_threshold(*(rows[c].to_numpy() for c in ("score", "toxic", "total"))))
    shift = logit(DECISION) - cut_of(every)
    model.bias += shift
    for lang, own in scored.dropna(subset="lang").groupby("lang"):
        if own["toxic"].sum() >= 5:
            model.thresholds[lang] = float(np.clip(1 / (1 + np.exp(-cut_of(own) - shift)), 0.01, 0.99))


def train(texts: list[str], labels: np.ndarray, langs: list[str], seed: int = 0) -> TextClassifier:
    """Fits a classifier to ``texts`` held in memory and their 0/1 ``labels``; a fifth sets the thresholds."""
    import pandas as pd

    held = np.arange(len(texts)) % 5 == 0 if len(texts) >= 5 else np.zeros(len(texts), bool)
    fitted, own = [t for t, h in zip(texts, held, strict=True) if not h], labels[~held]
    model = new_classifier(count_buckets(fitted, own), int(own.sum()), len(own), seed)
    for done in range(_passes(len(fitted))):
        descend(model, fitted, own, _rate(done))
    scores = model.score([t for t, h in zip(texts, held, strict=True) if h])
    rows = pd.DataFrame({"lang": np.array(langs, object)[held], "score": scores, "toxic": labels[held], "total": 1})
    _calibrate(model, rows.groupby(["lang", "score"], dropna=False, as_index=False).sum())
    return model


def score_column(text: Column, model: TextClassifier) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([t or "" for t in texts.to_pylist()]), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def _labelled(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    return [t or "" for t in batch.column("text").to_pylist()], batch.column("toxic").to_numpy()


def _count_all(texts: DataFrame) -> np.ndarray:
    """``count_buckets`` of the whole table ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            counts += count_buckets(*_labelled(batch))
        bucket = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, *counts[:, bucket])], ["bucket", "clean", "toxic"])

    rows = texts.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean"), F.sum("toxic"))
    bucket, *found = (c.to_numpy() for c in rows.toArrow().columns)
    counts = np.zeros((2, BUCKETS), np.int64)
    counts[:, bucket] = found
    return counts


def _descend_all(texts: DataFrame, model: TextClassifier, rate: float) -> TextClassifier:
    """``model`` after one pass over the whole table ``texts``.

    Each task starts from ``model``; a parameter becomes the mean over the tasks that changed it.
    """
    names = [f"p{i}" for i in range(DIMENSIONS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.copy()
        for batch in batches:
            descend(own, *_labelled(batch), rate)
        row = np.flatnonzero((own.parameters != model.parameters).any(1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, *own.parameters[row].T)], ["row", *names])

    learnt = texts.mapInArrow(learn, ", ".join(["row long", *(f"{n} float" for n in names)]))
    row, *means = (c.to_numpy() for c in learnt.groupBy("row").agg(*map(F.avg, names)).toArrow().columns)
    averaged = model.copy()
    averaged.parameters[row] = np.column_stack(means)
    return averaged


def _labelled_texts(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """(text, lang, toxic, order) of all ``docs`` that ``marked`` names, in random groups and random ``order``.

    Texts are shuffled once, by ``doc_id``: that brings them to their labels and deals them out at random.
    """
    groups = docs.count() // TASK_TEXTS + 1
    order = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", "text", "lang").where("doc_id is not null").repartition(groups, "doc_id")
    joined = texts.join(marked.repartition(groups, "doc_id"), "doc_id")
    return joined.select("text", "lang", "toxic", order.alias("order")).sortWithinPartitions("order", "toxic", "lang")


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """A classifier fitted on all ``docs`` that ``labels`` marks as toxic (1) or not (0).

    Four fifths of them give counts and parameters, the others all thresholds.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    texts = stored(_labelled_texts(docs, marked), "labelled-texts")
    held = F.pmod(F.xxhash64("order"), F.lit(5)) == 0
    # Where few documents have labels, a task takes several groups.
    fitted = texts.where(~held).select("text", "toxic").coalesce(marked.count() // TASK_TEXTS + 1)
    toxic, total = fitted.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    model = new_classifier(_count_all(fitted), toxic, total)
    for done in range(_passes(total) if total else 0):
        model = _descend_all(fitted, model, _rate(done))
    scored = texts.where(held).select("lang", "toxic", F.round(score_column(F.col("text"), model), 4).alias("score"))
    _calibrate(model, scored.groupBy("lang", "score").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("total")).toPandas())
    return model


def score_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``docs`` with ``score`` and ``toxic_for_lang``: whether it reaches the threshold of the document's language.

    Languages without a threshold of their own use ``DECISION``. Scores depend on
    the text alone. Null and empty texts get the score of a text without words.
    """
    cut = F.lit(DECISION)
    for lang, value in model.thresholds.items():
        cut = F.when(F.col("lang") == lang, value).otherwise(cut)
    return docs.withColumn("score", score_column(F.col("text"), model)).withColumn("toxic_for_lang", F.col("score") >= cut)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, data_dir, "documents")
    model = fit_on_labels(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    return score_documents(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
        "toxic_for_lang",
    )
