"""Token-id files: documents as integer arrays in ORC, in ascending ``doc_id`` order.

ORC stores integers run-length encoded in stripes, with row indexes and Bloom
filters on ``doc_id``. Spark reads stripes in parallel and skips those whose
statistics rule out the wanted documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickflow.llm.common import table
from clickflow.session import new_run_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_TEXT = 2
# Encoded word parts remembered by each Python worker; a full memory starts afresh.
CACHED_PARTS = 800_000
# Parts that the tokenizer gets as one text.
PARTS_AT_ONCE = 1_000
# Bytes of text that are encoded at a time.
STRETCH_BYTES = 8 << 20

# The vocabulary's word parts, in letters whose classes no Unicode version changes, and the end of a line.
PART = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
LATIN = range(1, 0x250)
WORD_END = "</w>"
# Number of the part that ends a line; it has no ids.
LINE_END = 0


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _joined(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Lists that each hold the elements of successive ``lists``, from one of ``offsets`` to the next."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WordEncoder:
    """Encodes many texts at a time, each different word once, and remembers the ids of word parts.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words in a row. Words that differ in capitals or punctuation
    share parts, and only new parts are handed to the tokenizer.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(vocabulary)
        # The same vocabulary for parts that are normalised and split already.
        self.part_tokenizer = Tokenizer.from_file(vocabulary)
        self.part_tokenizer.normalizer = normalizers.Sequence([])
        apart = pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(list(apart))
        pieces = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(pieces.values()) + 1, bool)
        self.ends_part[[i for piece, i in pieces.items() if piece.endswith(WORD_END)]] = True
        # Latin letters are normalised one by one. Words with others go to the tokenizer whole, as do
        # those with strings that it finds before it normalises a text.
        self.normal = {c: self.tokenizer.normalizer.normalize_str(chr(c)) for c in LATIN if c != ord("\n")}
        special = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([f"[^{chr(LATIN[0])}-{chr(LATIN[-1])}]", *special]))
        self._forget()

    def _forget(self) -> None:
        self.numbers = {"\n": LINE_END}
        self.ids = pa.array([[]], pa.list_(pa.int32()))

    def _remember(self, parts: list[str], ids: np.ndarray, stops: np.ndarray) -> None:
        self.numbers.update(zip(parts, range(len(self.ids), len(self.ids) + len(parts)), strict=True))
        offsets = np.concatenate([[0], stops]).astype(np.int32)
        self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))])

    def _learn_whole(self, texts: list[str]) -> None:
        ids = [item.ids for item in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._remember(texts, np.fromiter(chain.from_iterable(ids), np.int32), np.cumsum([len(x) for x in ids]))

    def _learn_parts(self, parts: list[str]) -> None:
        texts = [" ".join(parts[i : i + PARTS_AT_ONCE]) for i in range(0, len(parts), PARTS_AT_ONCE)]
        encoded = self.part_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(item.ids for item in encoded), np.int32)
        stops = np.flatnonzero(self.ends_part[ids]) + 1
        if len(stops) == len(parts):
            self._remember(parts, ids, stops)
        else:  # a vocabulary that does not mark where parts end
            self._learn_whole(parts)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Ids of each of ``words``, which hold no white space."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"\n")[0].as_py().decode("utf-8", "replace")
        whole = {}
        if self.whole.search(lines):
            texts = lines.split("\n")
            whole = {i: text for i, text in enumerate(texts) if self.whole.search(text)}
            lines = "\n".join("" if i in whole else text for i, text in enumerate(texts))
        parts = PART.findall(lines.translate(self.normal) + "\n" * (len(words) > 0))
        if len(self.numbers) > CACHED_PARTS:
            self._forget()
        if new := list(set(parts).difference(self.numbers)):
            self._learn_parts(new)
        if new := list(set(whole.values()).difference(self.numbers)):
            self._learn_whole(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, parts), np.int32, len(parts))
        if whole:
            places = np.flatnonzero(numbers == LINE_END)[list(whole)]
            numbers = np.insert(numbers, places, [self.numbers[text] for text in whole.values()])
        stops = np.flatnonzero(numbers == LINE_END) + 1
        return _joined(self.ids.take(pa.array(numbers)), pa.array(np.concatenate([[0], stops])))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each of ``texts`` (UTF-8 without nulls), followed by ``end_id``."""
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        found = words.flatten().view(pa.binary()).dictionary_encode()
        ids = _joined(self._word_ids(found.dictionary).take(found.indices), words.offsets)
        offsets = ids.offsets.to_numpy()
        values = np.insert(ids.values.to_numpy()[: offsets[-1]], offsets[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(offsets + np.arange(len(offsets), dtype=np.int32)), pa.array(values))


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this worker process, which keeps the parts that it remembers."""
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_TEXT) -> None:
    """Writes (doc_id, ids) to ORC files under ``path``, ordered by ``doc_id`` within and across files.

    Null text counts as empty and gives just ``end_id``. Rows that share a
    ``doc_id`` are written in the order of their text; rows without one come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), b"")
            stretch = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // STRETCH_BYTES
            for first, stop in pairwise([0, *(np.flatnonzero(np.diff(stretch)) + 1), len(texts)]):
                ids = encoder.encode(texts[first:stop], end_id)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:stop], ids], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokens = ordered.mapInArrow(encode, "doc_id long, ids array<int>")
    (
        tokens.write.option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.compress", "ZSTD")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of stored token files. Filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


@F.pandas_udf(LongType())
def _crc32(ids):
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def with_start(counts: DataFrame, size: Column) -> DataFrame:
    """``counts`` with ``start``: the running sum of ``size`` over rows before each, in ``doc_id`` order.

    ``counts`` names each row's ``file``; files hold successive ranges of ``doc_id``.
    Rows are summed within their file, and only the files' totals in one place.
    """
    files = counts.groupBy("file").agg(F.sum(size).alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("file").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("local", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    return local.join(files, "file").withColumn("start", F.col("base") + F.col("local"))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and checksum of every document in the token files under ``path``."""
    # The scan names each row's file: a task reads several files, and input_file_name() gives
    # the one being read when it is called, which beside a Python function is often a later one.
    counts = read_token_files(spark, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _crc32("ids").alias("ids_crc32"),
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("row"),
    )
    return with_start(counts, F.col("n_tokens")).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Position, length and checksum of every document in newly written token files."""
    path = new_run_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, vocabulary or default_vocabulary())
    return token_positions(spark, path)
