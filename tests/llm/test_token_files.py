from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickflow.llm import token_files
from clickflow.llm.token_files import (
    WordEncoder,
    default_vocabulary,
    document_tokens,
    read_token_files,
    token_positions,
    write_token_files,
)
from clickflow.session import new_run_dir


def plain(rows):
    tokenizer, start = Tokenizer.from_file(default_vocabulary()), 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_documents_match_the_tokenizer(spark, data_root, size):
    rows = spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_tokens(spark, f"{data_root}/{size}").collect())) == list(plain(rows))


def test_positions_hold_where_a_task_reads_several_files(spark):
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "2",
        "spark.sql.files.openCostInBytes": "0",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        path = new_run_dir(spark, "tokens")
        # Long and short files alternate, so that neither task reads neighbouring ones only.
        docs = spark.range(6_000).selectExpr("id as doc_id", "if(id div 500 % 2 = 0, sha2(string(id), 256), 'It is') as text")
        write_token_files(docs, path, default_vocabulary())
        stored = read_token_files(spark, path)
        assert len(stored.inputFiles()) >= 10 and stored.rdd.getNumPartitions() <= 3
        rows = sorted(token_positions(spark, path).collect())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    sizes = [r["n_tokens"] for r in rows]
    assert [r["doc_id"] for r in rows] == list(range(6_000))
    assert [r["start"] for r in rows] == [0, *np.cumsum(sizes)[:-1].tolist()]


def test_odd_texts_round_trip_and_filters_reach_the_files(spark):
    texts = ["It's  A B c <|endoftext|> É", "", None, " \n ", "x" * 50_000, "\U0001f600\x00 ok", "It's"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = new_run_dir(spark, "tokens")
    write_token_files(docs, path, default_vocabulary())
    tokenizer = Tokenizer.from_file(default_vocabulary())
    found = {r["doc_id"]: r["ids"] for r in read_token_files(spark, path).collect()}
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    one = read_token_files(spark, path).where("doc_id = 4")
    assert "EqualTo(doc_id,4)" in one._jdf.queryExecution().toString() and one.count() == 1


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **settings):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **settings)

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)


def test_new_words_reach_the_tokenizer_many_at_a_time():
    encoder = WordEncoder(default_vocabulary())
    counters = []
    for name in [n for n, value in vars(encoder).items() if isinstance(value, Tokenizer)]:
        counters.append(Counting(getattr(encoder, name)))
        setattr(encoder, name, counters[-1])
    letters = "abcdefghij"
    words = ["".join(letters[int(d)] for d in f"{i:05}") for i in range(20_000)]
    found = encoder.encode(pa.array([" ".join(words).encode()], pa.binary()), 2).to_pylist()
    assert found == [[*Tokenizer.from_file(default_vocabulary()).encode(" ".join(words)).ids, 2]]
    assert 0 < sum(c.texts for c in counters) <= 200


@pytest.mark.parametrize("cached", [token_files.CACHED_PARTS, 0])
def test_every_character_is_encoded_as_by_the_tokenizer(monkeypatch, cached):
    monkeypatch.setattr(token_files, "CACHED_PARTS", cached)
    texts = [f"A{chr(c)}b {chr(c)} {chr(c)}{chr(c)} 1{chr(c)}'S don't!'s" for c in range(0x3100)]
    texts += ["", " ", "x<|endoftext|>y", "</w> a</w>b", "\u0130ST \u03a3A\u03a3 e\u0301 \u65e5\u672c"]
    encoder, tokenizer = WordEncoder(default_vocabulary()), Tokenizer.from_file(default_vocabulary())
    for part in (texts[:9_000], texts[5_000:], [""], []):
        found = encoder.encode(pa.array([t.encode() for t in part], pa.binary()), 2).to_pylist()
        assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in part]


def test_long_texts_stay_with_their_documents(spark):
    docs = spark.range(5).selectExpr("id as doc_id", "repeat('ab cd ', int(if(id = 3, 0, 1000000 + id))) as text").coalesce(1)
    path = new_run_dir(spark, "tokens")
    write_token_files(docs, path, default_vocabulary())
    each = len(Tokenizer.from_file(default_vocabulary()).encode("ab cd").ids)
    found = {r["doc_id"]: r["n_tokens"] for r in token_positions(spark, path).collect()}
    assert found == {i: 1 + each * (0 if i == 3 else 1_000_000 + i) for i in range(5)}


def test_files_hold_bloom_filters_on_ids(spark, data_root):
    from pyarrow import orc

    path = new_run_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), path, default_vocabulary())
    name = next(n for n in os.listdir(path.removeprefix("file://")) if n.endswith(".orc"))
    file = orc.ORCFile(f"{path.removeprefix('file://')}/{name}")
    assert file.nstripes >= 1 and file.row_index_stride == 1000


def test_empty_table(spark):
    path = new_run_dir(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, default_vocabulary())
    assert read_token_files(spark, path).count() == 0
