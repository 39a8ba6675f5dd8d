from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import piece_encoding as pe

TEXTS = ["Hello world", "", " two  blanks ", "a\nb\n\n", "Straße ▁ 漢字 😀 \x00\t", "internationalisation " * 50, "x" * 3_000]


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.9, 1.0])
def test_texts_decode_to_themselves(dropout):
    encoder = pe.PieceEncoder(pe.default_model())
    assert [encoder.decode(ids.tolist()) for ids in encoder.encode(TEXTS, 5, dropout)] == TEXTS


def test_without_dropout_pieces_are_the_models_own():
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pe.default_model())
    texts = ["Hello world", "The quick brown fox, jumping over 12 lazy dogs."]
    assert [ids.tolist() for ids in pe.PieceEncoder(pe.default_model()).encode(texts, 0, 0.0)] == model.encode(texts)


def test_long_words_merge_alike_alone_and_in_step():
    encoder = pe.PieceEncoder(pe.default_model())
    word = " internationalisation" + "antidisestablishment" * 5
    assert encoder.merge([word], np.array([7 << 32], np.uint64), 0.3)[0].tolist() == encoder.merge_long(word, 7 << 32, 0.3).tolist()


def test_every_occurrence_of_a_word_is_segmented_on_its_own():
    encoder = pe.PieceEncoder(pe.default_model())
    word = " internationalisation"
    ways = set()
    for text in ("a" + word * 400, "b" + word * 400):
        pieces = [encoder.texts[i].decode() for i in encoder.encode([text], 0, 0.1)[0]]
        own = "|".join(pieces).replace("| ", "\n ").split("\n")[1:]
        assert len(set(own)) > 20
        ways.add(tuple(own))
    assert len(ways) == 2


def test_remembered_words_do_not_change_the_pieces():
    encoder = pe.PieceEncoder(pe.default_model())
    words = [" merging", " words", " internationalisation", "\n", " x"] * 300
    keys = pe.keyed_hash(3 << 32, np.arange(len(words))) << np.uint64(32)
    symbols = [encoder.merge_long(w, int(k), 0.1) for w, k in zip(words, keys, strict=True)]
    alone = [encoder._ids(s, np.array([len(s)]))[0].tolist() for s in symbols]
    ids, lengths = encoder._encode_words(words, keys, 0.1)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == alone


def test_words_are_encoded_alike_when_the_memory_starts_afresh(monkeypatch, spark, sf001):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    whole = pe.PieceEncoder(pe.default_model()).encode(texts, 1)
    monkeypatch.setattr(pe, "CACHED_WORDS", 500)
    monkeypatch.setattr(pe, "STRETCH_CHARS", 5_000)
    found = pe.PieceEncoder(pe.default_model()).encode(texts, 1)
    assert all(np.array_equal(a, b) for a, b in zip(whole, found, strict=True))


def test_seeds_vary_and_repeat(spark):
    rows = spark.createDataFrame([(1, TEXTS[5], 0), (2, None, 0), (2, None, 0)], "doc_id long, text string, pieces int")
    first, again, other = (pe.encode_documents(rows, pe.default_model(), s, 0.5).orderBy("doc_id").collect() for s in (1, 1, 2))
    assert first == again and first[0]["pieces"] != other[0]["pieces"]
    assert [r["n_pieces"] for r in first[1:]] == [0, 0] and all(r["lossless"] for r in first)
    decoded = pe.encode_documents(rows, pe.default_model()).select(pe.decode_column(F.col("pieces"), pe.default_model()).alias("t"))
    assert sorted(r["t"] for r in decoded.collect()) == ["", "", TEXTS[5]]
