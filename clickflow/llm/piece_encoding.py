"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Pieces are built by merging neighbours, best merge first. Each merge that comes
up is skipped with a given probability, decided by a hash of the seed, the text,
the word's position in it and the merge's place in the word. A word that occurs
again is thus segmented anew. The same text and seed always give the same pieces,
other seeds give other segmentations, and all of them decode to the text.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
DROPOUT = 0.1
# Words remembered with the pieces and merges they have when no merge is skipped.
CACHED_WORDS = 100_000

# Words merged in step, the length from which a word is merged alone, and the text split at a time.
STEP_WORDS = 4_000
LONG_WORD = 200
STRETCH_CHARS = 1_000_000

# No piece joins a line break to anything, or a space to what stands before it.
SEGMENT = re.compile(r" *[^ \n]+| +|\n")
CODE_POINTS = 0x110000
MASK = (1 << 64) - 1
NO_MERGE = np.iinfo(np.int32).max


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def keyed_hash(key, value):
    """32 mixed bits of each ``key`` and ``value``."""
    with np.errstate(over="ignore"):
        mixed = (np.uint64(key) ^ np.asarray(value).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)


class Lists:
    """Numbered lists of integers, held one after another."""

    def __init__(self, kind):
        self.values, self.lengths = np.empty(0, kind), np.empty(0, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = np.append(self.values, values.astype(self.values.dtype))
        self.lengths = np.append(self.lengths, lengths)

    def take(self, numbers: np.ndarray, more: Lists | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Values of the lists ``numbers`` in a row, and their lengths; those of ``more`` are numbered on."""
        values, lengths = self.values, self.lengths
        if more is not None:
            values, lengths = np.append(values, more.values), np.append(lengths, more.lengths)
        starts, own = (np.cumsum(lengths) - lengths)[numbers], lengths[numbers]
        places = np.repeat(starts - (np.cumsum(own) - own), own) + np.arange(own.sum())
        return values[places], own


class PieceEncoder:
    """Encodes and decodes with the pieces and merge scores of a SentencePiece BPE model.

    A symbol is a piece id or, for a character that is no piece, its code point
    plus the number of pieces.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.bytes = np.zeros(256, np.int32)
        self.texts = [b""] * self.size
        ids = {}
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                ids[piece] = i
                self.texts[i] = piece.replace(SPACE, " ").encode()
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the model has pieces that cross words; texts cannot be encoded word by word")
        self.characters = np.arange(CODE_POINTS, dtype=np.int64) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        symbol = lambda part: int(self.characters[ord(part)]) if len(part) == 1 else ids.get(part)
        merges = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[left * (self.size + CODE_POINTS) + right] = (i, -model.get_score(i))
        # Spaces are written as space marks; a mark that a text itself holds merges with nothing.
        self.characters[ord(" ")] = self.characters[ord(SPACE)]
        self.characters[ord(SPACE)] = self.size + ord(SPACE)
        self.merges = merges
        pairs = sorted(merges)
        self.pairs = np.array([*pairs, np.iinfo(np.int64).max])
        ranks = {cost: i for i, cost in enumerate(sorted({cost for _, cost in merges.values()}))}
        self.ranks = np.array([*(ranks[merges[p][1]] for p in pairs), NO_MERGE], np.int32)
        self.merged = np.array([*(merges[p][0] for p in pairs), 0], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Starts the memory of words: their numbers, and the ids and merges of each number without skips."""
        self.known: dict[str, int] = {}
        self.known_ids, self.known_merges = Lists(np.int32), Lists(np.uint32)

    def _proposals(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank by cost of the merge of each pair of symbols, and the piece that it makes."""
        pair = np.where((left >= 0) & (right >= 0), left * (self.size + CODE_POINTS) + right, -1)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE), self.merged[at]

    def merge(
        self, words: list[str], keys: np.ndarray, dropout: float, merges: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words in a row, and their number in each. A word's key decides on its skips.

        All words merge in step, each by its own agenda. ``merges``, if given,
        receives (numbers of words, their merges) of every step.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # One row per word, with an empty place at each end. A merged pair stays in the place of its left part.
        width = int(lengths.max()) + 2
        parts = np.full((len(words), width), -1, np.int64)
        places = np.arange(width)
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        parts[(places > 0) & (places <= lengths[:, None])] = self.characters[points]
        ranks = np.full(parts.shape, NO_MERGE, np.int32)
        pieces = np.zeros(parts.shape, np.int32)
        ranks[:, :-1], pieces[:, :-1] = self._proposals(parts[:, :-1], parts[:, 1:])
        by_word, parts, ranks, pieces = ranks, parts.ravel(), ranks.ravel(), pieces.ravel()
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
        rows = np.arange(len(words))
        while len(rows):
            best = by_word[rows].argmin(1)
            at = rows * width + best
            going = ranks[at] != NO_MERGE
            rows, best, at = rows[going], best[going], at[going]
            piece = pieces[at].astype(np.int64)
            merge = (best - 1) << 16 ^ piece
            own = rows
            if dropout:
                skipped = keyed_hash(keys[rows], merge) < int(dropout * (1 << 32))
                ranks[at[skipped]] = NO_MERGE
                own, at, piece, merge = own[~skipped], at[~skipped], piece[~skipped], merge[~skipped]
            if merges is not None:
                merges.append((own, merge))
            right = after[at]
            following, preceding = after[right], before[at]
            parts[at], parts[right] = piece, -1
            after[at], before[following] = following, at
            ranks[right] = NO_MERGE
            ranks[at], pieces[at] = self._proposals(piece, parts[following])
            ranks[preceding], pieces[preceding] = self._proposals(parts[preceding], piece)
        left = parts >= 0
        return parts[left], left.reshape(-1, width).sum(1)

    def merge_long(self, word: str, key: int, dropout: float) -> np.ndarray:
        """What ``merge`` gives for one word, in time that grows little faster than its length."""
        symbols = [*self.characters[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")].tolist(), -1]
        before, after = list(range(-1, len(word))), list(range(1, len(word) + 2))
        agenda: list[tuple] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and (merge := self.merges.get(symbols[left] * (self.size + CODE_POINTS) + symbols[right])):
                heapq.heappush(agenda, (merge[1], left, right, merge[0], symbols[left], symbols[right]))

        for i in range(len(word) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, piece, *pair = heapq.heappop(agenda)
            if after[left] != right or [symbols[left], symbols[right]] != pair:
                continue  # one of the two has merged with another neighbour since
            if dropout and keyed_hash(key, left << 16 ^ piece) < int(dropout * (1 << 32)):
                continue
            symbols[left], symbols[right] = piece, -1
            after[left] = after[right]
            before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return np.array([s for s in symbols if s >= 0])

    def _ids(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words' ``symbols``, with characters that are no pieces spelt as bytes."""
        spelt = np.flatnonzero(symbols >= self.size)
        if not len(spelt):
            return symbols, lengths
        letters = [self.bytes[[*chr(s - self.size).encode()]] for s in symbols[spelt].tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[spelt] = [*map(len, letters)]
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(symbols >= self.size, sizes)] = np.concatenate(letters)
        word = np.repeat(np.arange(len(lengths)), lengths)
        return ids, np.bincount(word, sizes, len(lengths)).astype(np.int64)

    def _alike(self, words: list[str]) -> Iterator[np.ndarray]:
        """Numbers of ``words`` in groups of similar length, which merge together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        lengths, start = lengths[order], 0
        while start < len(words):
            end = min(int(np.searchsorted(lengths, lengths[start] * 5 // 4, "right")), start + STEP_WORDS)
            yield order[start:end]
            start = end

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of new ``words`` without skips, and the merges that lead to them."""
        for group in self._alike(words):
            own, steps = [words[i] for i in group.tolist()], [(np.empty(0, np.int64),) * 2]
            ids, lengths = self._ids(*self.merge(own, np.zeros(len(own), np.uint64), 0.0, steps))
            rows, merges = map(np.concatenate, zip(*steps, strict=True))
            self.known.update(zip(own, range(len(self.known), len(self.known) + len(own)), strict=True))
            self.known_ids.add(ids, lengths)
            self.known_merges.add(merges[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(own)))

    def _encode_words(self, words: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and their number in each. A word's key decides on its skips."""
        different = set(words)
        new = [w for w in different if w not in self.known and len(w) <= LONG_WORD]
        if len(self.known) + len(new) > CACHED_WORDS:
            self._forget()
            new = [w for w in different if len(w) <= LONG_WORD]
        self._learn(new)
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        long = np.flatnonzero(numbers < 0)
        changed = np.empty(0, np.int64)
        if dropout:
            # A word keeps its remembered ids if none of the merges that lead to them is skipped here.
            short = np.flatnonzero(numbers >= 0)
            merges, lengths = self.known_merges.take(numbers[short])
            word = np.repeat(short, lengths)
            changed = np.unique(word[keyed_hash(keys[word], merges) < int(dropout * (1 << 32))])
        own = Lists(np.int32)
        order = [long]
        for i in long.tolist():
            symbols = self.merge_long(words[i], int(keys[i]), dropout)
            own.add(*self._ids(symbols, np.array([len(symbols)])))
        for group in self._alike([words[i] for i in changed.tolist()]):
            group = changed[group]
            own.add(*self._ids(*self.merge([words[i] for i in group.tolist()], keys[group], dropout)))
            order.append(group)
        order = np.concatenate(order)
        numbers[order] = len(self.known) + np.arange(len(order))
        return self.known_ids.take(numbers, own)

    def encode(self, texts: list[str], seed: int = 0, dropout: float = DROPOUT) -> list[np.ndarray]:
        """Ids of each text."""
        found: list[np.ndarray] = []
        start = 0
        while start < len(texts):
            # A stretch of texts at a time, so that their split words stay small beside the texts.
            words, keys, ends, chars = [], [], [0], 0
            while start < len(texts) and chars < STRETCH_CHARS:
                text = texts[start]
                words += SEGMENT.findall(f" {text}") if text else []
                own = int(keyed_hash(seed & MASK, zlib.crc32(text.encode()))) << 32
                keys.append(keyed_hash(own, np.arange(len(words) - ends[-1])) << np.uint64(32))
                ends.append(len(words))
                chars += len(text)
                start += 1
            ids, lengths = self._encode_words(words, np.concatenate(keys), dropout)
            stops = np.append(0, np.cumsum(lengths))[ends].tolist()
            found += [ids[a:b] for a, b in pairwise(stops)]
        return found

    def decode(self, ids: list[int]) -> str:
        """The encoded text: the pieces in a row, without the space put before the first word."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of this worker process, which keeps the words that it remembers."""
    return PieceEncoder(model_file)


def encode_column(text: Column, model_file: str, seed: int = 0, dropout: float = DROPOUT) -> Column:
    """Piece ids of each whole text, and whether they decode to it. Null counts as empty and has no pieces."""
    kind = pa.struct([("pieces", pa.list_(pa.int32())), ("lossless", pa.bool_())])

    def encode(texts: pa.Array) -> pa.Array:
        pieces = encoder(model_file)
        whole = [text or "" for text in texts.to_pylist()]
        found = pieces.encode(whole, seed, dropout)
        same = [pieces.decode(ids.tolist()) == text for ids, text in zip(found, whole, strict=True)]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *found])))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], fields=list(kind))

    return F.arrow_udf(encode, "struct<pieces:array<int>,lossless:boolean>").asNondeterministic()(text)


def decode_column(pieces: Column, model_file: str) -> Column:
    """The text of each list of piece ids; null stays null."""

    def decode(lists: pa.Array) -> pa.Array:
        own = encoder(model_file)
        return pa.array([None if ids is None else own.decode(ids) for ids in lists.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(pieces)


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """``docs`` with ``pieces``, ``n_pieces`` and ``lossless``; columns of these names are replaced."""
    names = ("pieces", "n_pieces", "lossless")
    encoded = docs.drop(*names).withColumn("pieces", encode_column(F.col("text"), model_file, seed, dropout))
    return encoded.withColumns({
        "pieces": F.col("pieces.pieces"),
        "n_pieces": F.size("pieces.pieces").cast("long"),
        "lossless": F.col("pieces.lossless"),
    })


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document under merge-dropout, checked by decoding them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, model_file or default_model()).drop("text")
