"""Byte-level BPE encoding and decoding with the vocabulary of a tokenizer file.

Merging works on a pair occurrence index. All words of an Arrow batch that the
task has not met yet are laid out as one list of symbols; every adjacent pair
that has a rank is mapped to all positions where it occurs; the active ranks
are then applied in ascending order, and each merge updates the lists of the
neighbouring pairs only. Encoded words are remembered, so a word is merged once
per Python worker as long as the memory of bounded size holds it.

Null and empty texts give no tokens and decode to the empty text. Repeated rows
are encoded each on their own.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ordermart.llm.workers import map_arrow

#: Characters that every Unicode version classes alike: scripts of Europe, common punctuation, kana and common ideographs.
SETTLED = [*range(0x558), *range(0x2010, 0x205F), *range(0x3040, 0x3100), *range(0x4E00, 0xA000)]


def settled_class(kind: str) -> str:
    """The settled characters of a Unicode class, as ranges for a character set of re."""
    found = [c for c in SETTLED if regex.match(kind, chr(c))]
    starts = [c for c, last in zip(found, [-2, *found]) if c != last + 1]
    ends = [c for c, following in zip(found, [*found[1:], -2]) if c != following - 1]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(starts, ends))


def word_pattern() -> re.Pattern:
    """How the byte-level scheme cuts a text into words before merging, for texts of settled characters."""
    letter, number, space = settled_class(r"\p{L}"), settled_class(r"\p{N}"), settled_class(r"\s")
    return re.compile(
        rf" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


WORDS = word_pattern()
#: Texts with other characters are cut by the tokenizer's own splitter.
UNSETTLED = re.compile("[^" + settled_class(r"(?s:.)") + "]")
#: Texts are encoded together up to this many characters, which bounds the memory for their words.
TOGETHER = 2_000_000
#: Words remembered per Python worker; beyond that the memory starts afresh.
REMEMBERED = 500_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped back to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices values[start : start + size], one after another."""
    shift = starts - np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class Pieces:
    """Byte strings by token id, joined without a Python step per token."""

    def __init__(self, pieces: dict[int, bytes]):
        by_id = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.sizes = np.array([len(x) for x in by_id])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.starts[ids], self.sizes[ids]).tobytes() if len(ids) else b""


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PairIndexBpe:
    """Encoder and decoder of one byte-level BPE tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without a prefix space or a normalizer is supported")
        vocab: dict[str, int] = model["vocab"]
        letters = byte_letters()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: Left, right and merged id of each rank.
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.width = max(vocab.values()) + 1
        codes = np.array([a * self.width + b for a, b, _ in self.rules], np.int64)
        self.code_ranks = np.argsort(codes)
        self.codes = codes[self.code_ranks]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        added = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.pieces = Pieces({i: bytes(letters[c] for c in t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.added.items()})
        self.json, self.splitter = tokenizer_json, None
        self.forget()

    def forget(self) -> None:
        """Start the memory of encoded words afresh: only added tokens are known."""
        self.numbers = WordNumbers({t: i for i, t in enumerate(self.added)})
        self.tokens = np.array([*self.added.values()], np.int64)
        self.starts, self.sizes = np.arange(len(self.added)), np.ones(len(self.added), np.int64)

    def words(self, text: str) -> list[str]:
        """The words and added tokens of a text."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return self.plain_words(text)
        cut = self.added_pattern.split(text)
        return list(chain.from_iterable([part] if i % 2 else self.plain_words(part) for i, part in enumerate(cut)))

    def plain_words(self, text: str) -> list[str]:
        if not UNSETTLED.search(text):
            return WORDS.findall(text)
        if self.splitter is None:
            from tokenizers import Tokenizer

            self.splitter = Tokenizer.from_str(self.json).pre_tokenizer
        return [text[start:end] for start, end in dict.fromkeys(span for _, span in self.splitter.pre_tokenize_str(text))]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or -1 where the pair never merges."""
        codes = left * self.width + right
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where((self.codes[at] == codes) & (left >= 0) & (right >= 0), self.code_ranks[at], -1)

    def merge_all(self, words: list[str]) -> None:
        """Encode new words together through the pair occurrence index and remember their tokens."""
        joined = "\n".join(["", *words, ""]).encode()  # no pair reaches over the line feed around each word
        lengths = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        ends = np.concatenate([[0], np.cumsum(lengths + 1)])
        symbols = self.byte_ids[np.frombuffer(joined, np.uint8)]
        symbols[ends] = -1
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray, ranks: np.ndarray) -> None:
            """Add positions to the lists of their pairs."""
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for rank, start, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank in places:
                    places[rank].append(at[start:end])
                else:
                    places[rank] = [at[start:end]]
                    heapq.heappush(active, rank)

        index(np.arange(len(symbols) - 1), self.ranks_of(symbols[:-1], symbols[1:]))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.rules[rank]
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[symbols[at] == left]
            at = at[symbols[after[at]] == right]  # an earlier merge may have used either symbol
            if left == right and len(at) > 1:  # of overlapping pairs, the first from the left merges
                free, chosen = -1, []
                for i, j in zip(at.tolist(), after[at].tolist()):
                    if i != free:
                        chosen.append(i)
                        free = j
                at = np.array(chosen)
            if not len(at):
                continue
            gone = after[at]
            follow = after[gone]
            symbols[at], symbols[gone] = merged, -2
            after[at], before[follow] = follow, at
            ahead = before[at]
            at, left_of = np.concatenate([ahead, at]), np.concatenate([symbols[ahead], symbols[at]])
            index(at, self.ranks_of(left_of, symbols[after[at]]))
        kept = symbols >= 0
        cuts = np.cumsum(kept)[ends]
        self.starts = np.concatenate([self.starts, len(self.tokens) + cuts[:-1]])
        self.sizes = np.concatenate([self.sizes, np.diff(cuts)])
        self.tokens = np.concatenate([self.tokens, symbols[kept]])

    def encode_batch(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order; null counts as empty."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self.words(text) if text else [])
            chars += len(text or "")
            if chars > TOGETHER:
                yield from self.encode_words(waiting)
                waiting, chars = [], 0
        yield from self.encode_words(waiting)

    def encode_words(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        if len(self.numbers) > known:
            self.merge_all(list(islice(self.numbers, known, None)))
        ids = gather(self.tokens, self.starts[numbers], self.sizes[numbers])
        word_ends = np.cumsum([0, *map(len, texts)])
        token_ends = np.concatenate([[0], np.cumsum(self.sizes[numbers])])[word_ends].tolist()
        return (ids[start:end] for start, end in zip(token_ends, token_ends[1:]))

    def decode(self, ids: np.ndarray) -> str:
        return self.pieces.join(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def bpe_of(tokenizer_json: str) -> PairIndexBpe:
    """One encoder per Python worker and tokenizer, so its remembered words serve later tasks."""
    return PairIndexBpe(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_column(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    """The schema with the named column added at the end, in place of one of that name."""
    return T.StructType([f for f in schema.fields if f.name != name] + [T.StructField(name, kind)])


def put(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    keep = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), values], names=[*keep, name])


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """All columns of docs and the token ids of the text (array of int; empty for null or empty texts).

    A column that already has the name of the ids column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))  # a vocabulary file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(shared.value)
        for batch in batches:
            encoded = pa.array(bpe.encode_batch(batch.column(text).to_pylist()), pa.list_(pa.int32()), size=batch.num_rows)
            yield put(batch, ids, encoded)

    return map_arrow(docs, run, with_column(docs.schema, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """All columns of docs and the text that the token ids stand for (empty for null or no ids).

    Ids that end within a character give U+FFFD there. A column that already has the name of the text column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))  # a vocabulary file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(shared.value)
        for batch in batches:
            decoded = [bpe.decode(np.array(row or [], np.int64)) for row in batch.column(ids).to_pylist()]
            yield put(batch, text, pa.array(decoded, pa.string()))

    return map_arrow(docs, run, with_column(docs.schema, text, T.StringType()))
