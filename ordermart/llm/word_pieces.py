"""SentencePiece encoding and decoding with a BPE model, one segmentation per distinct word.

No piece of such a model reaches from the end of a word over the white-space
marker into the next, so a text can be cut before each run of markers (and where
letters end, if no piece reaches over that either) and its chunks be segmented
on their own. The distinct chunks of a task form a table:
each is segmented once, and a text's ids are joined from the table by the
position of its chunks. The table starts afresh when it exceeds a fixed size, so
memory stays bounded whatever the vocabulary of the texts.

Null and empty texts give no ids and decode to the empty text. Characters
without a piece become their UTF-8 bytes. Repeated rows are encoded each on
their own; a text without any space is one chunk, segmented in n log n steps.
A column that already has the name of the result is replaced.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ordermart.llm.bpe import Pieces, WordNumbers, gather, put, with_column
from ordermart.llm.workers import map_arrow

MARKER = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
#: Ways to cut a text, its markers written as spaces: before each run of markers, and if the model allows it also where Latin letters begin or end.
CUTS = (re.compile(rf" *[{LATIN}]+| *[^ {LATIN}]+| +"), re.compile(" +[^ ]*|[^ ]+"))
#: Texts are encoded together up to this many characters.
TOGETHER = 2_000_000
#: Chunks and their characters held by the table of a Python worker.
MOST_CHUNKS, MOST_CHARS = 500_000, 20_000_000
#: Longer chunks are merged with a heap.
LONG_WORD = 60
NEVER = float("inf")


def replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", replace_each_byte)


class WordPieces:
    """Encoder and decoder of one SentencePiece BPE model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        if source.normalize(" ﬁ  x ") != "▁▁ﬁ▁▁x▁" or any(source.is_unused(i) for i in ids):
            raise ValueError("only models that add a marker in front and change nothing else are supported")
        names = [source.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        self.ids = {names[i].replace(MARKER, " "): i for i in plain}
        self.cut = next((cut for cut in CUTS if all(map(cut.fullmatch, self.ids))), None)
        if self.cut is None:
            raise ValueError("the model has pieces that reach over a white-space marker into the next word")
        #: Order in which pieces are merged: the best score first.
        self.order = {piece: -source.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if source.is_byte(i)}
        self.unknown = source.unk_id()
        spoken = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.pieces = Pieces({i: b"" for i in ids} | spoken | {self.unknown: " ⁇ ".encode()})
        self.silent = np.array([source.is_control(i) for i in ids])
        self.marked = np.array([i in spoken and i not in self.byte_ids.values() and spoken[i][:1] == b" " for i in ids])
        self.forget()

    def forget(self) -> None:
        """Start the table of segmented chunks afresh."""
        self.numbers = WordNumbers()
        self.tokens, self.starts, self.sizes, self.chars = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), 0

    def segment(self, chunk: str) -> list[int]:
        """Ids of one chunk: of all adjacent pairs that form a piece, the best merges first, then the leftmost."""
        symbols = self.merge_word(chunk) if len(chunk) <= LONG_WORD else self.merge_long(chunk)
        try:
            return [self.ids[symbol] for symbol in symbols]
        except KeyError:  # characters without a piece
            spelled = ([self.ids[x]] if x in self.ids else [self.byte_ids.get(b, self.unknown) for b in x.encode()] for x in symbols)
            return list(chain.from_iterable(spelled))

    def merge_word(self, chunk: str) -> list[str]:
        symbols = list(chunk)
        look_up = self.order.get
        orders = [look_up(a + b, NEVER) for a, b in zip(chunk, chunk[1:])]
        while orders and (best := min(orders)) != NEVER:
            at = orders.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del orders[at]
            if at:
                orders[at - 1] = look_up(symbols[at - 1] + symbols[at], NEVER)
            if at < len(orders):
                orders[at] = look_up(symbols[at] + symbols[at + 1], NEVER)
        return symbols

    def merge_long(self, chunk: str) -> list[str]:
        """As merge_word, with the pairs in a heap, so that time grows with n log n."""
        order, n = self.order, len(chunk)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the symbol that begins at each place; 0 once it is merged away
        waiting: list[tuple[float, int, int, int]] = []

        def offer(left: int, middle: int, end: int) -> None:
            if (pair := chunk[left:end]) in order:
                heapq.heappush(waiting, (order[pair], left, middle, end))

        for i in range(n - 1):
            offer(i, i + 1, i + 2)
        while waiting:
            _, left, middle, end = heapq.heappop(waiting)
            if ends[left] != middle or ends[middle] != end:
                continue  # an earlier merge has used one of the two symbols
            ends[left], ends[middle] = end, 0
            if end < n:
                before[end] = left
                offer(left, end, ends[end])
            if left:
                offer(before[left], left, end)
        places = [i for i in range(n) if ends[i]]
        return [chunk[i : ends[i]] for i in places]

    def encode_batch(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; null counts as empty."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self.cut.findall(" " + text.replace(MARKER, " ")) if text else [])
            chars += len(text or "")
            if chars > TOGETHER:
                yield from self.join(waiting)
                waiting, chars = [], 0
        yield from self.join(waiting)

    def join(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """Ids of texts given as chunks: new chunks enter the table, then each position takes its chunk's ids."""
        if len(self.numbers) > MOST_CHUNKS or self.chars > MOST_CHARS:
            self.forget()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        if len(self.numbers) > known:
            fresh = list(islice(self.numbers, known, None))
            segmented = [self.segment(chunk) for chunk in fresh]
            sizes = np.fromiter(map(len, segmented), np.int64, len(fresh))
            self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(segmented), np.int64, sizes.sum())])
            self.chars += sum(map(len, fresh))
        ids = gather(self.tokens, self.starts[numbers], self.sizes[numbers])
        chunk_ends = np.cumsum([0, *map(len, texts)])
        ends = np.concatenate([[0], np.cumsum(self.sizes[numbers])])[chunk_ends].tolist()
        return (ids[start:end] for start, end in zip(ends, ends[1:]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the marker that encoding puts in front."""
        if not self.silent[ids].any():
            return self.decode_run(ids, True)
        text = ""
        for run in np.split(ids, np.flatnonzero(self.silent[ids])):  # bytes on both sides of a control id form no character
            text += self.decode_run(run[self.silent[run[:1]].sum() :], not text)
        return text

    def decode_run(self, ids: np.ndarray, first: bool) -> str:
        joined = self.pieces.join(ids)
        return (joined[1:] if first and len(ids) and self.marked[ids[0]] else joined).decode("utf-8", errors="replace-each-byte")


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> WordPieces:
    """One encoder per Python worker and model, so its table serves later tasks."""
    return WordPieces(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """All columns of docs and the piece ids of the text (array of int)."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))  # a model file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        for batch in batches:
            encoded = pa.array(pieces.encode_batch(batch.column(text).to_pylist()), pa.list_(pa.int32()), size=batch.num_rows)
            yield put(batch, ids, encoded)

    return map_arrow(docs, run, with_column(docs.schema, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """All columns of docs and the text that the piece ids stand for; bytes that form no character give U+FFFD each."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))  # a model file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        for batch in batches:
            decoded = [pieces.decode(np.array(row or [], np.int64)) for row in batch.column(ids).to_pylist()]
            yield put(batch, text, pa.array(decoded, pa.string()))

    return map_arrow(docs, run, with_column(docs.schema, text, T.StringType()))
