"""Repeated passages removed from texts: any fifty words in a row that stand elsewhere too, and shorter chunks of lines.

Of every fifty words in a row, the run of 25 with the least hash is their anchor. The choice
depends on these fifty words alone, so a repeated passage has the same anchors wherever it
stands, also inside lines. Neighbouring fifties with one anchor form a block. Blocks whose anchor
occurs once are settled; the others are compared by a digest of their bytes: as a whole where
equal, and by every fifty words in them where blocks around one anchor differ. So no
repeated fifty words are missed, and passages go up to their last equal word.

Repeated chunks of fewer words count if they have at least ten words and two lines. A rolling
hash over neighbouring lines decides where a chunk ends, so most are cut alike wherever they stand.

What occurs first (by doc_id, then place) stays. Words are separated by white space. Defined
results: null and empty texts, and texts without repeated passages, stay as they are; a text
made up of repeated passages becomes empty; of repeated rows the first keeps its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.hashing import Layout, laid_out, mix
from ordermart.llm.tables import from_files, stored
from ordermart.llm.workers import map_arrow

IN_WORD = np.array([b not in (0x20, *range(0x09, 0x0E)) for b in range(256)])
#: Lines that the rolling hash covers, and the mean number of lines to the next boundary.
ROLLING, MEAN_LINES = 2, 4
LEAST_WORDS, LONG_LINE = 10, 50
#: Words in a row that count as a repeated passage, and words of an anchor.
PASSAGE, ANCHOR = 50, 25
#: Whether a batch holds equals of a block.
ALONE, FIRST, LATER = range(3)
WORD, SPACE = re.compile(rb"\S+"), re.compile(rb"\s*")


def blocks_of(texts: Layout) -> tuple[np.ndarray, ...]:
    """Text number, anchor, hash, first and last byte (exclusive) in its text of every block of passages with one anchor."""
    starts, ends = texts.runs(IN_WORD)
    if len(starts) < PASSAGE:
        return (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    runs = texts.hashes(starts[: len(starts) - ANCHOR + 1], ends[ANCHOR - 1 :])
    least, width = np.arange(len(runs)), 1  # where the least hash of the next width runs is
    while width <= PASSAGE - ANCHOR:
        step = min(width, PASSAGE - ANCHOR + 1 - width)
        here, further = least[:-step], least[step:]
        least = np.where(runs[further] < runs[here], further, here)
        width += step
    owner = texts.text_of(starts)
    passages = np.flatnonzero(owner[: len(least)] == owner[PASSAGE - 1 :])
    new = np.flatnonzero(np.diff(least[passages], prepend=-1))
    first, last = passages[new], passages[np.append(new[1:], len(passages))[: len(new)] - 1]
    start, end, owner = starts[first], ends[last + PASSAGE - 1], owner[first]
    begin = texts.begins[owner]
    return owner, runs[least[first]], texts.hashes(start, end), start - begin, end - begin


def chunks_of(texts: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, first and last byte (exclusive) in its text of every chunk of lines that counts and is shorter than a passage."""
    ends = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    owner = texts.text_of(starts)
    lines = texts.hashes(starts, ends)
    words_before = np.searchsorted(texts.runs(IN_WORD)[0], np.append(starts, len(texts.data)))
    long = np.diff(words_before) >= LONG_LINE
    rolling = lines.copy()
    for back in range(1, ROLLING):
        same = owner[back:] == owner[:-back]
        rolling[back:] += np.where(same, lines[:-back] * np.uint64(2 * back + 1), np.uint64(0))
    closes = mix(rolling) % np.uint64(MEAN_LINES) == 0
    closes[1:] &= ~closes[:-1]  # of boundaries in a row, the first counts, so that chunks have several lines
    closes |= long
    closes[:-1] |= long[1:] | (owner[1:] != owner[:-1])
    closes[-1:] = True
    last = np.flatnonzero(closes)
    first = np.concatenate([[0], last[:-1] + 1])[: len(last)]
    words = words_before[last + 1] - words_before[first]
    counts = (words >= LEAST_WORDS) & (words < PASSAGE) & (last > first)
    first, last = first[counts], last[counts]
    begin = texts.begins[owner[first]]
    return owner[first], texts.hashes(starts[first], ends[last]), starts[first] - begin, ends[last] - begin


def met(kinds: np.ndarray) -> np.ndarray:
    """For each number: LATER if an equal one precedes it, FIRST if equals only follow, ALONE without equals."""
    order = np.argsort(kinds, kind="stable")
    same = np.diff(kinds[order]) == 0
    result = np.full(len(kinds), ALONE, np.int32)
    result[order[:-1][same]] = FIRST
    result[order[1:][same]] = LATER
    return result


def in_place_order(batch: pa.RecordBatch) -> list[int]:
    """The rows of a batch by doc_id (null first), then locator, as Spark orders them."""
    places = [(r["doc_id"] is not None, r["doc_id"], r["locator"]["file"], r["locator"]["row"]) for r in batch.select(["doc_id", "locator"]).to_pylist()]
    return sorted(range(len(places)), key=places.__getitem__)


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every block and chunk: its text's doc_id and locator, anchor (of a chunk, its hash), hash and bytes.

    met says whether the batch holds equal blocks, so that very common ones are settled here but for one row a batch.
    """
    for batch in batches:
        batch = batch.take(pa.array(in_place_order(batch), pa.int64()))
        at, columns = 0, []
        for texts, layout in laid_out(t.as_py() for t in batch.column("text")):
            owner, digest, start, end = chunks_of(layout)
            for number, anchor, key, first, last in (blocks_of(layout), (owner, digest, digest, start, end)):
                columns.append((number + at, anchor.view(np.int64), key.view(np.int64), first.astype(np.int32), last.astype(np.int32)))
            at += len(texts)
        if columns:
            row, anchor, key, start, end = (np.concatenate(c) for c in zip(*columns))
            values = [pa.array(x) for x in (anchor, key, start, end, met(3 * key + anchor))]
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("locator").take(row), *values], names=["doc_id", "locator", "anchor", "key", "start", "end", "met"])


def read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the digest of every listed block, and of every passage in the blocks to be compared by passages.

    later says that the batch holds an earlier row of the same digest, so that very common passages
    are settled here but for one row a batch.
    """
    for batch in batches:
        texts, listed = batch.column("text"), batch.column("blocks").to_pylist()
        rows, found, met = [], [], set()
        for row in in_place_order(batch):
            data, spans = texts[row].as_py().encode(), []
            for block in listed[row]:
                spans.append((block["start"], block["end"]))
                if block["by_passage"]:
                    words = [word.span() for word in WORD.finditer(data, *spans[-1])]
                    if len(words) > PASSAGE:
                        spans.extend((first[0], last[1]) for first, last in zip(words, words[PASSAGE - 1 :]))
            for start, end in sorted(spans):
                digest = blake2b(data[start:end], digest_size=16).digest()
                found.append((digest, start, end, digest in met))
                met.add(digest)
            rows.extend([row] * len(spans))
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.binary(), pa.int32(), pa.int32(), pa.bool_()))]
        row = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("locator").take(row), *columns], names=["doc_id", "locator", "digest", "start", "end", "later"])


def cut(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without the spans, and how many passages they make up.

    Of the white space before and after a passage, the one with more line feeds stays; at either end of the text, the outer one.
    """
    data = text.encode()
    passages: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if passages and SPACE.match(data, passages[-1][1]).end() >= start:
            passages[-1][1] = max(passages[-1][1], end)
        else:
            passages.append([start, end])
    kept, at = [], 0
    for start, end in passages:
        text_before = data[at:start].rstrip()
        before, at = data[at + len(text_before) : start], SPACE.match(data, end).end()
        after = data[end:at]
        outer = before if not kept and not text_before else after if at == len(data) else None
        kept += [text_before, max(before, after, key=lambda space: space.count(b"\n")) if outer is None else outer]
    return b"".join([*kept, data[at:]]).decode(), len(passages)


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [cut(t.as_py(), s) if s else (t.as_py(), 0) for t, s in zip(batch.column("text"), batch.column("spans").to_pylist())]
        texts, removed = pa.array([text for text, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, removed], names=["doc_id", "text", "removed_chunks"])


def shared_blocks(index: DataFrame) -> DataFrame:
    """locator, start and end of the blocks whose anchor occurs again, and by_passage.

    That holds where blocks around an anchor differ, for the first of each kind, which stands for its equals.
    """
    later = F.col("met") == LATER
    of_anchor = Window.partitionBy("anchor", F.when(later, F.xxhash64("locator", "start"))).orderBy("key", "doc_id", "locator", "start")
    whole = of_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = index.select(
        "locator", "start", "end", "met",
        (F.sum(F.when(F.col("met") == ALONE, 1).otherwise(2)).over(whole) > 1).alias("again"),
        (F.first("key").over(whole) != F.last("key").over(whole)).alias("differ"),
        (F.col("key") != F.lag("key").over(of_anchor)).alias("new_kind"),
    )
    return marked.where("again").select("locator", "start", "end", F.expr("differ and coalesce(new_kind, true)").alias("by_passage"))


def repeats(passages: DataFrame) -> DataFrame:
    """All passages but the first of each digest; those known to be later are spread over the tasks."""
    settled = F.when(F.col("later"), F.xxhash64("locator", "start"))
    of_digest = Window.partitionBy("digest", settled).orderBy("doc_id", "locator", "start")
    return passages.withColumn("n", F.row_number().over(of_digest)).where("later or n > 1")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, and removed_chunks (how many went) of every row of docs."""
    place_in_files = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))  # short, as many rows carry it
    docs = from_files(docs, "documents").select("doc_id", place_in_files.alias("locator"), "text")
    kinds = dict(docs.dtypes)
    source = f"doc_id {kinds['doc_id']}, locator {kinds['locator']}"
    index = map_arrow(docs, index_blocks, f"{source}, anchor long, key long, start int, end int, met int")
    blocks = stored(shared_blocks(index), "blocks").select("locator", F.struct("start", "end", "by_passage").alias("block"))
    by_text = blocks.groupBy(F.col("locator").alias("at")).agg(F.collect_list("block").alias("blocks"))  # at most the blocks of one text

    # Both joins of this query deal the texts by their place, so the texts are shuffled once.
    listed = docs.join(by_text, F.col("locator") == F.col("at")).select("doc_id", "locator", "text", "blocks")
    listed = listed.sortWithinPartitions("locator")  # a repeated task then forms the same batches
    later = repeats(map_arrow(listed, read_passages, f"{source}, digest binary, start int, end int, later boolean"))
    removed = later.groupBy(F.col("locator").alias("at")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = docs.join(removed, F.col("locator") == F.col("at"), "left").select("doc_id", "text", "spans")
    return map_arrow(marked, cut_texts, f"doc_id {kinds['doc_id']}, text string, removed_chunks long")
