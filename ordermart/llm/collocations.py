"""Phrases whose words occur together far more often than chance, per language.

Counts are kept in weighted acyclic automata. A task sorts the n-grams of its texts;
each n-gram adds states only behind the beginning it shares with the one before, and a
state's weight is the number of n-grams that pass through it, which is the count of the
phrase that leads there. The root, which leads to the empty phrase, weighs as much as
there are words. The automata of all tasks are united by adding up the weights of equal
phrases. The counts of a phrase's two parts are then looked up in the united automaton.

Most phrases of a text are rare, and automata with all of them would take more room than
the texts. So the texts are read three times. First, words and pairs are counted by the
spots to which their hashes point, two bytes for each occurrence. A phrase whose spot
counts too little is rare for certain. Then longer phrases without rare parts are counted
likewise, and last the automata are built of phrases whose spots count enough. Those spots
reach the tasks as a bitmap of fixed size. A rare phrase that shares its spot with others
may be counted in vain; the counts themselves are exact. (Within a task, words and phrases
are told apart by 64-bit hashes.)

Null and empty texts have no words, a null language counts as "und", and repeated rows
count each on their own. Texts of any length are read whole. Other columns have no effect.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.bpe import gather
from ordermart.llm.hashing import Layout, laid_out, mix
from ordermart.llm.tables import stored
from ordermart.llm.workers import map_arrow

#: Bytes that end a piece, and all that end a word.
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IN_WORD = ~(ENDS_PIECE | np.isin(np.arange(256), list(b" \t")))
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Spots for the hashes of phrases, in sections within which two bytes number a spot.
SPOTS, SECTION = 1 << 28, 1 << 16
#: Occurrences whose spots a task holds before it hands them over.
HELD_SPOTS = 1 << 23
#: Phrases that the automaton of a task holds before it is written.
HELD = 500_000
#: Rows that a task hands over at once.
ROWS = 65_536
COUNTS = "lang string, phrase string, weight long"
SECTIONS = "section int, spots binary"


@dataclass(frozen=True)
class Mining:
    """Words of the longest phrase, least count, share of a longer phrase that makes a part redundant (percent), phrases per language."""

    longest: int = 5
    least: int = 100
    redundant_percent: int = 100
    first: int = 2000


class Words:
    """The words of several texts laid out together, with a hash for each that tells languages apart."""

    def __init__(self, layout: Layout, langs: np.ndarray, salts: np.ndarray):
        self.layout = layout
        self.starts, self.ends = layout.runs(IN_WORD)
        self.langs = langs[layout.text_of(self.starts)]
        #: Hashes of the phrases that begin at each word, by number of words; the last runs, which would pass the end, are left out.
        self.hashes = {0: salts[self.langs]}
        self.hashes[1] = mix(layout.hashes(self.starts, self.ends) ^ self.hashes[0])
        breaks = np.concatenate([[0], np.cumsum(ENDS_PIECE[layout.data])])
        #: Whether the next word belongs to the same piece.
        self.joined = np.append(breaks[self.ends[:-1]] == breaks[self.starts[1:]], False) if len(self.starts) else np.empty(0, bool)

    def hashes_of(self, n_words: int) -> np.ndarray:
        if n_words not in self.hashes:
            self.hashes[n_words] = mix(self.hashes_of(n_words - 1)[:-1] * np.uint64(3) + self.hashes[1][n_words - 1 :])
        return self.hashes[n_words]

    def reach(self, longest: int, known: int, bitmap: np.ndarray | None) -> np.ndarray:
        """How many words, at most longest, a phrase may have that begins at each word, if all its parts of up to known words are in the bitmap."""
        reach = np.zeros(len(self.starts), np.int64)
        for size in range(1, longest + 1):
            able = reach == size - 1
            if size > 1:
                able &= self.joined & np.append(reach[1:] >= size - 1, False)
            at = np.flatnonzero(able)
            if size <= known:
                at = at[marked(bitmap, spot(self.hashes_of(size)[at]))]
            reach[at] = size
        return reach

    def phrases(self, at: np.ndarray, n_words: int) -> pa.Array:
        """The phrases of n_words that begin at the given words, joined by single spaces."""
        words = (at[:, None] + np.arange(n_words)).ravel()
        sizes = self.ends[words] - self.starts[words] + 1
        text = gather(self.layout.data, self.starts[words], sizes)
        text[np.cumsum(sizes) - 1] = 32
        last = np.cumsum(sizes)[n_words - 1 :: n_words] - 1
        kept = np.ones(len(text), bool)
        kept[last] = False
        offsets = np.concatenate([[0], last - np.arange(len(at))]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(text[kept])])


def spot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SPOTS - 1)).astype(np.uint32)


def marked(bitmap: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return bitmap[spots >> 3] >> (spots & 7).astype(np.uint8) & 1 == 1


def automaton(symbols: np.ndarray, reach: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """States of the weighted automaton over all n-grams of a text: (depth, where the state's phrase occurs, weight).

    symbols numbers the text's words; reach is how many words the n-gram that begins at
    each may have. The n-grams are sorted once. At each depth a new state begins where an
    n-gram differs from the one before within that depth.
    """
    at = np.flatnonzero(reach >= shortest)
    padded = np.concatenate([symbols, np.full(longest, -1)])
    columns = [np.where(reach[at] > k, padded[at + k], -1) for k in range(longest)]
    order = np.lexsort(columns[::-1])
    at = at[order]
    new = np.zeros(len(at), bool)
    new[:1] = True
    for depth, column in enumerate(columns, 1):
        column = column[order]
        new[1:] |= column[1:] != column[:-1]
        long_enough = column >= 0
        if depth >= shortest and long_enough.any():
            begins = np.flatnonzero(new & long_enough)
            weights = np.add.reduceat(long_enough.astype(np.int64), begins)
            yield depth, at[begins], weights


class Shard:
    """The united automata of a task's texts: for each phrase its hash, weight, language and words."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]] = []
        self.merged = self.waiting = 0

    def add(self, hashes: np.ndarray, weights: np.ndarray, langs: pa.Array, phrases: pa.Array) -> None:
        self.parts.append((hashes, weights, langs, phrases))
        self.waiting += len(hashes)
        if self.waiting > max(self.merged, HELD // 4):
            self.unite()

    def unite(self) -> None:
        """Add up the weights of equal phrases."""
        if not self.parts:
            return
        hashes, weights = (np.concatenate([part[k] for part in self.parts]) for k in (0, 1))
        order = np.argsort(hashes, kind="stable")
        begins = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))[: len(order)]
        first = order[begins]
        texts = [pa.chunked_array([part[k] for part in self.parts]).take(pa.array(first)).combine_chunks() for k in (2, 3)]
        self.parts = [(hashes[first], np.add.reduceat(weights[order], begins) if len(order) else weights, *texts)]
        self.merged, self.waiting = len(first), 0

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The phrases in sorted order, so that neighbours share their beginnings and compress well."""
        self.unite()
        for _, weights, langs, phrases in self.parts:
            table = pa.table({"lang": langs, "phrase": phrases, "weight": weights})
            yield from table.take(pc.sort_indices(table["phrase"])).to_batches(ROWS)
        self.__init__()


def salts_of(langs: pa.Array) -> np.ndarray:
    """A number for each language that sets its words' hashes apart."""
    return np.array([int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8]) for lang in langs.to_pylist()], np.uint64)


def laid_out_words(batch: pa.RecordBatch, text: str) -> Iterator[tuple[Words, pa.Array]]:
    """The words of a batch's texts, in layouts of bounded size, and the names of the languages."""
    langs = batch.column("lang").dictionary_encode()
    numbers, salts, done = langs.indices.to_numpy(), salts_of(langs.dictionary), 0
    for texts, layout in laid_out((x.as_py() for x in batch.column(text)), LOWERED):
        words = Words(layout, numbers[done : done + len(texts)], salts)
        done += len(texts)
        if len(words.starts):
            yield words, langs.dictionary


def by_section(spots: list[np.ndarray], least: int) -> pa.RecordBatch:
    """Spots of many occurrences, sorted, in a row for each section. Of equal ones the first few are enough to show that there are least."""
    together = np.sort(np.concatenate(spots))
    enough = np.ones(len(together), bool)
    enough[least:] = together[least:] != together[:-least]
    together = together[enough]
    begins = np.searchsorted(together, np.arange(0, SPOTS, SECTION, dtype=np.uint32))
    ends = np.append(begins[1:], len(together))
    sections = np.flatnonzero(begins < ends)
    offsets = (2 * np.append(begins[sections], len(together))).astype(np.int32)
    within = pa.Array.from_buffers(pa.binary(), len(sections), [None, pa.py_buffer(offsets), pa.py_buffer(together.astype(np.uint16))])
    return pa.RecordBatch.from_arrays([pa.array(sections, pa.int32()), within], names=["section", "spots"])


def frequent_spots(docs: DataFrame, shortest: int, longest: int, least: int, bitmap: bytes | None) -> DataFrame:
    """The spots with least or more occurrences of phrases of shortest to longest words, in a row for each section.

    bitmap marks the frequent spots of all shorter phrases (None: there are none); phrases with a part outside it are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)  # of fixed size

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        spots, held = [], 0
        for batch in batches:
            for words, _ in laid_out_words(batch, "text"):
                reach = words.reach(longest, shortest - 1, known)
                for size in range(shortest, longest + 1):
                    spots.append(spot(words.hashes_of(size)[np.flatnonzero(reach >= size)]))
                    held += len(spots[-1])
                if held > HELD_SPOTS:
                    yield by_section(spots, least)
                    spots, held = [], 0
        if held:
            yield by_section(spots, least)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            spots = np.flatnonzero(counts >= least).astype(np.uint16).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([section], pa.int32()), pa.array([spots], pa.binary())], names=["section", "spots"])

        section, counts = None, np.zeros(SECTION, np.int64)
        for batch in batches:
            for each, spots in zip(batch["section"].to_pylist(), batch["spots"]):
                if each != section:
                    if section is not None:
                        yield row()
                    section, counts = each, np.zeros(SECTION, np.int64)
                np.add.at(counts, np.frombuffer(spots.as_buffer(), np.uint16), 1)
        if section is not None:
            yield row()

    found = map_arrow(docs, occurrences, SECTIONS)
    return map_arrow(found.repartition("section").sortWithinPartitions("section"), frequent, SECTIONS)


def bitmap_of(docs: DataFrame, longest: int, least: int) -> bytes:
    """A bitmap with the spots of all phrases of up to longest words that may be frequent; its size is fixed."""
    bitmap = np.zeros(SPOTS // 8, np.uint8)
    for shortest, last in ((1, min(2, longest)), (3, longest)):
        if shortest > last:
            continue
        found = frequent_spots(docs, shortest, last, least, bitmap.tobytes() if shortest > 1 else None)
        for row in found.toLocalIterator():
            section = np.zeros(SECTION, bool)
            section[np.frombuffer(row["spots"], np.uint16)] = True
            begin = row["section"] * SECTION // 8
            bitmap[begin : begin + SECTION // 8] |= np.packbits(section, bitorder="little")
    return bitmap.tobytes()


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Exact counts of all phrases of up to longest words that occur least times or more, and of all words as the empty phrase: lang, phrase, weight."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(docs, longest, least))  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, np.uint8)
        shard = Shard()
        for batch in batches:
            for words, langs in laid_out_words(batch, "text"):
                present, at, weights = np.unique(words.langs, return_index=True, return_counts=True)
                shard.add(words.hashes_of(0)[at], weights, langs.take(pa.array(present)), pa.array([""] * len(at)))
                symbols = np.unique(words.hashes[1], return_inverse=True)[1]
                for size, at, weights in automaton(symbols, words.reach(longest, longest, bitmap), 1, longest):
                    shard.add(words.hashes_of(size)[at], weights, langs.take(pa.array(words.langs[at])), words.phrases(at, size))
                if shard.merged + shard.waiting > HELD:
                    yield from shard.rows()
        yield from shard.rows()

    # A frequent phrase is in most splits of the texts; a task that reads several of them hands it over once.
    together = docs.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    united = map_arrow(together, run, COUNTS).groupBy("lang", "phrase").agg(F.sum("weight").alias("weight"))
    return united.where((F.col("weight") >= least) | (F.col("phrase") == ""))


def parts(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score() -> Column:
    """1000 a n / (l r), rounded down; the products are exact also beyond 64 bits."""
    return F.expr("(1000BD * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")


def mine(docs: DataFrame, mining: Mining = Mining(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The highest-scoring phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Sentence punctuation and line ends cut a text into pieces, spaces and
    tabs cut pieces into words. a is the phrase's count, n the number of words of the language.
    Cut in two, with counts l and r of the parts, a phrase scores 1000 a n / (l r), rounded
    down; its lowest-scoring cut counts. A phrase inside a longer one that accounts for the given
    share of its count is left out.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = stored(count_phrases(docs, mining.longest, max(1, mining.least)), "frequent-phrases")
    total = counted.where(F.col("phrase") == "").select("lang", F.col("weight").alias("n"))
    known = counted.where(F.col("phrase") != "").select("lang", "phrase", F.col("weight").alias("a"))
    split = F.split("phrase", " ")
    candidates = known.withColumn("words", split).where(F.size("words") > 1)

    first = known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", parts(F.col("words"), F.lit(1), F.col("k"))).withColumn("tail", parts(F.col("words"), F.col("k") + 1, F.size("words")))
    scored = cuts.join(first, ["lang", "head"]).join(rest, ["lang", "tail"]).join(total, "lang").withColumn("score", score())
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = candidates.select("lang", F.col("a").alias("longer"), F.size("words").alias("size"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("start"))
    inside = inside.select("*", F.explode(F.sequence(F.lit(2), F.size("words"))).alias("length"))
    inside = inside.where((F.col("length") < F.col("size")) & (F.col("start") + F.col("length") <= F.col("size") + 1))
    covers = inside.groupBy("lang", parts(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("longer").alias("longer"))
    redundant = F.coalesce(100 * F.col("longer") >= mining.redundant_percent * F.col("a"), F.lit(False))
    kept = best.join(covers, ["lang", "phrase"], "left").where(~redundant)
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= mining.first)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
