"""Near-duplicate texts: a Jaccard join of word n-gram sets through prefix trees.

Every text becomes the set of its word n-grams, as hashes in one global order in
which n-grams of rare words come first and n-grams that many texts share come
last. Two sets can only be similar if they share one of their first few members
(the prefix that the threshold leaves), so sets meet where a member of both
prefixes does. Sets that meet form a group around one of them, and every pair of
similar sets is in some group. Within a group, the ordered sets are stored in a
prefix tree; each set traverses it, shares the overlap along common paths, and
leaves a subtree as soon as the members that remain cannot reach the threshold.
Sets that are already connected are not compared again, so a large group of
near copies costs one traversal rather than all pairs.

Equal sets are one node from the start. Large groups are cut into blocks, and
every pair of blocks is joined on its own.

Defined results: a text with fewer words than n is the set of its one whole
sequence; a text without words, or null, has the empty set, is linked with
nothing and is its own component. Repeated rows are linked like equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components
from ordermart.llm.hashing import Layout, laid_out, mix
from ordermart.llm.tables import from_files, locator, stored
from ordermart.llm.workers import map_arrow

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([b not in (0x20, *range(0x09, 0x0E)) for b in range(256)])
#: N-grams that the order puts last because many texts share them: the most frequent ones, at most so many.
COMMON_NGRAMS = 1_000_000
#: Members and sets in one block of a group.
BLOCK_MEMBERS, BLOCK_SETS = 1_000_000, 2_000


@dataclass(frozen=True)
class Likeness:
    """Texts are alike when 100 times the overlap of their n-gram sets reaches percent times the union."""

    words: int = 5
    percent: int = 80

    def alike(self, overlap: int, size: int, other: int) -> bool:
        return 100 * overlap >= self.percent * (size + other - overlap)

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """How many first members a set shares at least one of with any set like it; none if only its equal is."""
        return np.where(100 * sizes >= self.percent * (sizes + 1), sizes + (-self.percent * sizes) // 100 + 1, 0)


@dataclass(frozen=True)
class Order:
    """The global order: commonness of each word, by the first 16 bits of its hash, and the common n-grams, ascending."""

    words: np.ndarray
    ngrams: np.ndarray

    def keys(self, grams: np.ndarray, commonness: np.ndarray) -> np.ndarray:
        """N-grams as numbers whose natural order is the global one: commonness in the first 8 bits, then the hash."""
        if len(self.ngrams):
            at = np.minimum(np.searchsorted(self.ngrams, grams), len(self.ngrams) - 1)
            commonness = np.where(self.ngrams[at] == grams, 255, commonness)
        return (np.minimum(commonness, 255).astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))


def ngrams(texts: Layout, n: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and commonness of every n-gram, and the hashes of all words."""
    words = texts.hashes(*(runs := texts.runs(IN_WORD)))
    owner = texts.text_of(runs[0])
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    common = weights[words >> np.uint64(48)]
    full = np.flatnonzero(owner[n - 1 :] == owner[: len(owner) - n + 1]) if len(owner) >= n else np.empty(0, np.int64)
    grams = np.zeros(len(full), np.uint64)
    commonness = np.zeros(len(full), np.int64)
    for i in range(n):
        grams += words[full + i] * factors[i]
        commonness += common[full + i]
    counts = np.bincount(owner, minlength=len(texts.begins) - 1)
    short = np.flatnonzero((counts > 0) & (counts < n))
    firsts = np.searchsorted(owner, short)
    whole = np.array([(words[a : a + c] * factors[:c]).sum() + np.uint64(c) for a, c in zip(firsts, counts[short])], np.uint64)
    return (
        np.concatenate([owner[full], short]),
        mix(np.concatenate([grams, whole])),
        np.concatenate([commonness, np.zeros(len(short), np.int64)]),
        words,
    )


def distinct(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the distinct pairs, by owner, then value."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return order[first]


def digests_of(sizes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """A digest of each text's set, from the distinct n-grams of all texts in any order within a text."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def unseen(digests: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which digests occur for the first time in this task."""
    new = np.zeros(len(digests), bool)
    for i, digest in enumerate(digests.tolist()):
        if digest not in seen:
            seen.add(digest)
            new[i] = True
    return new


def profile(n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three kinds of rows: size and digest of each text's set; counts of frequent words; counts of n-grams that several texts share."""
    plain = np.zeros(1 << 16, np.int64)
    seen: set[int] = set()
    for batch in batches:
        sizes, digests, shared = [], [], []
        words = np.zeros(1 << 16, np.int64)
        for texts, layout in laid_out((t.as_py() for t in batch.column("text")), LOWER):
            owner, grams, _, hashes = ngrams(layout, n, plain)
            chosen = distinct(owner, grams)
            owner, grams = owner[chosen], grams[chosen]
            sizes.append(np.bincount(owner, minlength=len(texts)))
            digests.append(digests_of(sizes[-1], grams))
            shared.append(grams[unseen(digests[-1], seen)[owner]])  # copies do not make an n-gram common
            words += np.bincount(hashes >> np.uint64(48), minlength=1 << 16)
        grams, counts = np.unique(np.concatenate(shared or [np.empty(0, np.uint64)]), return_counts=True)
        grams, counts = grams[counts > 1], counts[counts > 1]
        often = np.flatnonzero(words > max(5, words.sum() // 10_000))
        rows = batch.num_rows
        none = lambda k: pa.nulls(k, batch.column("locator").type)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array([0, 1, 2], np.int32), [rows, len(often), len(grams)])),
            pa.chunked_array([batch.column("doc_id").cast(pa.int64()), pa.nulls(len(often) + len(grams), pa.int64())]).combine_chunks(),
            pa.concat_arrays([batch.column("locator"), none(len(often) + len(grams))]),
            pa.array(np.concatenate([*digests, often, grams.view(np.int64)]) if rows else np.empty(0, np.int64)),
            pa.array(np.concatenate([*sizes, words[often], counts]).astype(np.int64) if rows else np.empty(0, np.int64)),
        ], names=["kind", "doc_id", "locator", "key", "n"])


def global_order(profiles: DataFrame) -> Order:
    """The order from the counted words (one of 65,536 numbers each) and the most frequent shared n-grams."""
    counts = profiles.where("kind > 0").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    weights = np.zeros(1 << 16, np.int64)
    for row in counts.where("kind = 1").collect():
        weights[row.key] = min(60, 4 * int(row.n).bit_length())
    common = counts.where("kind = 2").orderBy(F.desc("n"), "key").limit(COMMON_NGRAMS).select("key").toArrow().column("key").to_numpy()
    return Order(weights, np.sort(common.view(np.uint64)))


def ordered_sets(texts: list[str | None], n: int, order: Order) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For consecutive texts: sizes and digests of their sets, and the members of all in global order."""
    for some, layout in laid_out(texts, LOWER):
        owner, grams, commonness, _ = ngrams(layout, n, order.words)
        keys = order.keys(grams, commonness)
        chosen = distinct(owner, keys)
        sizes = np.bincount(owner[chosen], minlength=len(some))
        yield sizes, digests_of(sizes, grams[chosen]), keys[chosen]


def postings(likeness: Likeness, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every member of every distinct set's prefix: key, n (set size) and digest."""
    seen: set[int] = set()
    for batch in batches:
        for sizes, digests, keys in ordered_sets(batch.column("text").to_pylist(), likeness.words, shared.value):
            rank = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = rank < np.repeat(np.where(unseen(digests, seen), likeness.prefix(sizes), 0), sizes)
            columns = [keys[first].view(np.int64), np.repeat(sizes, sizes)[first], np.repeat(digests, sizes)[first]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "n", "digest"])


def meetings(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From postings sorted by key and size: hub and digest for every set that meets a set of comparable size before it.

    The hub is the first set of its run. Only the last row and its hub are carried from batch to batch.
    """
    last: tuple[int, int, int, int] | None = None  # key, n, digest, hub
    for batch in batches:
        key, n, digest = (batch.column(c).to_numpy() for c in ("key", "n", "digest"))
        if not len(key):
            continue
        before_key, before_n = np.roll(key, 1), np.roll(n, 1)
        joined = (key == before_key) & (100 * before_n >= percent * n)
        joined[0] = last is not None and key[0] == last[0] and 100 * last[1] >= percent * n[0]
        begins = np.maximum.accumulate(np.where(joined, -1, np.arange(len(key))))
        hub = np.where(begins >= 0, digest[begins], last[3] if last else 0)
        last = int(key[-1]), int(n[-1]), int(digest[-1]), int(hub[-1])
        met = joined & (hub != digest)
        pairs = np.unique(np.stack([hub[met], digest[met]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["hub", "digest"])


def members(n: int, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text, a row for each of its blocks: hub, i, j, digest and members (in order, 8 bytes each)."""
    for batch in batches:
        sets: list[bytes] = []
        for sizes, _, keys in ordered_sets(batch.column("text").to_pylist(), n, shared.value):
            ends = np.cumsum(sizes) * 8
            data = keys.astype(">u8").tobytes()
            sets.extend(data[end - 8 * size : end] for size, end in zip(sizes.tolist(), ends.tolist()))
        blocks = batch.column("blocks")
        for row, found in enumerate(blocks):
            hub, i, j = (found.values.field(name) for name in ("hub", "i", "j"))
            digest = batch.column("digest").take(pa.array([row] * len(hub)))
            yield pa.RecordBatch.from_arrays([hub, i, j, digest, pa.array([sets[row]] * len(hub), pa.binary())], names=["hub", "i", "j", "digest", "members"])


class PrefixTree:
    """Ordered sets as paths of a tree; a node holds the members that all sets below it share next.

    A node is (first and last set below it, depth where its edge begins and ends, least and greatest set size, children).
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.common = [0, *(self.shared(a, b) for a, b in zip(sets, sets[1:])), 0]
        self.root = self.node(0, len(sets), 0)

    @staticmethod
    def shared(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        different = a[:n] != b[:n]
        return int(different.argmax()) if different.any() else n

    def node(self, first: int, last: int, depth: int) -> list:
        sizes = self.sizes[first:last]
        end = len(self.sets[first]) if last - first == 1 else min(self.common[first + 1 : last])
        return [first, last, depth, end, int(sizes.min()), int(sizes.max()), None]

    def children(self, node: list) -> list[list]:
        if node[6] is None:
            first, last, end = node[0], node[1], node[3]
            cuts = [first, *(i for i in range(first + 1, last) if self.common[i] == end), last]
            node[6] = [self.node(a, b, end) for a, b in zip(cuts, cuts[1:])]
        return node[6]

    def like(self, probe: int, likeness: Likeness, open_sets: np.ndarray) -> list[int]:
        """Sets after the probe that are like it, among the open ones."""
        own, size = self.sets[probe], len(self.sets[probe])
        least = lambda other: -(-likeness.percent * (size + other) // (100 + likeness.percent))
        found, waiting = [], [(self.root, 0)]
        while waiting:
            node, overlap = waiting.pop()
            first, last, depth, end, smallest, largest, _ = node
            if last <= probe + 1 or not open_sets[max(first, probe + 1) : last].any():
                continue
            if size < least(smallest) or largest < least(largest):
                continue
            while depth < end and overlap + largest - depth >= least(largest):
                edge = self.sets[first][depth : min(end, depth + 128)]
                at = np.minimum(np.searchsorted(own, edge), size - 1)
                overlap += int((own[at] == edge).sum())
                depth += len(edge)
            if overlap + largest - depth < least(largest):
                continue
            if last - first == 1:
                if likeness.alike(overlap, size, largest):
                    found.append(first)
            else:
                waiting.extend((child, overlap) for child in self.children(node))
        return found


def links_within(digests: list[int], sets: list[bytes], likeness: Likeness) -> list[tuple[int, int]]:
    """Links that connect all sets of a block that are connected by likeness."""
    order = sorted(range(len(sets)), key=sets.__getitem__)
    tree = PrefixTree([np.frombuffer(sets[i], ">u8").astype(np.uint64) for i in order])
    component = np.arange(len(sets))
    links = []
    for probe in range(len(sets) - 1):
        open_sets = component != component[probe]
        for other in tree.like(probe, likeness, open_sets):
            if component[other] != component[probe]:
                links.append((digests[order[probe]], digests[order[other]]))
                component[component == component[other]] = component[probe]
    return links


def block_links(likeness: Likeness, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each block, from rows sorted by block; one block is held at a time."""
    block, digests, sets = None, [], []

    def done() -> pa.RecordBatch:
        links = links_within(digests, sets, likeness)
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "i", "j")))
        for key, digest, members_ in zip(keys, batch.column("digest").to_pylist(), batch.column("members")):
            if key != block:
                if len(sets) > 1:
                    yield done()
                block, digests, sets = key, [], []
            digests.append(digest)
            sets.append(members_.as_py())
    if len(sets) > 1:
        yield done()


def in_blocks(groups: DataFrame) -> DataFrame:
    """Rows of groups (hub, digest, n) dealt to pairs of blocks (i, j); a group of usual size is one block."""
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_MEMBERS, F.count("*") / BLOCK_SETS)).cast("int")
    counted = groups.groupBy("hub").agg(blocks.alias("blocks"))
    own = F.pmod(F.hash("digest"), F.col("blocks"))
    dealt = groups.join(counted, "hub").withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("digest", "hub", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """One row per row of docs: doc_id, locator, n_shingles and component_id, the least doc_id reachable by links.

    docs has doc_id and text; other columns are not read.
    """
    docs = from_files(docs, "documents").select("doc_id", locator().alias("locator"), "text")
    context = docs.sparkSession.sparkContext
    place = docs.schema["locator"].dataType.simpleString()
    profiles = stored(map_arrow(docs, partial(profile, likeness.words), f"kind int, doc_id long, locator {place}, key long, n long"), "profiles")
    own = profiles.where("kind = 0").select("doc_id", "locator", F.col("key").alias("digest"), "n")
    order = context.broadcast(global_order(profiles))  # at most COMMON_NGRAMS and 65,536 numbers

    rows = map_arrow(docs.select("text"), partial(postings, likeness, order), "key long, n long, digest long")
    rows = rows.repartition("key").sortWithinPartitions("key", "n", "digest")
    met = stored(map_arrow(rows, partial(meetings, likeness.percent), "hub long, digest long").distinct(), "meetings")

    # One text for each set that meets another; its members go to all its blocks.
    chosen = own.where("n > 0").groupBy("digest").agg(F.min("locator").alias("locator"), F.first("n").alias("n"))
    groups = met.unionByName(met.select("hub", F.col("hub").alias("digest")).distinct()).join(chosen.select("digest", "n"), "digest")
    dealt = in_blocks(groups).groupBy("digest").agg(F.collect_list(F.struct("hub", "i", "j")).alias("blocks"))
    placed = stored(dealt.join(chosen, "digest").select("locator", "digest", "blocks"), "blocks")
    texts = docs.select("locator", "text").join(placed.hint("merge"), "locator").select("text", "digest", "blocks")  # placed grows with docs
    blocks = map_arrow(texts, partial(members, likeness.words, order), "hub long, i int, j int, digest long, members binary")
    blocks = blocks.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
    roots = components(map_arrow(blocks, partial(block_links, likeness), "a long, b long"))

    rooted = own.join(roots, own["digest"] == roots["node"], "left").withColumn("root", F.coalesce("root", "digest"))
    least = rooted.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "locator", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
