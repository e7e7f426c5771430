"""Hard negatives: for anchor vectors, close rows of the same label and the rows of other labels that score almost as high.

Scores are exact inner products of whole numbers, looked up instead of
multiplied. Candidates are stored as bit planes: for eight dimensions at a time,
one byte holds the same bit of all eight components. For each group of eight
dimensions an anchor has a table of the sums of its components over all 256
subsets; a candidate's byte picks the sum, which is shifted by the plane's weight
and added up. Components are two's complement, so the highest plane counts
negative.

Anchors and candidates are dealt into a grid of blocks of bounded size, and every
cell scores its anchors against its candidates and keeps a few rows for each
anchor. A common label or vector therefore never gathers in one task. Each cell is
scored twice: for the positives, only rows of the anchor's own label; then, with
the positives known, for the negatives.

Rows with a null id, label or vector, or with a null or non-finite component, take
no part. A shorter vector counts as followed by zeros. Rows that share an id count
each on their own, but never as partners of their own id; anchors that share an id
count once, by the least label and vector. An anchor without positives, or a positive without negatives, gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import stored
from ordermart.llm.workers import map_arrow, ship_package

#: Rows of a grid cell: its anchors and its candidates.
ANCHORS, CANDIDATES = 1024, 8192
#: Anchors and candidates scored together within a cell.
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 64, 4096
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each positive, and the least share of the positive's score, in percent."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80


def quantised(embedding: str, scale: int) -> Column:
    """Each component times scale, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bytes (row, plane, group): the bits of eight components each, lowest plane first."""
    return np.stack([np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1) for bit in range(bits)], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums (group, subset, anchor) of the anchors' components over every subset of each eight dimensions."""
    return np.einsum("sd,agd->gsa", SUBSETS, anchors.reshape(len(anchors), -1, 8))


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (candidate, anchor), by lookups only."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for bit in range(planes.shape[1]):
        plane = tables[0][planes[:, bit, 0]]
        for group in range(1, planes.shape[2]):
            plane += tables[group][planes[:, bit, group]]
        plane <<= bit
        total += -plane if bit == planes.shape[1] - 1 else plane
    return total


def first_of_each(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the first n entries of each owner, by descending score, then by id."""
    order = np.lexsort((ids, -score, owner))
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < n]


def vectors_of(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of width columns, filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def planes_of(column: pa.ChunkedArray, bits: int) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return data.reshape(len(column), bits, -1)


class Cell:
    """The anchors and candidates of one grid cell, scored in parts of bounded size, the anchors label by label."""

    def __init__(self, anchors: pa.Table, candidates: pa.Table, width: int, bits: int, kind: type):
        self.order = np.argsort(anchors["label"].to_numpy(), kind="stable")
        self.vectors = vectors_of(anchors["vector"], width)
        self.labels, self.ids = anchors["label"].to_numpy(), anchors["anchor_id"].to_numpy()
        self.candidate_labels, self.candidate_ids = candidates["label"].to_numpy(), candidates["id"].to_numpy()
        self.planes, self.kind = planes_of(candidates["planes"], bits), kind

    def parts(self, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchors, candidates, scores) of anchors and the candidates of their own label, or of all candidates."""
        ends = np.flatnonzero(np.diff(self.labels[self.order])) + 1
        for group in np.split(self.order, ends) if same_label else [self.order]:
            rows = np.flatnonzero(self.candidate_labels == self.labels[group[0]]) if same_label else np.arange(len(self.planes))
            for a in range(0, len(group), ANCHORS_AT_ONCE):
                some = group[a : a + ANCHORS_AT_ONCE]
                tables = subset_sums(self.vectors[some]).astype(self.kind)
                for c in range(0, len(rows), CANDIDATES_AT_ONCE):
                    part = rows[c : c + CANDIDATES_AT_ONCE]
                    yield some, part, scores(tables, self.planes[part])


def mine(vectors: DataFrame, anchors: Column, mining: Mining = Mining(), id: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """Hard negatives of the rows that satisfy anchors: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    vectors holds whole-number ids, labels and vectors (array of long). A row's score is its inner
    product with the anchor; higher scores come first, ties by the smaller id. The
    positives of an anchor are its first other rows of the same label. The negatives of a
    positive are the first rows of other labels that score at most as high as it and at
    least the given share of it. Raises OverflowError if a score could exceed 56 bits.
    """
    spark = vectors.sparkSession
    usable = F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    rows = vectors.where(usable).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")
    )
    size = rows.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0)),
        F.coalesce(F.max(F.array_max("vector")), F.lit(0)), F.coalesce(F.min(F.array_min("vector")), F.lit(0)),
    ).collect()[0]
    n_rows, n_anchors, longest, highest, lowest = map(int, size)
    width, largest = -(-max(longest, 1) // 8) * 8, max(highest, -lowest, 1)
    bits = max(highest.bit_length(), (-lowest - 1).bit_length() if lowest < 0 else 0) + 1
    bound = width * largest << bits
    if bound >= 1 << 56:
        raise OverflowError("the vectors' components are too large for exact scores")
    kind = np.int32 if bound < 1 << 31 else np.int64
    across, down = -(-max(n_anchors, 1) // ANCHORS), -(-max(n_rows, 1) // CANDIDATES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            planes = bit_planes(vectors_of(table["vector"], width), bits) if batch.num_rows else []
            packed = pa.array([row.tobytes() for row in planes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), packed], names=["id", "label", "planes"])

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    packed = stored(map_arrow(rows.select("id", "label", "vector"), pack, "id long, label long, planes binary"), "bit-planes")
    candidates = packed.withColumn("down", F.pmod(F.xxhash64("id", "planes"), F.lit(down)).cast("int")).select("*", each(across).alias("across"))
    chosen = rows.where("is_anchor").groupBy(F.col("id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("least"))
    chosen = stored(chosen.select("anchor_id", "least.*"), "anchors")
    ship_package(spark)

    def over_grid(queries: DataFrame, score_cell, schema: str) -> DataFrame:
        dealt = queries.withColumn("across", F.pmod(F.xxhash64("anchor_id"), F.lit(across)).cast("int")).select("*", each(down).alias("down"))
        return dealt.groupBy("across", "down").cogroup(candidates.groupBy("across", "down")).applyInArrow(score_cell, schema)

    def closest(queries: pa.Table, others: pa.Table) -> pa.Table:
        """The first rows of the anchor's own label within the cell."""
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        if len(queries) and len(others):
            cell = Cell(queries, others, width, bits, kind)
            for some, part, score in cell.parts(same_label=True):
                score = score.astype(np.int64)
                itself = cell.candidate_ids[part][:, None] == cell.ids[some]
                score[itself] = np.iinfo(np.int64).min
                cut = np.partition(score, -min(mining.positives, len(part)), axis=0)[-min(mining.positives, len(part))]
                row, anchor = np.nonzero((score >= cut) & ~itself)
                keep = first_of_each(anchor, score[row, anchor], cell.candidate_ids[part][row], mining.positives)
                found.append((cell.ids[some][anchor[keep]], cell.candidate_ids[part][row[keep]], score[row[keep], anchor[keep]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    def almost_as_close(queries: pa.Table, others: pa.Table) -> pa.Table:
        """For each positive, the first rows of other labels within the cell that score high enough, but not higher."""
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 4]
        if len(queries) and len(others):
            cell = Cell(queries, others, width, bits, kind)
            bounds = vectors_of(queries["scores"], mining.positives)
            filled = np.arange(mining.positives) < np.array([len(x) for x in queries["scores"].to_pylist()])[:, None]
            places = vectors_of(queries["ranks"], mining.positives)
            least = -(-bounds * mining.least_percent // 100)
            lowest_of = np.where(filled, least, np.iinfo(np.int64).max).min(axis=1)
            highest_of = np.where(filled, bounds, np.iinfo(np.int64).min).max(axis=1)
            for some, part, score in cell.parts(same_label=False):
                near = (score >= lowest_of[some]) & (score <= highest_of[some])
                row, anchor = np.nonzero(near)
                other = cell.candidate_labels[part][row] != cell.labels[some][anchor]
                row, anchor = row[other], anchor[other]
                reached, ids = score[row, anchor].astype(np.int64), cell.candidate_ids[part][row]
                for k in range(mining.positives):
                    owner = some[anchor]
                    fits = np.flatnonzero(filled[owner, k] & (reached >= least[owner, k]) & (reached <= bounds[owner, k]))
                    keep = fits[first_of_each(anchor[fits], reached[fits], ids[fits], mining.negatives)]
                    found.append((cell.ids[owner[keep]], places[owner[keep], k], ids[keep], reached[keep]))
        return pa.table(dict(zip(("anchor_id", "place", "negative_id", "negative_score"), map(np.concatenate, zip(*found)))))

    def first(df: DataFrame, keys: list[str], score: str, other: str, n: int, rank: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
        return df.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= n)

    near = over_grid(chosen, closest, "anchor_id long, positive_id long, positive_score long")
    positives = stored(first(near, ["anchor_id"], "positive_score", "positive_id", mining.positives, "place"), "positives")
    reach = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("reach"))
    queries = chosen.join(reach, "anchor_id").select(
        "anchor_id", "label", "vector", F.col("reach.positive_score").alias("scores"), F.col("reach.place").cast("array<long>").alias("ranks")
    )
    negatives = over_grid(queries, almost_as_close, "anchor_id long, place long, negative_id long, negative_score long")
    ranked = first(negatives, ["anchor_id", "place"], "negative_score", "negative_id", mining.negatives, "rank")
    return ranked.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
