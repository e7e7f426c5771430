"""Toxicity scores by weak supervision.

Many voters look at a text: each term of a lexicon (words and word beginnings that
labelled toxic texts use far more than others) and a few patterns. A generative
label model estimates how often each voter fires on toxic and on clean
texts, and how voters correlate beyond that; correlated voters share their
weight. Its posterior probabilities are the labels of a linear classifier over
the terms, which then scores every whole text.

The lexicon, the label model and the classifier are fitted on a sample of labelled
rows of bounded size; the score reads nothing but the text.

Defined results: null and empty texts get the score of a text without any term;
without labelled texts of both classes every score is 0. Every row gets one result
row. Of several labels of one document, toxic wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.hashing import Layout, laid_out, mix
from ordermart.llm.tables import stored
from ordermart.llm.workers import map_arrow

#: Bytes of words in lower-cased text: letters, digits and all of any other script.
IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
#: Lengths, in bytes, of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6)
PATTERNS = (re.compile(r"!{2,}"), re.compile(r"\b[A-Z]{4,}\b(?:\W+[A-Z]{3,}\b){2,}"), re.compile(r"\w\*{2,}\w*"))
PREDICTED_FROM = 0.7
#: Correlation within the classes from which two voters depend on each other.
CORRELATED = 0.6
#: Weight of the labelled rates in the label model; a lone voter cannot be judged by agreement with others.
LABEL_WEIGHT = 5


def terms_of(texts: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Text number and term of every word and word beginning; terms are 64-bit hashes."""
    starts, ends = texts.runs(IN_WORD)
    owner = texts.text_of(starts)
    owners, terms = [owner], [texts.hashes(starts, ends)]
    for length in BEGINNINGS:
        long = ends - starts > length
        owners.append(owner[long])
        terms.append(mix(texts.hashes(starts[long], starts[long] + length) + np.uint64(length)))
    return np.concatenate(owners), np.concatenate(terms)


@dataclass
class Lexicon:
    """Terms in ascending order, with a table that rules out most other terms at once."""

    terms: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.terms >> np.uint64(48)] = True

    def found(self, texts: Layout) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text number and term number."""
        owner, terms = terms_of(texts)
        near = np.flatnonzero(self.maybe[terms >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.terms, terms[near]), len(self.terms) - 1)
        hit = self.terms[at] == terms[near]
        pairs = np.unique(owner[near][hit] * len(self.terms) + at[hit])
        return pairs // len(self.terms), pairs % len(self.terms)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """text and toxic of at most rows labelled documents, chosen by a hash of their id."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # rows bounds its size


def mine_lexicon(sample: DataFrame, size: int, least: int = 5, log_odds: float = 2.0) -> np.ndarray:
    """The terms most typical of toxic texts: those whose log odds ratio is surely above log_odds, the most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
            at = 0
            counted = [(np.empty(0, np.uint64), np.empty(0, bool))]
            for texts, layout in laid_out(text.as_py().lower() if text.is_valid else None for text in batch.column("text")):
                owner, terms = terms_of(layout)
                pairs = np.unique(np.stack([terms, (owner + at).astype(np.uint64)], 1), axis=0) if len(terms) else np.empty((0, 2), np.uint64)
                counted.append((pairs[:, 0], toxic[pairs[:, 1].astype(np.int64)]))
                at += len(texts)
            terms, where = np.unique(np.concatenate([t for t, _ in counted]), return_inverse=True)
            in_toxic = np.bincount(where, np.concatenate([y for _, y in counted]), len(terms)).astype(np.int64)
            in_all = np.bincount(where, minlength=len(terms))
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(in_toxic), pa.array(in_all)], names=["term", "in_toxic", "in_all"])

    totals = sample.agg(F.count("*").alias("n"), F.sum((F.col("toxic") > 0).cast("long")).alias("toxic")).first()
    toxic, clean = totals.toxic or 0, totals.n - (totals.toxic or 0)
    if not toxic or not clean:
        return np.empty(0, np.uint64)
    counts = map_arrow(sample, count, "term long, in_toxic long, in_all long").groupBy("term").agg(F.sum("in_toxic").alias("a"), F.sum("in_all").alias("n"))
    a, b = F.col("a") + 0.5, F.col("n") - F.col("a") + 0.5
    surely = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - 2 * F.sqrt(1 / a + 1 / b)
    best = counts.where(F.col("a") >= least).where(surely > log_odds).orderBy(F.desc("a"), "term").limit(size).select("term").collect()
    return np.sort(np.array([row.term for row in best], np.int64).view(np.uint64))


def votes_of(sample: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Which voters fire (a row per sampled text, a column per term and pattern), and the texts' labels."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired: list[list[int]] = []
            texts = batch.column("text").to_pylist()
            for lowered, layout in laid_out((text or "").lower() for text in texts):
                first = len(fired)
                fired.extend([] for _ in lowered)
                for owner, term in zip(*(x.tolist() for x in lexicon.found(layout))):
                    fired[first + owner].append(term)
            for voters, text in zip(fired, texts):
                voters.extend(len(lexicon.terms) + i for i, pattern in enumerate(PATTERNS) if pattern.search(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32())), batch.column("toxic").cast(pa.int32())], names=["fired", "toxic"])

    rows = map_arrow(sample, vote, "fired array<int>, toxic int").collect()  # at most as many as the sample has, some numbers each
    votes = np.zeros((len(rows), len(lexicon.terms) + len(PATTERNS)), np.float32)
    for row, found in zip(votes, rows):
        row[found.fired] = 1
    return votes, np.array([float(row.toxic > 0) for row in rows])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def with_mean(odds: np.ndarray, mean: float) -> np.ndarray:
    """Probabilities whose log odds are the given ones plus one constant, which gives them the wanted mean."""
    low, high = -60.0, 60.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if sigmoid(odds + middle).mean() < mean else (low, middle)
    return sigmoid(odds + low)


def label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of toxic for each row of votes.

    known holds the labels. They give the share of toxic texts, and each voter's rates as a prior
    that weighs LABEL_WEIGHT times as much as the votes; a label does not decide its own text's posterior.

    Expectation-maximisation over each voter's rates on toxic and clean texts. Voters whose votes
    correlate strongly within the classes count as one voter.
    """
    seen_toxic, seen_clean = LABEL_WEIGHT * known @ votes, LABEL_WEIGHT * (1 - known) @ votes
    posterior = np.where(votes.sum(1) >= 2, 0.9, 0.02)
    for _ in range(rounds):
        on_toxic = (posterior @ votes + seen_toxic + 0.1) / (posterior.sum() + LABEL_WEIGHT * known.sum() + 1)
        on_clean = ((1 - posterior) @ votes + seen_clean + 0.01) / ((1 - posterior).sum() + LABEL_WEIGHT * (1 - known).sum() + 1)
        expected = np.outer(posterior, on_toxic) + np.outer(1 - posterior, on_clean)
        rest = (votes - expected).astype(np.float32)
        spread = np.sqrt((rest**2).sum(0)) + 1e-6
        together = ((rest.T @ rest) / np.outer(spread, spread) > CORRELATED).astype(np.float32)
        np.fill_diagonal(together, 1)
        shares = votes / np.maximum(votes @ together, 1)  # of the correlated voters, those that fire on a text share one vote
        updated = with_mean(shares @ (np.log(on_toxic) - np.log(on_clean)), known.mean())  # a silent voter abstains: its term may belong to another language
        if np.abs(updated - posterior).max() < 1e-4:
            return updated
        posterior = updated
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 15, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft labels, by Newton's method with steps of bounded size."""
    inputs = np.column_stack([np.ones(len(features), np.float32), features])
    ridge = np.full(inputs.shape[1], penalty)
    ridge[0] = 1e-8
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        predicted = sigmoid(inputs @ weights.astype(np.float32))
        slope = inputs.T @ (predicted - target).astype(np.float32) / len(target) + ridge * weights
        curve = (inputs * (predicted * (1 - predicted)).astype(np.float32)[:, None]).T @ inputs / len(target)
        step = np.linalg.solve(curve + np.diag(ridge), slope)
        step *= min(1, 3 / max(1e-9, np.abs(step).max()))
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights[1:], float(weights[0])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = []
        for lowered, layout in laid_out((text or "").lower() for text in texts):
            owner, term = self.lexicon.found(layout)
            out.append(self.intercept + np.bincount(owner, self.weights[term], len(lowered)))
        return sigmoid(np.concatenate(out)) if out else np.empty(0)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 12_000, size: int = 600) -> ToxicityModel | None:
    """Fit on at most rows labelled documents, with a lexicon of at most size terms; None without both classes."""
    sample = stored(labelled_sample(docs, labels, rows).repartition(6), "toxicity-sample")
    terms = mine_lexicon(sample, size)
    if not len(terms):
        return None
    lexicon = Lexicon(terms)
    votes, known = votes_of(sample, lexicon)
    weights, intercept = fit_linear(votes[:, : len(terms)], label_model(votes, known))
    return ToxicityModel(lexicon, weights, intercept)


def score(docs: DataFrame, model: ToxicityModel | None, name: str = "score") -> DataFrame:
    """docs with the score of the text, between 0 and 1, in place of any column of that name."""
    rest = [c for c in docs.columns if c != name]
    if model is None:
        return docs.select(*rest, F.lit(0.0).alias(name))
    schema = docs.select(*rest, F.lit(0.0).alias(name)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), scores], names=[*rest, name])

    return map_arrow(docs.select(*rest), run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: one in three, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) of every document; held-out labels are not learned from."""
    model = fit(docs, labels.where(~held_out()))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
