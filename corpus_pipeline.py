"""A training corpus from raw documents: filter, deduplicate, decontaminate and encode.

Each stage is a function of the session, the documents so far and the folder of the
other tables. Its result is written as Parquet and read again as the next stage's
documents, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import bpe, decontamination, exact_dedup, ngram_join, toxicity
from ordermart.llm.queries import table
from ordermart.llm.tables import from_files, stored, unused, without_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    score = unused(docs, "_score")
    return toxicity.score(docs, model, score).where(F.col(score) < toxicity.PREDICTED_FROM).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates (five-word shingles, similarity of at least 0.8): the one with the least id."""
    docs = from_files(docs, "documents")
    classes = stored(ngram_join.near_duplicates(docs), "classes")
    first = classes.where("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct("doc_id", "locator")).alias("first"))
    joined = classes.where("n_shingles > 0").join(first, "component_id")
    return without_rows(docs, joined.where(F.col("locator") != F.col("first.locator")).select("locator"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, by the tokenizer in the folder TOKENIZER_DIR."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity filter", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
