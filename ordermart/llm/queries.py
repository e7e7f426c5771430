"""The text jobs over a folder of tables (documents, pages, benchmark, labels), with the parameters used in production."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import bpe, collocations, decontamination, exact_dedup, hard_negatives, html_text, line_dedup, ngram_join, pii, secret_scan, toxicity, word_pieces
from ordermart.llm.workers import map_arrow


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that another document, or an earlier place, already holds."""
    return line_dedup.remove_repeated(table(spark, sf_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of near-duplicate documents: sets of four-word shingles with a Jaccard similarity of at least 0.85."""
    return ngram_join.near_duplicates(table(spark, sf_dir, "documents"), ngram_join.Likeness(words=4, percent=85)).drop("locator")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    return pii.personal_data_report(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    return toxicity.toxicity_report(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items occur in which documents, allowing for substituted words."""
    return decontamination.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")).drop("locator")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    return secret_scan.secret_report(table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: one row per document."""
    return exact_dedup.find_copies(table(spark, sf_dir, "documents")).drop("locator")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(table(spark, sf_dir, "pages"))


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the text decoded from them, for every document.

    Encoding and decoding run in one pass, so the ids need not travel back to the JVM.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe.read_tokenizer(tokenizer_path))  # a vocabulary file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.bpe_of(shared.value)
        decimals = bpe.Pieces({i: b",%d" % i for i in range(coder.width + len(coder.added))})
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            rows = [
                (len(ids), hashlib.sha256(decimals.join(ids)[1:]).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest())
                for ids in coder.encode_batch(texts)
            ]
            counts, id_digests, text_digests = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the tokenizer in the folder TOKENIZER_DIR."""
    return token_digests(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """As token_digests, with the word pieces of a SentencePiece model."""
    shared = docs.sparkSession.sparkContext.broadcast(word_pieces.read_model(model_path))  # a model file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_pieces.pieces_of(shared.value)
        decimals = bpe.Pieces({i: b",%d" % i for i in range(len(coder.silent))})
        for batch in batches:
            rows = [
                (len(ids), hashlib.sha256(decimals.join(ids)[1:]).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest())
                for ids in coder.encode_batch(text.as_py() for text in batch.column("text"))
            ]
            digests = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *digests], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word-piece counts and digests of every document, with the model in the folder TOKENIZER_DIR."""
    return piece_digests(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def negatives_of_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh label is moved on by one, so that close rows of other labels exist."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", label.alias("label"), hard_negatives.quantised("embedding", 256).alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def phrases_of_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two thousand strongest collocations of two to five words in each language."""
    return collocations.mine(table(spark, sf_dir, "documents"))
