"""Word pieces against the sentencepiece library, both ways."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ordermart.llm import queries, word_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["a", "th", "ing", " ", "  ", "   ", "\n", "\t", "é", "▁", "😀", "漢字", "ﬁ", "\x00", "<s>", "12", ". ", "�", "-", "The ", "é"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def coder():
    return word_pieces.WordPieces(word_pieces.read_model(MODEL))


def test_ids_and_texts_equal_the_library(library, coder):
    rng = random.Random(5)
    texts = ["".join(rng.choices(ODD, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["ab" * 2000, " " * 333, "x" * 5000, "漢" * 100]
    ids = [row.tolist() for row in coder.encode_batch(texts)]
    assert ids == library.encode(texts)
    assert [coder.decode(np.array(row, np.int64)) for row in ids] == library.decode(ids)


def test_any_ids_decode_as_the_library_does(library, coder):
    rng = random.Random(6)
    rows = [[rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randrange(7))] for _ in range(3000)]
    assert [coder.decode(np.array(row, np.int64)) for row in rows] == library.decode(rows)


def test_a_full_table_starts_afresh(monkeypatch, library, coder):
    monkeypatch.setattr(word_pieces, "MOST_CHUNKS", 50)
    monkeypatch.setattr(word_pieces, "TOGETHER", 100)
    texts = [f"word{i} and {i * 7} more" for i in range(300)]
    assert [row.tolist() for row in coder.encode_batch(texts)] == library.encode(texts)


def test_columns_nulls_and_repeated_rows(spark, library):
    rows = [(1, None, "x"), (2, "", "y"), (3, "Same text", "z"), (3, "Same text", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    encoded = word_pieces.encode(docs, MODEL)
    assert encoded.columns == ["doc_id", "text", "piece_ids"]
    found = sorted((r.doc_id, r.piece_ids) for r in encoded.collect())
    same = library.encode("Same text")
    assert found == [(1, []), (2, []), (3, same), (3, same)]
    assert sorted(r.decoded for r in word_pieces.decode(encoded, MODEL).collect()) == ["", "", "Same text", "Same text"]
    assert word_pieces.encode(docs.limit(0), MODEL).count() == 0
    digests = {r.doc_id: r for r in queries.piece_digests(docs, MODEL).collect()}
    assert digests[1].n_tokens == 0 and digests[1].ids_sha256 == digests[2].decoded_sha256 and digests[3].n_tokens == len(same)
