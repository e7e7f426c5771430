"""Removal of repeated passages against a plain search of all fifty words in a row, over many small batches."""

from __future__ import annotations

import random

import numpy as np

from ordermart.llm import line_dedup


def left_by_brute_force(rows: list[tuple[int, str | None]]) -> dict[int, list[str]]:
    """The words of each text outside every fifty that stand earlier (by id, then place) too."""
    met, left = set(), {}
    for i, text in sorted(rows):
        words, gone = (text or "").split(), set()
        for start in range(len(words) - 49):
            passage = tuple(words[start : start + 50])
            if passage in met:
                gone.update(range(start, start + 50))
            met.add(passage)
        left[i] = [word for k, word in enumerate(words) if k not in gone]
    return left


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    shared = [[word() for _ in range(rng.randrange(40, 140))] for _ in range(6)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, "")]
    for i in rng.sample(range(800), 60):
        words = []
        for _ in range(rng.randrange(1, 4)):
            passage = rng.choice(shared)
            cut = rng.randrange(20)
            words += [word() for _ in range(rng.randrange(30))] + passage[cut : len(passage) - rng.randrange(20)]
        rows.append((i, " ".join(words)))
    rows += [(i, rows[5][1]) for i in range(1000, 1030)]  # a large group of copies
    expected = left_by_brute_force(rows)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        found = {r.doc_id: (r.text or "").split() for r in line_dedup.remove_repeated(docs).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == expected
    assert sum(map(len, expected.values())) < sum(len((text or "").split()) for _, text in rows) / 2


def test_equal_blocks_of_a_batch():
    assert line_dedup.met(np.array([5, 7, 5, 9, 5, 7], np.int64)).tolist() == [1, 1, 2, 0, 2, 2]
    assert line_dedup.met(np.empty(0, np.int64)).tolist() == []
