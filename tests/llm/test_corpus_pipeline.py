"""Every stage of the corpus pipeline on small, made-up rows: nulls, repeated rows, an empty table and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("dropped", "found", "_locator", "_score", "_at", "_gone", "locator", "digest")
SCHEMA = ", ".join(["doc_id long", "text string", *(f"{name} string" for name in CLASHING)])


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents 0-79 are clean, 100-179 toxic; then an exact copy, a near copy, a benchmark passage, and odd rows."""
    folder = tmp_path_factory.mktemp("tables")
    near = prose(5).split()
    rows = [(i, prose(i)) for i in range(80)] + [(i, f"{prose(i)} grumblefoo zorkish{i % 9}") for i in range(100, 180)]
    rows += [(200, prose(3).upper()), (201, " ".join([*near[:-1], "changed"])), (202, f"{prose(900)} {prose(901, 40)}")]
    rows += [(300, None), (301, ""), (302, "short"), (303, "twice"), (303, "twice"), (None, "no id")]
    names = [f"{name} of the row" for name in CLASHING]
    spark.createDataFrame([(*row, *names) for row in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in [*range(80), *range(100, 180)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(901, 40)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


EXPECTED_LOSSES = {
    "toxicity filter": set(range(100, 180)),
    "exact deduplication": {3, 300},
    "near-duplicate removal": {200, 201},
    "benchmark decontamination": {202},
    "token encoding": set(),
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_alone(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = stage(spark, docs, tables)
    assert result.columns == docs.columns + (["token_ids"] if name == "token encoding" else [])
    kept = {r.doc_id: r for r in result.collect()}
    assert {r.doc_id for r in docs.collect()} - set(kept) == EXPECTED_LOSSES[name]
    assert all(r[column] == f"{column} of the row" for r in kept.values() for column in CLASHING)
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_all_stages_together(spark, tables):
    result = corpus_pipeline.run(spark, tables).select("doc_id", F.size("token_ids").alias("n")).collect()
    left = [r.doc_id for r in result]
    assert len(left) == len(set(left)) and not set(left) & (set(range(100, 180)) | {3, 201, 202, 300})
    assert set(range(80)) - {3} <= set(left) and {200, 301, 302, 303, None} <= set(left)
