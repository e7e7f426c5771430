"""Incremental merges, upserts, streams and mart publishing: grouping, restarts and failures."""

from __future__ import annotations

import os

import pytest
from frames import assert_same_rows, data_dir, rows_of
from pyspark.sql import functions as F

from ordermart.plans import incremental, pipeline, staging
from ordermart.sources import store
from ordermart.sources.layers import LayeredTable, VersionRemoved
from ordermart.sources.tables import RAW_TABLES, parquet_catalog, table_path
from ordermart.streaming import jobs as streaming

ROOT = "sf0.001"
CUT = "2024-07-01 06:00:00"


def as_of(raw, label):
    return lambda name: raw(name).where(F.col("_loaded_at") <= F.lit(label).cast("timestamp_ntz"))


def data_files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("part-*.parquet") if "_versions" not in str(f)}


def test_each_merged_load_leaves_the_fact_as_of_that_load(spark, tmp_path):
    raw = parquet_catalog(spark, data_dir(ROOT))
    table = incremental.maintain_fact(spark, raw, str(tmp_path / "fact"), CUT)
    versions = table.versions()
    assert [label for _, label in versions[1:]] == incremental.load_labels(raw, incremental.ORDER_TABLES, CUT)
    assert_same_rows(rows_of(table.read()), rows_of(incremental.fact_over(raw)))
    for version, label in versions[:: len(versions) // 4]:
        assert_same_rows(rows_of(table.read(version)), rows_of(incremental.fact_over(as_of(raw, label))))


def test_fact_merge_resumes_after_a_restart_and_keeps_all_files(spark, tmp_path):
    raw = parquet_catalog(spark, data_dir(ROOT))
    loads = incremental.load_labels(raw, incremental.ORDER_TABLES, CUT)
    first = incremental.maintain_fact(spark, raw, str(tmp_path), CUT, until=loads[3])
    assert first.last_label() == loads[3]
    files = data_files(tmp_path)
    resumed = incremental.maintain_fact(spark, raw, str(tmp_path), CUT)
    assert files.items() <= data_files(tmp_path).items()
    assert_same_rows(rows_of(resumed.read()), rows_of(incremental.fact_over(raw)))
    assert len(resumed.versions()) == 1 + len(loads)
    again = incremental.maintain_fact(spark, raw, str(tmp_path), CUT)
    assert len(again.versions()) == 1 + len(loads)


def test_a_review_that_moves_to_another_order_changes_both(spark, tmp_path):
    """Made-up rows: a later load attaches review r to order b, so order a loses it."""
    times = ["2024-01-01 06:00:00", "2024-01-02 06:00:00"]
    order = lambda o: (o, "c", "delivered", times[0], None, None, None, None, times[0], "f")
    review = lambda o, t: ("r", o, "5", None, "good", times[0], None, t, "f")
    rows = {"raw_orders": [order("a"), order("b")], "raw_order_reviews": [review("a", times[0]), review("b", times[1])], "raw_order_items": [], "raw_order_payments": []}

    def raw(name):
        schema = RAW_TABLES[name].schema
        text = spark.createDataFrame(rows[name], ", ".join(f"{c} string" for c in schema.names))
        return text.withColumn("_loaded_at", F.col("_loaded_at").cast("timestamp_ntz"))

    table = incremental.maintain_fact(spark, raw, str(tmp_path), times[0])
    scores = lambda version: {r.order_id: r.review_score for r in table.read(version).collect()}
    assert scores(0) == {"a": 5, "b": None} and scores(1) == {"a": None, "b": 5}


def test_upserts_one_load_at_a_time_and_again(spark, tmp_path):
    raw_orders = parquet_catalog(spark, data_dir(ROOT))("raw_orders")
    expected = rows_of(staging.stg_orders(raw_orders))
    half = raw_orders.where(F.col("_loaded_at") <= F.lit(CUT).cast("timestamp_ntz"))
    incremental.maintain_staged_orders(spark, half, str(tmp_path))
    table = incremental.maintain_staged_orders(spark, raw_orders, str(tmp_path))
    assert_same_rows(rows_of(table.read()), expected)
    count = len(table.versions())
    assert count == raw_orders.select("_loaded_at").distinct().count()
    assert len(incremental.maintain_staged_orders(spark, raw_orders, str(tmp_path)).versions()) == count
    batch = raw_orders.where(F.col("_loaded_at") == F.lit(table.versions()[count // 2][1]).cast("timestamp_ntz"))
    assert_same_rows(rows_of(incremental.upsert_latest(table.read(), batch, staging.STG_ORDERS)), expected)


def test_compaction_rewrites_only_touched_partitions_and_old_versions_go(spark, tmp_path):
    schema = "id long, month string, value string"
    frame = lambda rows, columns=schema: spark.createDataFrame(rows, columns)
    table = LayeredTable(spark, str(tmp_path), frame([]).schema, ("id",), "month")
    table.build(frame([(i, f"2024-0{1 + i % 4}", "old") for i in range(12)]), "0")
    untouched = data_files(tmp_path)
    changes = [(1, "2024-02", "new", "1"), (1, "2024-02", "newer", "2"), (2, "2024-09", "moved", "2"), (50, None, "added", "3")]
    table.merge(frame(changes, schema + ", load string"), "load", ["1", "2", "3"])
    table.merge(frame([(1, "2024-02", "late", "1")], schema + ", load string"), "load", ["1"])  # already merged
    assert {r.id: r.value for r in table.read(1).collect()}[1] == "new"
    before = sorted(map(tuple, table.read().fillna("-").collect()))
    assert {i: v for i, _, v in before} == {i: "old" for i in range(12)} | {1: "newer", 2: "moved", 50: "added"}
    assert table.compact() == ["2024-02", "2024-03", "2024-09", "none"] and table.compact() == []
    assert sorted(map(tuple, table.read().fillna("-").collect())) == before
    assert untouched.items() <= data_files(tmp_path).items()
    with pytest.raises(ValueError, match="compact"):
        table.remove_versions(2)
    assert table.remove_versions(4) == []  # this run wrote them, so they are deleted
    assert sorted(map(tuple, table.read().fillna("-").collect())) == before and table.versions() == [(4, "3")]
    assert not any("_layer=" in f or "_part=2024-02" in f and f in untouched for f in data_files(tmp_path))
    with pytest.raises(VersionRemoved):
        table.read(1)


def test_stream_rerun_applies_nothing_twice(spark, tmp_path):
    work = str(tmp_path / "stream")
    source = table_path(data_dir(ROOT), "raw_orders")
    first = rows_of(streaming.stream_latest_orders(spark, source, work))
    commits = spark.read.parquet(os.path.join(work, "stg_orders", store.COMMITS)).count()
    second = rows_of(streaming.stream_latest_orders(spark, source, work))
    assert spark.read.parquet(os.path.join(work, "stg_orders", store.COMMITS)).count() == commits
    assert_same_rows(second, first)


def test_stream_batch_replayed_after_commit_is_skipped(spark, tmp_path):
    work = str(tmp_path / "gate")
    raw_orders = parquet_catalog(spark, data_dir(ROOT))("raw_orders")
    apply = streaming.gate_counts_sink(spark, work)
    apply(raw_orders, 0)
    once = rows_of(store.read_table(spark, f"{work}/gate_counts"))
    apply(raw_orders, 0)
    assert_same_rows(rows_of(store.read_table(spark, f"{work}/gate_counts")), once)


def test_mart_rebuild_replaces_and_failed_rebuild_keeps_previous(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    stg = staging.build_all(parquet_catalog(spark, data_dir(ROOT)))
    first = {r["mart"]: r["row_count"] for r in pipeline.build_marts(spark, stg, warehouse).collect()}
    second = {r["mart"]: r["row_count"] for r in pipeline.build_marts(spark, stg, warehouse).collect()}
    assert first == second
    for name, n in first.items():
        assert pipeline.read_mart(spark, warehouse, name).count() == n
    bad = spark.createDataFrame([("x",)], "v string").select(F.raise_error(F.lit("rebuild failed")).alias("v"))
    with pytest.raises(Exception, match="rebuild failed"):
        store.publish_table(bad, pipeline.mart_path(warehouse, "fct_orders"))
    assert pipeline.read_mart(spark, warehouse, "fct_orders").count() == first["fct_orders"]


def test_staging_publishes_nothing_when_a_model_fails_to_type(spark, tmp_path):
    good = parquet_catalog(spark, data_dir(ROOT))

    def broken(name):
        df = good(name)
        return df.withColumn("price", F.lit("not a number")) if name == "raw_order_items" else df

    for view in staging.MODELS:
        spark.catalog.dropTempView(view)
    with pytest.raises(Exception, match="price"):
        pipeline.build_staging(spark, broken)
    assert not any(t.name in staging.MODELS for t in spark.catalog.listTables())


def test_a_load_time_with_a_fraction_of_a_second_is_merged(spark, tmp_path):
    raw = parquet_catalog(spark, data_dir("sf0.001"))("raw_orders").where("order_id is not null").limit(1)
    loads = [raw.withColumn("_loaded_at", F.lit(f"2024-01-01 06:00:00{x}").cast("timestamp_ntz")).withColumn("order_status", F.lit(x)) for x in ("", ".25", ".3")]
    table = incremental.maintain_staged_orders(spark, loads[1].union(loads[0]).union(loads[2]), str(tmp_path / "orders"))
    assert [table.read(v).collect()[0].order_status for v in range(3)] == ["", ".25", ".3"]
