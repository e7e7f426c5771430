"""The gate and the daily run on tiny landing files written by the test (all rows made up)."""

from __future__ import annotations

import pytest
from frames import data_dir

from ordermart.operators import quality
from ordermart.plans import pipeline
from ordermart.sources import loader, store
from ordermart.sources.tables import RAW_TABLES, parquet_catalog

ROWS = {
    "raw_orders": ["o1,c1,delivered,2024-01-01 10:00:00,,,2024-01-05 10:00:00,2024-01-10 00:00:00"],
    "raw_order_items": ["o1,1,p1,s1,2024-01-02 00:00:00,10.00,1.00"],
    "raw_order_payments": ["o1,1,boleto,1,11.00"],
    "raw_order_reviews": ["r1,o1,5,,ok,2024-01-06 00:00:00,2024-01-07 00:00:00"],
    "raw_customers": ["c1,u1,01000,city,SP"],
    "raw_sellers": ["s1,02000,city,RJ"],
    "raw_products": ["p1,casa,10,100,1,500,10,10,10"],
    "raw_category_translation": ["casa,home"],
    "raw_geolocation": ["01000,-23.5,-46.6,city,SP"],
}


def landing(tmp_path, repeat_order: bool):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, spec in RAW_TABLES.items():
        lines = [",".join(spec.columns)] + ROWS[name] + (ROWS[name] if repeat_order and name == "raw_orders" else [])
        (folder / spec.file_name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return loader.default_sources(str(folder))


def test_gate_stores_results_then_names_failed_suites(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    with pytest.raises(quality.GateFailed) as failed:
        pipeline.validate_checkpoint(parquet_catalog(spark, data_dir("sf0.001")), warehouse, "run_1", enforce=True)
    assert "raw_orders" in failed.value.suites
    stored = spark.read.parquet(pipeline.history_path(warehouse))
    assert stored.where("run_name = 'run_1'").count() == 28


def test_clean_run_builds_and_tests(spark, tmp_path):
    report = pipeline.daily_run(spark, landing(tmp_path, False), str(tmp_path / "wh"), "2024-01-08 06:00:00", "run_1")
    assert report.outcomes == {"load": "succeeded", "gate": "succeeded", "build": "succeeded", "test": "succeeded"}
    fct = pipeline.read_mart(spark, str(tmp_path / "wh"), "fct_orders").collect()
    assert [(r["order_id"], r["items_revenue"], r["total_paid"], r["is_on_time"]) for r in fct] == [("o1", 10.0, 11.0, True)]


def test_failed_gate_stops_the_run_and_leaves_marts(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    first = tmp_path / "first"
    first.mkdir()
    pipeline.daily_run(spark, landing(first, False), warehouse, "2024-01-08 06:00:00", "run_1")
    before = store.current_version(spark, pipeline.mart_path(warehouse, "fct_orders"))
    second = tmp_path / "second"
    second.mkdir()
    with pytest.raises(pipeline.RunFailed) as failed:
        pipeline.daily_run(spark, landing(second, True), warehouse, "2024-01-09 06:00:00", "run_2")
    assert failed.value.report.failed_step == "gate"
    assert failed.value.report.outcomes == {"load": "succeeded", "gate": "failed", "build": "not_run", "test": "not_run"}
    assert store.current_version(spark, pipeline.mart_path(warehouse, "fct_orders")) == before
    runs = {r[0] for r in spark.read.parquet(pipeline.history_path(warehouse)).select("run_name").distinct().collect()}
    assert runs == {"run_1", "run_2"}
