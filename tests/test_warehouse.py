"""Stored raw tables and models: quarantine, erasure and lasting names."""

from __future__ import annotations

import pytest
from frames import assert_same_rows, data_dir, rows_of
from pyspark.sql import functions as F

from ordermart import runtime
from ordermart.operators import source_tests
from ordermart.plans import erasure, marts, pipeline, published, quarantine, staging
from ordermart.sources import loader, store
from ordermart.sources.tables import RAW_TABLES, parquet_catalog

ROOT = "sf0.001"
EARLY = "_loaded_at <= timestamp_ntz '2024-03-01 06:00:00'"


def fill(spark, warehouse, when="true", tables=quarantine.TABLES):
    raw = parquet_catalog(spark, data_dir(ROOT))
    for table in tables:
        loader.append_rows(spark, warehouse, table, raw(table).where(when))


def test_quarantined_superseded_and_kept_rows_add_up(spark, tmp_path):
    raw = parquet_catalog(spark, data_dir("odd"))
    counts = quarantine.daily_run(spark, raw, str(tmp_path), "first").collect()
    assert len(counts) == 8 and all(r.quarantined + r.superseded + r.kept == r.row_count == raw(r.table_name).count() for r in counts)
    kept = quarantine.kept_rows(spark, str(tmp_path))
    history = spark.read.parquet(pipeline.history_path(str(tmp_path)))
    assert history.count() == 28 and history.where("not success").count() == 0
    assert pipeline.read_mart(spark, str(tmp_path), "fct_orders").count() == kept("raw_orders").count()
    again = quarantine.set_aside(spark, kept, str(tmp_path / "again"), "second").collect()
    assert all((r.quarantined, r.superseded, r.kept) == (0, 0, r.row_count) for r in again)


def test_every_broken_rule_is_stored_with_its_row(spark):
    """Made-up payments: each breaks other rules."""
    columns = RAW_TABLES["raw_order_payments"].columns
    rows = [("a", "1", "boleto", "1", "5.00"), (None, "x", "cash", "99", "-1"), ("b", "1", None, "NaN", "five")]
    found = quarantine.judged(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), "raw_order_payments")
    broken = [set(r[quarantine.BROKEN]) for r in found.collect()]
    assert broken[0] == set()
    assert broken[1] == {"not_null(order_id)", "long(payment_sequential)", "in_set(payment_type)", "between(payment_installments)", "between(payment_value)"}
    assert broken[2] == {"not_null(payment_type)", "long(payment_installments)", "between(payment_installments)", "between(payment_value)", "double(payment_value)"}


def test_an_empty_table_stops_the_run_and_keeps_the_marts(spark, tmp_path):
    raw = parquet_catalog(spark, data_dir(ROOT))
    quarantine.daily_run(spark, raw, str(tmp_path), "good")
    before = pipeline.read_mart(spark, str(tmp_path), "fct_orders").count()
    with pytest.raises(Exception, match="raw_orders"):
        quarantine.daily_run(spark, lambda t: raw(t).where("false") if t == "raw_orders" else raw(t), str(tmp_path), "bad")
    assert pipeline.read_mart(spark, str(tmp_path), "fct_orders").count() == before > 0


def test_failed_source_tests_are_named(spark):
    with pytest.raises(source_tests.SourceTestsFailed, match=r"unique\(raw_orders.order_id\)"):
        source_tests.enforce(source_tests.run_source_tests(parquet_catalog(spark, data_dir("odd"))))


def test_erased_persons_leave_no_readable_row_or_version(spark, tmp_path, monkeypatch):
    warehouse = str(tmp_path)
    fill(spark, warehouse, EARLY)
    fill(spark, warehouse, f"not {EARLY}")
    raw = loader.raw_catalog(spark, warehouse)
    pipeline.build_marts(spark, staging.build_all(raw), warehouse)
    untouched = {t: rows_of(raw(t)) for t in ("raw_sellers", "raw_products")}
    persons = raw("raw_customers").where("customer_unique_id like '%0'").select("customer_unique_id").distinct()
    gone = [r[0] for r in persons.collect()]
    customers = {r[0] for r in raw("raw_customers").where(F.col("customer_unique_id").isin(gone)).collect()}
    orders = {r.order_id for r in raw("raw_orders").where(F.col("customer_id").isin(list(customers))).collect()} - {None}
    kept = {t: sorted(map(str, (r for r in rows_of(raw(t)) if r[0 if t != "raw_order_reviews" else 1] not in orders))) for t in erasure.CHILDREN}
    requests = spark.createDataFrame([(p,) for p in [*gone, gone[0], None, "unknown"]], "customer_unique_id string")

    first = erasure.erase_persons(spark, warehouse, requests)
    report = {r.table_name: r for r in first.report.collect()}
    assert len(report) == 5 and all(r.rows_removed > 0 and r.rows_before == r.rows_removed + r.rows_after == r.rows_removed + raw(t).count() for t, r in report.items())
    assert first.left_over == []
    assert {t: sorted(map(str, rows_of(raw(t)))) for t in erasure.CHILDREN} == kept
    assert {t: rows_of(raw(t)) for t in untouched} == untouched
    fact = pipeline.mart_path(warehouse, "fct_orders")
    assert store._commits(spark, fact).count() == 1 and not orders & {r.order_id for r in store.read_table(spark, fact).collect()}
    files = spark.read.option("recursiveFileLookup", True).parquet(f"{warehouse}/raw_orders")
    assert not orders & {r.order_id for r in files.collect()}  # nor do the files on disk hold them

    second = erasure.erase_persons(spark, warehouse, requests)
    assert [r.rows_removed for r in second.report.collect()] == [0] * 5


def test_folders_of_earlier_runs_are_reported_not_deleted(spark, tmp_path, monkeypatch):
    fill(spark, str(tmp_path), tables=["raw_sellers"])
    monkeypatch.setattr(runtime, "_made", set())
    before, after, left = loader.remove_rows(spark, str(tmp_path), "raw_sellers", lambda df: df.where("seller_state = 'SP'"))
    assert before > after == loader.raw_table(spark, str(tmp_path), "raw_sellers").count() and len(left) == 1
    assert spark.read.parquet(left[0]).count() == before


def test_removed_rows_do_not_come_back_with_the_next_load(spark, tmp_path):
    """Made-up landing file."""
    (tmp_path / "sellers.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\na,1,x,SP\nb,2,y,RJ\n")
    load = lambda: loader.load_table(spark, RAW_TABLES["raw_sellers"], str(tmp_path / "sellers.csv"), str(tmp_path / "wh"), "2025-01-01 06:00:00")
    assert load().rows_loaded == 2
    assert loader.remove_rows(spark, str(tmp_path / "wh"), "raw_sellers", lambda df: df.where("seller_id != 'a'"))[:2] == (2, 1)
    assert load().status == loader.SKIPPED
    assert [r.seller_id for r in loader.raw_table(spark, str(tmp_path / "wh"), "raw_sellers").collect()] == ["b"]


def test_a_new_session_reads_published_models_by_name(spark, tmp_path):
    warehouse = str(tmp_path)
    fill(spark, warehouse, EARLY)
    published.publish(spark, warehouse)
    built = {name: pipeline.read_mart(spark, warehouse, name).count() for name in marts.MART_NAMES}
    fill(spark, warehouse, f"not {EARLY}")
    later = spark.newSession()
    assert len(published.attach(later, warehouse)) == 11
    full = staging.build_all(parquet_catalog(spark, data_dir(ROOT)))
    assert_same_rows(rows_of(later.sql("select * from stg_orders")), rows_of(full["stg_orders"]))
    assert {name: later.table(name).count() for name in marts.MART_NAMES} == built
    published.publish(later, warehouse)
    assert published.published(later, warehouse).count() == 11
    assert published.read(later, warehouse, "fct_orders").count() == full["stg_orders"].count() > built["fct_orders"]
    for unknown in ("nothing", "x' or '1'='1"):
        with pytest.raises(LookupError):
            published.read(later, warehouse, unknown)
