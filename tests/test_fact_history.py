"""Monthly versions of the order fact against the fact over the raw rows known at each run."""

from __future__ import annotations

from datetime import datetime

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from ordermart.plans import fact_history, incremental
from ordermart.sources.layers import VersionRemoved
from ordermart.sources.tables import RAW_TABLES, parquet_catalog, table_path


def test_runs_at_or_after_a_load(spark):
    loads = [datetime(2024, 7, 1, 6), datetime(2024, 7, 1, 6, 0, 1), datetime(2024, 12, 31), datetime(2024, 2, 1)]
    found = spark.createDataFrame([(t,) for t in loads], "t timestamp_ntz").coalesce(1).select(fact_history.run_of(F.col("t"))).collect()
    assert [r[0] for r in found] == [datetime(2024, 7, 1, 6), datetime(2024, 8, 1, 6), datetime(2025, 1, 1, 6), datetime(2024, 2, 1, 6)]


def test_versions_equal_the_fact_known_at_each_run(spark, tmp_path):
    raw = parquet_catalog(spark, data_dir("sf0.001"))
    keep_from = datetime(2024, 11, 1, 6)
    table = fact_history.keep_versions(spark, raw, str(tmp_path / "fact"), datetime(2024, 9, 1, 6), keep_from)
    found = fact_history.version_totals(table).collect()
    assert found[0].version_at == keep_from and len({r.version_at for r in found}) == len(found) > 2
    for r in (found[0], found[1], found[-1]):
        known = incremental.fact_over(lambda name: raw(name).where(F.col("_loaded_at") <= F.lit(r.version_at)))
        orders, delivered, items, gmv = known.agg(F.count("*"), F.count_if("is_delivered"), F.sum("items_count"), F.sum("items_revenue")).head()
        assert (r.orders, r.delivered_orders, r.items) == (orders, delivered, items) and r.gmv == pytest.approx(gmv)
    with pytest.raises(VersionRemoved):
        table.read(0)
    again = fact_history.keep_versions(spark, raw, table.path, datetime(2024, 9, 1, 6), keep_from)
    assert again.versions() == table.versions() and len(again.log()) == len(table.log())


def test_changes_of_all_runs_shuffle_each_table_once(spark, tmp_path):
    for table in incremental.ORDER_TABLES:
        spark.createDataFrame([], RAW_TABLES[table].schema).write.parquet(table_path(str(tmp_path), table))
    changes = incremental.fact_changes(parquet_catalog(spark, str(tmp_path)), lambda time: fact_history.run_of(time).cast("string"))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == len(incremental.ORDER_TABLES) + 1  # reviews go by review, then by order
