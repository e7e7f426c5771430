"""Streams fed in several micro-batches, with loads split over them and stops between commits, end equal to the batch result."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

import pytest
from frames import assert_same_rows, data_dir, rows_of
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.sources import store
from ordermart.sources.tables import RAW_TABLES, parquet_catalog, table_path
from ordermart.streaming import jobs as streaming

ROOT = "sf0.001"


class Stopped(Exception):
    pass


def apply_with_stop(monkeypatch, sink, batch: DataFrame, batch_id: int, commits: int) -> None:
    """Apply a batch, stopped after so many commits, then again as a restart does."""
    publish, done = store.publish_table, []

    def limited(*args, **kwargs):
        if len(done) == commits:
            raise Stopped
        done.append(publish(*args, **kwargs))

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish_table", limited)
        with pytest.raises(Stopped):
            sink(batch, batch_id)
    sink(batch, batch_id)


def halves(df: DataFrame) -> list[DataFrame]:
    """Rows dealt by their content, so that most loads and many orders are in both parts."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(2))
    return [df.where(part == i) for i in (0, 1)]


@pytest.mark.parametrize("commits", [1, 3])
def test_daily_gmv_over_two_batches_and_a_stop(spark, tmp_path, monkeypatch, commits):
    raw = parquet_catalog(spark, data_dir(ROOT))
    parts = zip(*(halves(streaming._envelope(raw(t), t)) for t in streaming.GMV_TABLES))
    first, second = (reduce(DataFrame.unionByName, part) for part in parts)
    sink = streaming.gmv_sink(spark, str(tmp_path))
    sink(first, 0)
    apply_with_stop(monkeypatch, sink, second, 1, commits)
    expected = jobs.gmv_daily(spark, data_dir(ROOT))
    assert_same_rows(rows_of(store.read_table(spark, str(tmp_path / "gmv_daily")).select(*expected.columns)), rows_of(expected))


def test_gate_counts_of_loads_split_over_batches(spark, tmp_path, monkeypatch):
    orders = parquet_catalog(spark, data_dir(ROOT))("raw_orders")
    whole = streaming.gate_counts_sink(spark, str(tmp_path / "whole"))
    whole(orders, 0)
    split = streaming.gate_counts_sink(spark, str(tmp_path / "split"))
    second, first = halves(orders)
    split(first, 0)
    apply_with_stop(monkeypatch, split, second, 1, 1)
    counts = [rows_of(store.read_table(spark, str(tmp_path / name / "gate_counts"))) for name in ("split", "whole")]
    assert len(counts[0]) == orders.select("_loaded_at").distinct().count()
    assert_same_rows(*counts)


def in_parts(spark, folder) -> str:
    """A folder of made-up order tables, each stored as a folder of several Parquet files."""
    day, later = datetime(2024, 1, 2, 6), datetime(2024, 1, 3, 6)
    order = lambda o, status, load: (o, "c", status, "2024-01-01 10:00:00", None, None, None, None, load, "f")
    rows = {
        "raw_orders": [order("a", "created", day), order("a", "delivered", later), order("b", "odd", later), order("b", "created", later)],
        "raw_order_items": [(o, "1", "p", "s", None, "2.50", "1.00", load, "f") for o, load in (("a", day), ("b", later))],
        "raw_order_payments": [(o, "1", "card", "1", "3.50", load, "f") for o, load in (("a", day), ("b", later))],
    }
    for table, made in rows.items():
        spark.createDataFrame(made, RAW_TABLES[table].schema).repartition(2).write.parquet(table_path(str(folder), table))
    return str(folder)


def test_gate_counts_of_a_table_in_several_files(spark, tmp_path):
    counts = jobs.stream_gate_counts(spark, in_parts(spark, tmp_path))
    assert sorted(rows_of(counts)) == [(datetime(2024, 1, 2, 6), 1, 0, 0, 0, 0), (datetime(2024, 1, 3, 6), 3, 0, 2, 1, 1)]


def test_daily_gmv_of_tables_in_several_files(spark, tmp_path):
    days = jobs.stream_gmv_daily(spark, in_parts(spark, tmp_path))
    assert rows_of(days) == [(datetime(2024, 1, 1), 2, 5.0, 2.0, 7.0)]


def test_latest_orders_of_a_table_in_several_files(spark, tmp_path):
    root = in_parts(spark, tmp_path)
    latest = jobs.stream_latest_orders(spark, root)
    assert latest.count() == 2
    assert_same_rows(rows_of(latest), rows_of(jobs.stg_orders(spark, root)))
