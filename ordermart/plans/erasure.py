"""Erasing persons: every raw row about them or their orders, and every stored version that holds one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import marts, pipeline, staging
from ordermart.runtime import fresh_dir, made_folder, remove_own_folder
from ordermart.sources import loader, store

CHILDREN = ("raw_order_items", "raw_order_payments", "raw_order_reviews")


@dataclass(frozen=True)
class Erasure:
    """report has a row per table (table_name, rows_before, rows_removed, rows_after).

    left_over lists folders that no reader uses any more but that an earlier run wrote; they
    still hold erased rows and must be deleted by whoever owns the storage.
    """

    report: DataFrame
    left_over: list[str]


def erase_persons(spark: SparkSession, warehouse: str, requests: DataFrame) -> Erasure:
    """Take all data of the persons in requests (customer_unique_id) out of a warehouse and rebuild its marts.

    A person's customer ids and orders are collected from every raw row version, so repeats and
    superseded versions go as well. Ids compare as exact text and NULL matches nothing. The
    customers go last: a run that stopped part-way finds the same ids again. Repeating the
    requests removes nothing more.
    """
    raw = loader.raw_catalog(spark, warehouse)
    scratch = made_folder(fresh_dir(spark, "erasure"))

    def ids(name: str, df: DataFrame) -> DataFrame:
        df.where(f"{df.columns[0]} is not null").distinct().write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    persons = ids("persons", requests.select("customer_unique_id"))
    customers = ids("customers", raw("raw_customers").join(persons, "customer_unique_id", "left_semi").select("customer_id"))
    orders = ids("orders", raw("raw_orders").join(customers, "customer_id", "left_semi").select("order_id"))

    def without(*gone: DataFrame) -> Callable[[DataFrame], DataFrame]:
        def keep(rows: DataFrame) -> DataFrame:
            columns = rows.columns
            for listed in gone:
                rows = rows.join(listed, listed.columns[0], "left_anti")
            return rows.select(*columns)

        return keep

    filters = {t: without(orders) for t in CHILDREN} | {"raw_orders": without(customers, orders), "raw_customers": without(persons, customers)}
    counts, left_over = [], []
    for table, keep in filters.items():
        before, after, left = loader.remove_rows(spark, warehouse, table, keep)
        counts.append((table, before, before - after, after))
        left_over += left
    pipeline.build_marts(spark, staging.build_all(raw), warehouse)
    for name in marts.MART_NAMES:
        left_over += store.remove_old_versions(spark, pipeline.mart_path(warehouse, name))
    remove_own_folder(spark, scratch)
    return Erasure(spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"), left_over)
