"""Runs of equal values over load time: address histories and status steps.

Rows are first reduced to distinct (key, load time, value) with their row
counts, so the per-key window that numbers the runs sees at most one row per
load and value, however many raw copies a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources import store


def change_runs(df: DataFrame, key: str, time_col: str, values: Sequence[str]) -> DataFrame:
    """Number consecutive runs of equal values (NULL equal to NULL) per key, ordered by time.

    Returns key, run (1, 2, ...), the values, first_seen (first time of the run),
    next_start (first time of the next run, NULL for the last) and rows (raw rows
    in the run). Rows that share a time but differ in value are ordered by the
    values, ascending, NULLs first.
    """
    values = list(values)
    points = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, time_col, *values)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    order = Window.partitionBy(key).orderBy(F.col(time_col), *[F.col(v).asc_nulls_first() for v in values])
    same = None
    for v in values:
        eq = F.col(v).eqNullSafe(F.lag(v).over(order))
        same = eq if same is None else same & eq
    starts = F.when(F.lag(time_col).over(order).isNull(), 1).when(same, 0).otherwise(1)
    numbered = points.withColumn("_start", starts).withColumn(
        "run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")
    )
    runs = numbered.groupBy(key, "run", *values).agg(
        F.min(time_col).alias("first_seen"), F.sum("_rows").cast("long").alias("rows")
    )
    following = Window.partitionBy(key).orderBy("run")
    return runs.withColumn("next_start", F.lead("first_seen").over(following))


def address_history(raw_customers: DataFrame) -> DataFrame:
    """One validity interval per distinct consecutive address of each customer id, by load time."""
    runs = change_runs(
        raw_customers,
        "customer_id",
        "_loaded_at",
        ["customer_zip_code_prefix", "customer_city", "customer_state"],
    )
    return runs.select(
        "customer_id",
        F.col("run").alias("version"),
        F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("first_seen").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("next_start").isNull().alias("is_current"),
    )


def status_history(raw_orders: DataFrame) -> DataFrame:
    """Status steps per order as seen across loads."""
    runs = change_runs(raw_orders, "order_id", "_loaded_at", ["order_status"])
    return runs.select("order_id", F.col("run").alias("step"), "order_status", "first_seen", "rows")


def merge_into(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Merge rows into the versioned table at path by key: new rows replace all stored rows of the same key.

    A rerun over the same input writes the same table again, never a second
    copy of its rows. Returns the stored table.
    """
    if store.current_commit(spark, path) is None:
        store.publish_table(rows, path)
    else:
        stored = store.read_table(spark, path)
        kept = stored.join(rows.select(*keys).distinct(), list(keys), "left_anti")
        store.publish_table(kept.unionByName(rows.select(*stored.columns)), path)
    return store.read_table(spark, path)
