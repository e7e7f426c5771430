"""The order fact as it stood after each monthly run, so that published figures can be audited.

Runs fall on the first day of a month at 06:00. The fact is a layered table: a run adds the rows
of the orders that changed since the run before and leaves one new version. Versions past their
retention are removed with the files that only they used, and can't be read any more.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start
from ordermart.functions.money import money_sum
from ordermart.plans import incremental
from ordermart.runtime import fresh_dir, made_folder, remove_own_folder
from ordermart.sources.layers import BASE, LayeredTable
from ordermart.sources.tables import LOADED_AT, RawReader

RUN_HOUR = 6


def run_of(load: Column) -> Column:
    """The first run at or after a load time."""
    before = load - F.expr(f"INTERVAL {RUN_HOUR} HOURS") - F.expr("INTERVAL 0.000001 SECONDS")
    return month_start(before) + F.expr("INTERVAL 1 MONTH") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")


def runs_between(first: datetime, last: datetime) -> list[str]:
    """Labels of the runs from first to the one at last."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [str(datetime(m // 12, m % 12 + 1, 1, RUN_HOUR)) for m in months]


def run_monthly(table: LayeredTable, changes: DataFrame, runs: list[str]) -> None:
    """Bring the fact up to each of the runs with the changes of their loads; runs that it has seen are skipped."""
    if table.last_label() is None and runs:
        table.build(changes.where(F.col("load") == runs[0]).drop("load"), runs[0])
    if runs:
        table.merge(changes.where(F.col("load") <= runs[-1]), "load", runs)


def changes_by_run(spark: SparkSession, raw: RawReader, since: str, until: str, path: str) -> DataFrame:
    """The changed fact rows of each run from since to until, stored at path; the first holds all that was known by then."""
    known = lambda name: raw(name).where(F.col(LOADED_AT) <= F.lit(until).cast("timestamp_ntz"))
    changes = incremental.fact_changes(known, lambda time: F.greatest(run_of(time).cast("string"), F.lit(since)))
    changes.write.parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def keep_versions(spark: SparkSession, raw: RawReader, path: str, first: datetime, keep_from: datetime) -> LayeredTable:
    """The fact at path with a version for each run since first, without the versions older than keep_from.

    The latest version always stays. Running it again goes on after the last run.
    """
    latest = reduce(DataFrame.unionByName, [raw(t).select(LOADED_AT) for t in incremental.ORDER_TABLES]).agg(run_of(F.max(LOADED_AT))).head()[0]
    runs = runs_between(first, max(first, latest or first))
    oldest = next((run for run in runs if run >= str(keep_from)), runs[-1])  # of the versions that stay
    table = incremental.fact_table(spark, raw, path)
    done = table.last_label()
    if done is None or done < runs[-1]:
        folder = made_folder(fresh_dir(spark, "fact_changes"))
        changes = changes_by_run(spark, raw, done or runs[0], runs[-1], folder)
        run_monthly(table, changes, [run for run in runs if run <= oldest])
        if table.last_label() == oldest:
            table.compact()  # the versions that stay then need no older files
        run_monthly(table, changes, runs)
        remove_own_folder(spark, folder)
    bases = [r["version"] for r in table.log() if r["kind"] == BASE and r["label"] == oldest]
    if bases and table.versions()[0][0] < bases[-1]:
        table.remove_versions(bases[-1])
    return table


def version_totals(table: LayeredTable) -> DataFrame:
    """version_at, orders, delivered_orders, items and gmv of every readable version, read back from storage."""

    def totals(version: int, label: str) -> DataFrame:
        return table.read(version).agg(
            F.lit(label).cast("timestamp_ntz").alias("version_at"),
            F.count("*").alias("orders"),
            F.count_if("is_delivered").alias("delivered_orders"),
            F.coalesce(F.sum("items_count"), F.lit(0)).alias("items"),
            F.coalesce(money_sum("items_revenue"), F.lit(0.0)).alias("gmv"),
        )

    return reduce(DataFrame.unionByName, [totals(*version) for version in table.versions()])
