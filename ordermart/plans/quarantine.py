"""Setting unusable raw rows aside, so that one bad row does not stop the daily run.

Each rule of the gate and of the source tests is judged per row. Rows that break one, or that
staging could not type, are stored with the names of all rules they break. Of the
remaining rows that share a value which must be unique, the latest loaded stays. The
gate, the builds and the source tests then run on the kept rows. The raw tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import quality, source_tests
from ordermart.operators.dedup import latest_per_key
from ordermart.plans import pipeline, staging
from ordermart.sources import store
from ordermart.sources.tables import LOADED_AT, RawReader

TABLES = tuple(dict.fromkeys([*quality.raw_suites(), *(table for table, _, _ in source_tests.SOURCE_TESTS)]))
BROKEN = "broken_rules"


def row_rules(table: str) -> dict[str, Column]:
    """A condition for each rule that marks a row of the table as breaking it, by the rule's name."""
    suite = [r for r in quality.raw_suites().get(table, []) if r.kind not in (quality.UNIQUE, quality.ROW_COUNT)]
    tested = [quality.not_null(column) for t, test, column in source_tests.SOURCE_TESTS if (t, test) == (table, source_tests.NOT_NULL)]
    rules = {f"{r.kind}({r.column})": r.unexpected() for r in [*suite, *tested]}
    types = {staging.LONG: lambda c: c.try_cast("decimal(38,0)").try_cast("long"), staging.DOUBLE: lambda c: c.try_cast("double"), staging.TS: lambda c: c.try_cast("timestamp_ntz")}
    for model in staging.MODELS.values():
        for field in model.fields if model.table == table else ():
            if field.kind in types:
                raw = F.col(field.source)
                rules[f"{field.kind}({field.source})"] = raw.isNotNull() & types[field.kind](raw).isNull()
    return rules


def unique_columns(table: str) -> list[str]:
    columns = [r.column for r in quality.raw_suites().get(table, []) if r.kind == quality.UNIQUE]
    return list(dict.fromkeys([*columns, *(c for t, test, c in source_tests.SOURCE_TESTS if (t, test) == (table, source_tests.UNIQUE))]))


def judged(rows: DataFrame, table: str) -> DataFrame:
    """The rows with the names of all rules that each breaks."""
    names = [F.when(broken, F.lit(name)) for name, broken in row_rules(table).items()]
    return rows.withColumn(BROKEN, F.array_compact(F.array(*names)))


def usable(rows: DataFrame, table: str) -> DataFrame:
    """The rows that break no rule, one for each value that must be unique."""
    kept = judged(rows, table).where(F.size(BROKEN) == 0).drop(BROKEN)
    for column in unique_columns(table):
        others = [c for c in rows.columns if c not in (column, LOADED_AT)]
        kept = latest_per_key(kept, [column], [F.col(LOADED_AT).desc_nulls_last()], others)
    return kept


def quarantine_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/quarantine/{table}"


def kept_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/usable/{table}"


def set_aside(spark: SparkSession, raw: RawReader, warehouse: str, run_name: str) -> DataFrame:
    """Store each table's quarantined and usable rows; returns table_name, row_count, quarantined, superseded, kept."""
    counts = []
    for table in TABLES:
        rows = raw(table)
        bad = judged(rows, table).where(F.size(BROKEN) > 0)
        quarantined = store.publish_table(bad, quarantine_path(warehouse, table), run_name)
        kept = store.publish_table(usable(rows, table), kept_path(warehouse, table), run_name)
        total = rows.count()
        counts.append((table, total, quarantined, total - quarantined - kept, kept))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, quarantined bigint, superseded bigint, kept bigint")


def kept_rows(spark: SparkSession, warehouse: str) -> RawReader:
    """Reader of the usable rows that the last run kept."""
    return lambda table: store.read_table(spark, kept_path(warehouse, table))


def daily_run(spark: SparkSession, raw: RawReader, warehouse: str, run_name: str, row_bounds: Mapping[str, tuple[int | None, int | None]] | None = None) -> DataFrame:
    """Set unusable rows aside, then gate, build and test the rest; returns the counts of set_aside.

    Raises GateFailed or SourceTestsFailed if the kept rows still fail, for example because a table is left
    with too few rows. The marts then stay as they were.
    """
    counts = set_aside(spark, raw, warehouse, run_name)
    kept = kept_rows(spark, warehouse)
    pipeline.validate_checkpoint(kept, warehouse, run_name, row_bounds)
    source_tests.enforce(source_tests.run_source_tests(kept))
    pipeline.build_layer(spark, kept, warehouse)
    return counts
