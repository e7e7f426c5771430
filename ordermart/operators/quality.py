"""Declarative data-quality rules, suites, the checkpoint gate and its history.

A rule is evaluated as an aggregate column, so all the simple rules of a suite
take one pass over its table, and only the result rows, one per rule, ever
reach the driver. A uniqueness rule needs a grouped pass of its own; partial
aggregation collapses a repeated value on the map side, so a hot value costs
no more shuffle than any other. No rule has a tolerance: one bad row fails it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL, UNIQUE, IN_SET, BETWEEN, LENGTH, ROW_COUNT = "not_null", "unique", "in_set", "between", "length", "row_count"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("success", T.BooleanType()),
    ]
)
RESULT_COLUMNS = tuple(f.name for f in RESULT_SCHEMA.fields)


@dataclass(frozen=True)
class Rule:
    """One expectation on a table. Rules other than not_null ignore NULL values."""

    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    length: int | None = None

    def unexpected(self) -> Column:
        """Condition that marks a row as violating this rule (simple rules only)."""
        c = F.col(self.column)
        if self.kind == NOT_NULL:
            return c.isNull()
        if self.kind == IN_SET:
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == LENGTH:
            return c.isNotNull() & (F.length(c) != F.lit(self.length))
        if self.kind == BETWEEN:
            # Text is compared as a number; text that is not one, or is NaN, violates.
            v = c.try_cast("double")
            bad = v.isNull() | F.isnan(v)
            if self.min_value is not None:
                bad = bad | (v < F.lit(float(self.min_value)))
            if self.max_value is not None:
                bad = bad | (v > F.lit(float(self.max_value)))
            return c.isNotNull() & bad
        raise ValueError(f"rule {self.kind} is not a row condition")


def not_null(column: str) -> Rule:
    return Rule(NOT_NULL, column)


def unique(column: str) -> Rule:
    return Rule(UNIQUE, column)


def in_set(column: str, values: Sequence[str]) -> Rule:
    return Rule(IN_SET, column, values=tuple(values))


def between(column: str, min_value: float | None = None, max_value: float | None = None) -> Rule:
    return Rule(BETWEEN, column, min_value=min_value, max_value=max_value)


def length_equals(column: str, length: int) -> Rule:
    return Rule(LENGTH, column, length=length)


def row_count_between(min_value: int | None = None, max_value: int | None = None) -> Rule:
    return Rule(ROW_COUNT, None, min_value=min_value, max_value=max_value)


# Allowed values of the two in-set rules.
ORDER_STATUSES = ("created", "approved", "invoiced", "processing", "shipped", "delivered", "unavailable", "canceled")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def raw_suites(row_bounds: Mapping[str, tuple[int | None, int | None]] | None = None) -> dict[str, list[Rule]]:
    """The five raw-table suites (28 rules). row_bounds sets each table's row-count bounds.

    The default bounds require at least one row and set no maximum.
    """
    bounds = dict(row_bounds or {})

    def rc(table: str) -> Rule:
        lo, hi = bounds.get(table, (1, None))
        return row_count_between(lo, hi)

    return {
        "raw_orders": [
            not_null("order_id"),
            not_null("customer_id"),
            not_null("order_status"),
            not_null("order_purchase_timestamp"),
            unique("order_id"),
            in_set("order_status", ORDER_STATUSES),
            rc("raw_orders"),
        ],
        "raw_order_items": [
            not_null("order_id"),
            not_null("product_id"),
            not_null("seller_id"),
            between("price", 0.01, None),
            between("freight_value", 0, None),
            rc("raw_order_items"),
        ],
        "raw_order_payments": [
            not_null("order_id"),
            not_null("payment_type"),
            in_set("payment_type", PAYMENT_TYPES),
            between("payment_value", 0, None),
            between("payment_installments", 0, 24),
            rc("raw_order_payments"),
        ],
        "raw_order_reviews": [
            not_null("review_id"),
            not_null("order_id"),
            between("review_score", 1, 5),
            rc("raw_order_reviews"),
        ],
        "raw_customers": [
            not_null("customer_id"),
            not_null("customer_state"),
            unique("customer_id"),
            length_equals("customer_state", 2),
            rc("raw_customers"),
        ],
    }


def of_kind(suites: Mapping[str, Sequence[Rule]], kind: str) -> dict[str, list[Rule]]:
    """The rules of one kind, by table; tables without any are left out and so not read."""
    chosen = {table: [r for r in rules if r.kind == kind] for table, rules in suites.items()}
    return {table: rules for table, rules in chosen.items() if rules}


def _within(count: Column, rule: Rule) -> Column:
    ok = F.lit(True)
    if rule.min_value is not None:
        ok = ok & (count >= F.lit(int(rule.min_value)))
    if rule.max_value is not None:
        ok = ok & (count <= F.lit(int(rule.max_value)))
    return ok


def _result(rule: str, column: str | None, row_count: Column, unexpected: Column, success: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).cast("string").alias("column_name"),
        row_count.cast("long").alias("row_count"),
        unexpected.cast("long").alias("unexpected_count"),
        success.alias("success"),
    )


def _unique_result(df: DataFrame, rule: Rule) -> DataFrame:
    c = rule.column
    groups = df.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    counted = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col(c).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("_bad"),
    )
    return counted.select(
        F.inline(F.array(_result(UNIQUE, c, F.col("_rows"), F.col("_bad"), F.col("_bad") == 0)))
    )


def run_suite(df: DataFrame, rules: Sequence[Rule], suite: str, run_name: str | None = None) -> DataFrame:
    """Evaluate rules on df: one row per rule, in the order given.

    row_count rules report NULL unexpected_count; their success is the bound check.
    """
    simple = [r for r in rules if r.kind not in (UNIQUE, ROW_COUNT)]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(r.unexpected()).alias(f"_bad{i}") for i, r in enumerate(simple)
    ]
    structs = []
    for i, r in enumerate(simple):
        bad = F.col(f"_bad{i}")
        structs.append(_result(r.kind, r.column, F.col("_rows"), bad, bad == 0))
    for r in rules:
        if r.kind == ROW_COUNT:
            structs.append(_result(ROW_COUNT, None, F.col("_rows"), F.lit(None), _within(F.col("_rows"), r)))
    parts = [df.agg(*aggs).select(F.inline(F.array(*structs)))] if structs else []
    parts += [_unique_result(df, r) for r in rules if r.kind == UNIQUE]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(run_name).cast("string").alias("run_name"),
        F.lit(suite).alias("suite"),
        "rule",
        "column_name",
        "row_count",
        "unexpected_count",
        "success",
    )


def run_checkpoint(
    tables: Callable[[str], DataFrame] | Mapping[str, DataFrame],
    suites: Mapping[str, Sequence[Rule]],
    run_name: str | None = None,
) -> DataFrame:
    """Every suite on its table, as one frame of rule results."""
    read = tables if callable(tables) else tables.__getitem__
    out = None
    for table, rules in suites.items():
        part = run_suite(read(table), rules, table, run_name)
        out = part if out is None else out.unionByName(part)
    return out


def suite_rows(results: DataFrame) -> DataFrame:
    """Rule results in the per-table report shape."""
    return results.select(
        F.col("suite").alias("table_name"), "column_name", "row_count", "unexpected_count", "success"
    )


def store_results(results: DataFrame, history_path: str) -> DataFrame:
    """Append rule results to the history table at history_path and return the stored rows.

    The history only grows: each run appends its rows under its run name.
    """
    results.select(*RESULT_COLUMNS).write.mode("append").parquet(history_path)
    return results.sparkSession.read.schema(RESULT_SCHEMA).parquet(history_path)


def failed_suites(results: DataFrame) -> DataFrame:
    """One row per suite with at least one failed rule, with how many failed."""
    return (
        results.where(~F.col("success"))
        .groupBy("suite")
        .agg(F.count(F.lit(1)).alias("failed_rules"))
    )


class GateFailed(RuntimeError):
    """Raised when a quality gate finds failed rules; names the failed suites."""

    def __init__(self, suites: Sequence[str]):
        self.suites = list(suites)
        super().__init__("quality gate failed for suites: " + ", ".join(self.suites))


def enforce(results: DataFrame) -> None:
    """Raise GateFailed naming every failed suite; return quietly when all rules pass.

    Only the failed suites' names, at most one row per suite, come to the driver.
    """
    failed = sorted(r["suite"] for r in failed_suites(results).collect())
    if failed:
        raise GateFailed(failed)
