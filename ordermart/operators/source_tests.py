"""Source tests on raw tables: not-null, unique and referential integrity.

Each test has two forms: a summary count for the run report, and the failing
rows or values themselves for inspection. Values compare as exact text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL, UNIQUE = "not_null", "unique"

# The default source tests: (table, test, column).
SOURCE_TESTS: tuple[tuple[str, str, str], ...] = (
    ("raw_orders", NOT_NULL, "order_id"),
    ("raw_orders", NOT_NULL, "customer_id"),
    ("raw_orders", NOT_NULL, "order_status"),
    ("raw_orders", UNIQUE, "order_id"),
    ("raw_order_items", NOT_NULL, "order_id"),
    ("raw_order_items", NOT_NULL, "product_id"),
    ("raw_order_items", NOT_NULL, "seller_id"),
    ("raw_order_payments", NOT_NULL, "order_id"),
    ("raw_order_reviews", NOT_NULL, "review_id"),
    ("raw_customers", NOT_NULL, "customer_id"),
    ("raw_customers", UNIQUE, "customer_id"),
    ("raw_sellers", NOT_NULL, "seller_id"),
    ("raw_sellers", UNIQUE, "seller_id"),
    ("raw_products", NOT_NULL, "product_id"),
    ("raw_products", UNIQUE, "product_id"),
    ("raw_category_translation", NOT_NULL, "product_category_name"),
    ("raw_category_translation", UNIQUE, "product_category_name"),
)

# Child-to-parent references: (child table, child column, parent table, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL, with all its columns; repeated rows stay repeated."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value found in more than one row, with its number of rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_values(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values that match no parent value, with the child rows holding each."""
    values = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull())
    return values.join(parents, "value", "left_anti")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_source_tests(
    read: Callable[[str], DataFrame], tests: Sequence[tuple[str, str, str]] = SOURCE_TESTS
) -> DataFrame:
    """One row per test: table_name, test, column_name, failures, passed.

    A not-null test fails once per NULL row; a unique test once per repeated value.
    The not-null tests of a table share one aggregation pass.
    """
    parts = []
    tables = list(dict.fromkeys(t for t, _, _ in tests))
    for table in tables:
        df = read(table)
        nn = [c for t, k, c in tests if t == table and k == NOT_NULL]
        if nn:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(nn)])
            structs = [
                F.struct(F.lit(NOT_NULL).alias("test"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("failures"))
                for i, c in enumerate(nn)
            ]
            parts.append(counts.select(F.inline(F.array(*structs))).withColumn("table_name", F.lit(table)))
        for c in [c for t, k, c in tests if t == table and k == UNIQUE]:
            failures = repeated_values(df, c).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                failures.select(
                    F.lit(UNIQUE).alias("test"), F.lit(c).alias("column_name"), "failures", F.lit(table).alias("table_name")
                )
            )
    return _union(parts).select(
        "table_name",
        "test",
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def unique_failures(read: Callable[[str], DataFrame], tests: Sequence[tuple[str, str, str]] = SOURCE_TESTS) -> DataFrame:
    """Every repeated value of the unique tests: table_name, column_name, value, occurrences."""
    parts = [
        repeated_values(read(t), c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        for t, k, c in tests
        if k == UNIQUE
    ]
    return _union(parts)


def relationship_failures(
    read: Callable[[str], DataFrame], relationships: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS
) -> DataFrame:
    """Orphan child values of every reference: child_table, child_column, value, child_rows."""
    parts = [
        orphan_values(read(ct), cc, read(pt), pc).select(
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"), "value", "child_rows"
        )
        for ct, cc, pt, pc in relationships
    ]
    return _union(parts)


class SourceTestsFailed(RuntimeError):
    """Raised when any source test finds failing rows."""


def enforce(results: DataFrame) -> None:
    """Raise SourceTestsFailed naming the failed tests (at most one row per test reaches the driver)."""
    failed = [f"{r['test']}({r['table_name']}.{r['column_name']})" for r in results.where(~F.col("passed")).collect()]
    if failed:
        raise SourceTestsFailed("source tests failed: " + ", ".join(sorted(failed)))
