"""How far the values of raw columns shift from one month of loads to the next.

Fixed rules pass a load whose single values are all allowed but whose mix is not, such as prices
in another currency or one payment type that has gone missing. Drift lies between 0 (both months
have the same distribution) and 1 (no value in common, or all numbers beyond those of before).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start
from ordermart.sources.tables import LOADED_AT

#: Watched columns of each raw table, and whether their values are text or numbers.
WATCHED = {
    "raw_orders": {"order_status": "text"},
    "raw_order_items": {"price": "number", "freight_value": "number"},
    "raw_order_payments": {"payment_type": "text", "payment_value": "number", "payment_installments": "number"},
    "raw_order_reviews": {"review_score": "number"},
    "raw_customers": {"customer_state": "text"},
}
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_number(text: Column) -> Column:
    """The number that a text states, or null."""
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def column_drift(df: DataFrame, table: str, kinds: Mapping[str, str]) -> DataFrame:
    """table_name, column_name, load_month, rows, null_share and drift of every month of loads but the first.

    A month is compared with the latest earlier one that has rows: half the sum of the differences of
    the values' shares for text (null is a value), the largest difference between the shares of
    values up to any x for numbers (null where either month has none).
    """

    def observed(name: str, kind: str) -> Column:
        number = finite_number(F.col(name)) if kind == "number" else F.lit(None).cast("double")
        text = F.col(name) if kind == "text" else F.lit(None).cast("string")
        return F.struct(F.lit(name).alias("column_name"), F.lit(kind == "text").alias("is_text"), F.col(name).isNull().alias("missing"), text.alias("text"), number.alias("number"))

    values = df.select(month_start(LOADED_AT).alias("load_month"), F.inline(F.array(*(observed(*c) for c in kinds.items()))))
    counts = values.groupBy("column_name", "is_text", "load_month", "missing", "text", "number").agg(F.count("*").alias("n"))

    by_month = Window.partitionBy("column_name").orderBy("load_month")
    compared = F.when(F.col("is_text") | F.col("number").isNotNull(), F.col("n"))
    months = counts.groupBy("column_name", "load_month").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).alias("nulls"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared")
    )
    months = months.select("*", F.lead("load_month").over(by_month).alias("next_month"), F.lag("compared").over(by_month).alias("compared_before"))

    # Each share counts in its own month and, as the share before, in the next one.
    share = F.col("n") / F.col("compared")
    both = F.array(
        F.struct(F.col("load_month").alias("month"), share.alias("now"), F.lit(0.0).alias("before")),
        F.struct(F.col("next_month").alias("month"), F.lit(0.0).alias("now"), share.alias("before")),
    )
    shares = counts.where("is_text or number is not null").join(months, ["column_name", "load_month"]).select("column_name", "is_text", "missing", "text", "number", F.inline(both))
    shares = shares.where("month is not null").groupBy("column_name", "is_text", "month", "missing", "text", "number").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    mixes = shares.where("is_text").groupBy("column_name", "month").agg((F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("drift"))
    up_to = Window.partitionBy("column_name", "month").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    gaps = shares.where("not is_text").select("column_name", "month", F.abs(F.sum("now").over(up_to) - F.sum("before").over(up_to)).alias("gap"))
    drifts = mixes.unionByName(gaps.groupBy("column_name", "month").agg(F.max("gap").alias("drift"))).withColumnRenamed("month", "load_month")

    return months.where("compared_before is not null").join(drifts, ["column_name", "load_month"], "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "load_month",
        "rows",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
        F.when((F.col("compared") > 0) & (F.col("compared_before") > 0), F.least(F.col("drift"), F.lit(1.0))).alias("drift"),
    )


def raw_data_drift(read: Callable[[str], DataFrame]) -> DataFrame:
    """column_drift of all watched columns of the raw tables."""
    return reduce(DataFrame.unionByName, [column_drift(read(table), table, kinds) for table, kinds in WATCHED.items()])
