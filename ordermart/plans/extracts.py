"""Extracts of the order fact for people outside the warehouse team: overdue deliveries to chase, and orders without personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between
from ordermart.sources.tables import LOADED_AT

#: Statuses of orders that are still on their way.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def overdue_orders(core: DataFrame, items: DataFrame, customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Undelivered orders past their estimated date at the time of the latest load, with the sellers to ask."""
    late = core.where(F.col("delivered_at").isNull() & F.col("order_status").isin(*OPEN_STATUSES))
    late = late.withColumn("as_of", raw_orders.agg(F.max(LOADED_AT)).scalar()).where("estimated_delivery_at < as_of")
    sellers = items.groupBy("order_id").agg(F.array_join(F.sort_array(F.collect_set("seller_id")), ", ").alias("sellers"))
    return late.join(sellers, "order_id", "left").join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id",
        "order_status",
        "customer_state",
        "estimated_delivery_at",
        days_between("estimated_delivery_at", "as_of").alias("days_overdue"),
        F.coalesce("sellers", F.lit("")).alias("sellers"),
        "total_paid",
    )


def shared_areas(orders: DataFrame, least_persons: int) -> DataFrame:
    """orders with area: the finest of zip, zip3 and state that at least so many distinct persons share, else null.

    Coarser areas count only the persons of orders that no finer area has placed.
    """
    placed = orders.withColumn("area", F.lit(None).cast("string"))
    for level in ("zip", "zip3", "state"):
        persons = placed.where(F.col("area").isNull() & F.col(level).isNotNull()).groupBy(level, "person").agg(F.lit(1).alias("one"))
        large = persons.groupBy(level).agg(F.count("*").alias("persons")).where(F.col("persons") >= least_persons)
        placed = placed.join(large.select(level, F.col(level).alias("found")), level, "left").withColumn("area", F.coalesce("area", "found")).drop("found")
    return placed


def shareable_orders(fct: DataFrame, customers: DataFrame, secret: str, least_persons: int = 20) -> DataFrame:
    """The order fact with keyed digests for ids and an area that many persons share; no comments or exact times."""
    digits = F.col("customer_zip_code_prefix")
    padded = F.when(digits.rlike(r"\A[0-9]{1,5}\z"), F.lpad(digits, 5, "0"))
    persons = customers.where("customer_unique_id is not null").select(
        "customer_id", F.col("customer_unique_id").alias("person"), padded.alias("zip"), F.left(padded, F.lit(3)).alias("zip3"), F.upper("customer_state").alias("state")
    )

    def reference(name: str) -> Column:
        return F.sha2(F.concat(F.lit(secret), F.col(name)), 256)

    return shared_areas(fct.join(persons, "customer_id"), least_persons).select(
        reference("order_id").alias("order_ref"),
        reference("person").alias("person_ref"),
        "area",
        "order_month",
        "order_status",
        "days_to_deliver",
        "days_vs_estimate",
        "items_count",
        "items_revenue",
        "freight_total",
        "total_paid",
        "review_score",
    )
