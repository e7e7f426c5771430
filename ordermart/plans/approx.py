"""Approximate aggregates for monitoring at scale: sketches instead of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.reports import person_orders


def approx_distinct_customers_monthly(fct: DataFrame, customers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Orders and distinct buying persons per purchase month.

    Every month uses one DataSketches HLL sketch, so no month's persons are gathered in one place.
    The relative standard error is about 1.04 / sqrt(2^lg_k), 0.8% by default; small months are
    counted almost exactly.
    """
    base = person_orders(fct, customers).select("order_month", "customer_unique_id")
    persons = F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k))
    return base.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), F.greatest(persons, F.lit(1)).alias("persons_estimate"))


def approx_delivery_quantiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of days to deliver per purchase month.

    percentile_approx keeps a bounded Greenwald-Khanna summary per group, merged
    across partitions; its rank error is at most 1 / accuracy of the group size,
    and each result is a value of the group.
    """
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.99], accuracy)
    return (
        fct.where(F.col("days_to_deliver").isNotNull())
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
        .select(
            "order_month",
            "delivered_orders",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least min_share of the item rows with a seller, with their row counts.

    The per-seller counts are exact: a grouped count with map-side partial
    aggregation costs one shuffle of at most one row per seller per task,
    which is already as small as a heavy-hitter sketch would be.
    """
    with_seller = items.where(F.col("seller_id").isNotNull())
    per_seller = with_seller.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items_estimate"))
    total = with_seller.count()
    return per_seller.where(F.col("items_estimate") >= F.lit(min_share * total))
