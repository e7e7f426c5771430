"""Marts: the order fact and the customer, product and seller dimensions.

Children are aggregated to one row per order before they meet the orders, so
each join is 1:1 on order_id, and partial aggregation shrinks every order's
rows on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import cents, day_start, days_between, from_cents, month_start, round_half_up_ratio
from ordermart.operators.dedup import latest_per_key
from ordermart.plans.lazy import LazyFrames

FCT_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchased_at",
    "approved_at",
    "shipped_at",
    "delivered_at",
    "estimated_delivery_at",
    "days_to_deliver",
    "days_vs_estimate",
    "items_count",
    "items_revenue",
    "freight_total",
    "total_paid",
    "payment_methods_count",
    "payment_types",
    "review_score",
    "review_comment_message",
    "is_delivered",
    "is_on_time",
    "order_date",
    "order_month",
)


def item_totals(items: DataFrame, per: Sequence[str] = ("order_id",)) -> DataFrame:
    """Per order: item rows and merchandise and freight in whole cents."""
    return items.groupBy(*per).agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum(cents("price")).alias("_items_cents"),
        F.sum(cents("freight_value")).alias("_freight_cents"),
    )


def payment_mix(payments: DataFrame, per: Sequence[str] = ("order_id",)) -> DataFrame:
    """Per order: amount paid, distinct payment types and their sorted list.

    Both type measures come from one collect_set, which is bounded by the few
    payment types rather than by the order's rows. NULL types are ignored, so an
    order whose types are all NULL gets 0 and ''.
    """
    return (
        payments.groupBy(*per)
        .agg(
            F.sum(cents("payment_value")).alias("_paid_cents"),
            F.array_sort(F.collect_set("payment_type")).alias("_types"),
        )
        .select(
            *per,
            "_paid_cents",
            F.size("_types").cast("long").alias("payment_methods_count"),
            F.array_join("_types", ", ").alias("payment_types"),
        )
    )


def payment_mix_per_order(payments: DataFrame) -> DataFrame:
    mix = payment_mix(payments)
    return mix.select(
        "order_id",
        from_cents("_paid_cents").alias("total_paid"),
        "payment_methods_count",
        "payment_types",
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Each order's most recently created review; an undated review counts as latest."""
    return latest_per_key(
        reviews,
        ["order_id"],
        [F.col("review_created_at").desc_nulls_first()],
        ["review_id"],
    )


def order_core(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """The order fact without its two review columns: one row per staged order.

    Metrics that use no review column read this instead of the full fact; the
    rows are the same, since the review join adds at most one row per order,
    and the review deduplication (with its free text) never runs for them.
    """
    joined = orders.join(item_totals(items), "order_id", "left").join(payment_mix(payments), "order_id", "left")
    return joined.select(*core_columns())


def core_columns() -> list[Column | str]:
    """The columns of the order core over staged orders joined with their item totals and payment mix."""
    return [
        "order_id",
        "customer_id",
        "order_status",
        "purchased_at",
        "approved_at",
        "shipped_at",
        "delivered_at",
        "estimated_delivery_at",
        days_between("purchased_at", "delivered_at").alias("days_to_deliver"),
        days_between("estimated_delivery_at", "delivered_at").alias("days_vs_estimate"),
        F.coalesce(F.col("items_count"), F.lit(0)).cast("long").alias("items_count"),
        from_cents(F.coalesce(F.col("_items_cents"), F.lit(0))).alias("items_revenue"),
        from_cents(F.coalesce(F.col("_freight_cents"), F.lit(0))).alias("freight_total"),
        from_cents(F.coalesce(F.col("_paid_cents"), F.lit(0))).alias("total_paid"),
        "payment_methods_count",
        "payment_types",
        F.coalesce(F.col("order_status") == F.lit("delivered"), F.lit(False)).alias("is_delivered"),
        F.coalesce(F.col("delivered_at") <= F.col("estimated_delivery_at"), F.lit(False)).alias("is_on_time"),
        day_start("purchased_at").alias("order_date"),
        month_start("purchased_at").alias("order_month"),
    ]


def fct_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per staged order with timing, money, payment mix, latest review and flags."""
    review = latest_review_per_order(reviews).select("order_id", "review_score", "review_comment_message")
    core = order_core(orders, items, payments)
    return core.join(review, "order_id", "left").select(*FCT_ORDERS_COLUMNS)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    return stg_products.drop("ingested_at", "source_file")


def _seller_items(items: DataFrame) -> DataFrame:
    """Items reduced to one row per (order, seller): item rows and merchandise cents."""
    return (
        items.where(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.sum(cents("price")).alias("_price_cents"))
    )


def _publish_sellers(sellers: DataFrame, metrics: DataFrame) -> DataFrame:
    return sellers.join(metrics, "seller_id", "left").select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_orders"),
        from_cents(F.coalesce(F.col("_revenue_cents"), F.lit(0))).alias("total_revenue"),
        round_half_up_ratio("_score_sum", "_score_rows", 2).alias("avg_review_score"),
    )


def dim_sellers(sellers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sellers with order count, revenue and mean score, pairing every item with every review of its order.

    An order with two reviews counts its items twice in revenue and weighs its
    scores by item rows. The pairing is computed algebraically instead of by
    joining rows: both sides are first reduced to one row per order, then an
    (order, seller) row with k items and an order with r reviews contribute
    price * max(r, 1), k * sum(score) and k * count(score).
    """
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("review_score").alias("_order_score_sum"),
        F.count("review_score").alias("_order_scores"),
    )
    metrics = (
        _seller_items(items)
        .join(per_order, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum(F.col("_price_cents") * F.greatest(F.coalesce(F.col("_reviews"), F.lit(0)), F.lit(1))).alias(
                "_revenue_cents"
            ),
            F.sum(F.col("_items") * F.col("_order_score_sum")).alias("_score_sum"),
            F.sum(F.col("_items") * F.coalesce(F.col("_order_scores"), F.lit(0))).alias("_score_rows"),
        )
    )
    return _publish_sellers(sellers, metrics)


def dim_sellers_one_review(sellers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Seller dimension pairing each item with at most its order's latest review (no fan-out)."""
    latest = latest_review_per_order(reviews).select("order_id", F.col("review_score").alias("_score"))
    metrics = (
        _seller_items(items)
        .join(latest, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("_price_cents").alias("_revenue_cents"),
            F.sum(F.col("_items") * F.col("_score")).alias("_score_sum"),
            F.sum(F.when(F.col("_score").isNotNull(), F.col("_items")).otherwise(F.lit(0))).alias("_score_rows"),
        )
    )
    return _publish_sellers(sellers, metrics)


MART_NAMES = ("fct_orders", "dim_customers", "dim_products", "dim_sellers")


def build_all(stg: Mapping[str, DataFrame]) -> LazyFrames:
    """The four marts (and the review-free order core) from the staging models, each built on first use."""
    return LazyFrames(
        {
            "fct_orders": lambda: fct_orders(
                stg["stg_orders"], stg["stg_order_items"], stg["stg_order_payments"], stg["stg_order_reviews"]
            ),
            "order_core": lambda: order_core(stg["stg_orders"], stg["stg_order_items"], stg["stg_order_payments"]),
            "dim_customers": lambda: dim_customers(stg["stg_customers"]),
            "dim_products": lambda: dim_products(stg["stg_products"]),
            "dim_sellers": lambda: dim_sellers(stg["stg_sellers"], stg["stg_order_items"], stg["stg_order_reviews"]),
        }
    )


__all__ = [
    "FCT_ORDERS_COLUMNS",
    "build_all",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_sellers_one_review",
    "fct_orders",
    "item_totals",
    "order_core",
    "latest_review_per_order",
    "payment_mix",
    "payment_mix_per_order",
]
