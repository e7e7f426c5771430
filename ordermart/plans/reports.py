"""Analytical reports over staging and marts: sellers, categories, customers, payments, reviews, geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import (
    cents,
    days_between,
    from_cents,
    haversine_km,
    hours_between,
    month_start,
    months_between_starts,
    to_timestamp,
)
from ordermart.operators.dedup import top_n_per_group
from ordermart.operators.ranking import BELOW, MEASURE, VALUE, count_below_many
from ordermart.plans.metrics import order_items_in_fact, state_category_spend
from ordermart.runtime import shared_dir


def _share(numerator: str, denominator: str):
    return F.when(F.col(denominator) != 0, F.col(numerator) / F.col(denominator))


def _product_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.col("product_category_name_en").alias("category"))


# ---------------------------------------------------------------- sellers


def seller_monthly_revenue(fct: DataFrame, items: DataFrame) -> DataFrame:
    """Items, orders, revenue and freight per seller and purchase month (no review fan-out)."""
    return (
        order_items_in_fact(fct, items, "order_month")
        .groupBy("seller_id", "order_month")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("order_id").alias("orders"),
            from_cents(F.sum(cents("price"))).alias("revenue"),
            from_cents(F.sum(cents("freight_value"))).alias("freight"),
        )
    )


def top_sellers_per_state(fct: DataFrame, items: DataFrame, sellers_dim: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-revenue sellers of each seller state; ties by seller_id."""
    revenue = (
        order_items_in_fact(fct, items)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum(cents("price")).alias("_cents"), F.count_distinct("order_id").alias("orders"))
    )
    states = sellers_dim.where(F.col("seller_state").isNotNull()).select("seller_id", "seller_state")
    ranked = top_n_per_group(
        revenue.join(states, "seller_id", "inner"),
        ["seller_state"],
        n,
        [F.col("_cents").desc()],
        ["seller_id"],
    )
    return ranked.select("seller_state", "rank", "seller_id", from_cents("_cents").alias("revenue"), "orders")


def shipping_limit_breaches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: items, items with both times known, and items handed to the carrier after their limit."""
    joined = items.where(F.col("seller_id").isNotNull()).join(
        orders.select("order_id", "shipped_at"), "order_id", "inner"
    )
    known = F.col("shipped_at").isNotNull() & F.col("shipping_limit_at").isNotNull()
    breach = known & (F.col("shipped_at") > F.col("shipping_limit_at"))
    return (
        joined.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(known).alias("shipped_items"),
            F.count_if(breach).alias("breaches"),
            F.max(F.when(breach, hours_between("shipping_limit_at", "shipped_at"))).alias("max_hours_late"),
        )
        .withColumn("breach_rate", _share("breaches", "shipped_items"))
        .select("seller_id", "items", "shipped_items", "breaches", "breach_rate", "max_hours_late")
    )


# ---------------------------------------------------------------- categories


def category_revenue_monthly(fct: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, orders and revenue per English category and purchase month."""
    return (
        order_items_in_fact(fct, items, "order_month")
        .join(_product_categories(products), "product_id", "left")
        .groupBy("category", "order_month")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("order_id").alias("orders"),
            from_cents(F.sum(cents("price"))).alias("revenue"),
        )
    )


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight as a share of merchandise value per English category, over all staged items."""
    return (
        items.join(_product_categories(products), "product_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(cents("price")).alias("_revenue"),
            F.sum(cents("freight_value")).alias("_freight"),
            F.count_if(F.col("freight_value") == 0).alias("free_shipping_items"),
        )
        .select(
            "category",
            "items",
            from_cents("_revenue").alias("revenue"),
            from_cents("_freight").alias("freight"),
            F.when(F.col("_revenue") != 0, F.col("_freight") / F.col("_revenue")).alias("freight_share"),
            "free_shipping_items",
        )
    )


def top_categories_per_state(
    fct: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """The n highest-revenue categories of each customer state; ties by category."""
    revenue = (
        state_category_spend(fct, items, customers, products)
        .where(F.col("customer_state").isNotNull() & F.col("category").isNotNull())
        .groupBy("customer_state", "category")
        .agg(F.sum("_spend_cents").alias("_cents"))
    )
    ranked = top_n_per_group(revenue, ["customer_state"], n, [F.col("_cents").desc()], ["category"])
    return ranked.select("customer_state", "rank", "category", from_cents("_cents").alias("revenue"))


# ---------------------------------------------------------------- customers


def person_orders(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with the person (customer_unique_id) who placed them; orders without a customer row drop."""
    return fct.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


def repeat_customers(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons with at least two orders: count, first and last purchase, total paid."""
    return (
        person_orders(fct, customers)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
            from_cents(F.sum(cents("total_paid"))).alias("total_paid"),
        )
        .where(F.col("orders") >= 2)
    )


def customer_cohort_retention(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each monthly first-purchase cohort still ordering n months later."""
    months = (
        person_orders(fct, customers)
        .where(F.col("order_month").isNotNull())
        .select("customer_unique_id", "order_month")
        .distinct()
    )
    cohorts = months.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "customer_unique_id", "inner")
        .withColumn("months_since", months_between_starts("cohort_month", "order_month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def rfm_features(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (days before the reference day), frequency and monetary value per person.

    The reference day is the day after the latest order date. The per-person
    table is checkpointed to the shared folder: the three rankings and the
    reference day all read it without recomputing the fact.
    """
    orders = person_orders(fct, customers).where(F.col("purchased_at").isNotNull())
    shared_dir(orders.sparkSession)
    per_person = (
        orders.groupBy("customer_unique_id")
        .agg(
            F.max("purchased_at").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(cents("total_paid")).alias("_monetary_cents"),
        )
        .checkpoint()
    )
    latest = per_person.agg(F.max("_last").cast("date")).collect()[0][0]  # a date, which no time zone shifts
    reference = F.date_add(F.lit(latest).cast("date"), 1)
    return per_person.select(
        "customer_unique_id",
        F.datediff(reference, F.col("_last").cast("date")).cast("long").alias("recency_days"),
        "frequency",
        "_monetary_cents",
        from_cents("_monetary_cents").alias("monetary"),
    )


RFM_MEASURES = (
    # (column, a larger value is worse, score column)
    ("recency_days", True, "r_score"),
    ("frequency", False, "f_score"),
    ("_monetary_cents", False, "m_score"),
)


def rfm_scores(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person with quintile scores.

    score = 1 + floor(5 * (persons strictly worse) / persons); equal values share
    a score. Each measure is oriented so that "worse" means "smaller", and all
    three are ranked in one distributed pass (ordermart.operators.ranking).
    """
    features = rfm_features(fct, customers)
    oriented = features.select(
        *[(-F.col(c) if worse_is_larger else F.col(c)).cast("double").alias(f"_o{i}") for i, (c, worse_is_larger, _) in enumerate(RFM_MEASURES)]
    )
    ranked, persons = count_below_many(oriented, [f"_o{i}" for i in range(len(RFM_MEASURES))])
    out = features
    for i, (c, worse_is_larger, score) in enumerate(RFM_MEASURES):
        n = max(persons.get(i, 0), 1)
        scores = ranked.where(F.col(MEASURE) == i).select(
            F.col(VALUE).alias(f"_o{i}"),
            (F.floor(F.lit(5) * F.col(BELOW) / F.lit(n)) + 1).cast("long").alias(score),
        )
        key = (-F.col(c) if worse_is_larger else F.col(c)).cast("double")
        # one row per distinct value: small for recency and frequency, up to one per person for
        # money, so the join strategy is left to adaptive execution's measured sizes
        out = out.withColumn(f"_o{i}", key).join(scores, f"_o{i}", "left").drop(f"_o{i}")
    return out.select("customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


# ---------------------------------------------------------------- payments and money


def payment_type_share(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, orders, value and share of the month's value per payment type and purchase month."""
    grouped = (
        payments.join(orders.select("order_id", month_start("purchased_at").alias("order_month")), "order_id", "inner")
        .groupBy("order_month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(cents("payment_value")).alias("_cents"),
        )
    )
    month_total = F.sum(F.coalesce(F.col("_cents"), F.lit(0))).over(Window.partitionBy("order_month"))
    return grouped.withColumn("_month_cents", month_total).select(
        "order_month",
        "payment_type",
        "payments",
        "orders",
        from_cents("_cents").alias("value"),
        F.when(F.col("_month_cents") != 0, F.col("_cents") / F.col("_month_cents")).alias("share"),
    )


def order_payment_mismatch(fct: DataFrame) -> DataFrame:
    """Orders whose amount paid differs from merchandise plus freight by more than one cent."""
    expected = cents("items_revenue") + cents("freight_total")
    diff = cents("total_paid") - expected
    return fct.where(F.abs(diff) > 1).select(
        "order_id",
        "order_status",
        from_cents(expected).alias("expected"),
        "total_paid",
        from_cents(diff).alias("difference"),
    )


# ---------------------------------------------------------------- reviews and delivery


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Reviews, answered reviews and mean and maximum hours to answer per creation month."""
    hours = hours_between("review_created_at", "review_answered_at")
    return (
        reviews.where(F.col("review_created_at").isNotNull())
        .withColumn("_hours", hours)
        .groupBy(month_start("review_created_at").alias("review_month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_answered_at").alias("answered"),
            F.avg("_hours").alias("avg_hours"),
            F.max("_hours").alias("max_hours"),
        )
    )


def score_by_delay(fct: DataFrame, clip: int = 30) -> DataFrame:
    """Mean review score and late share by days against the estimate, clipped to [-clip, clip]."""
    bucket = F.least(F.greatest(F.col("days_vs_estimate"), F.lit(-clip)), F.lit(clip)).cast("long")
    return (
        fct.where(F.col("days_vs_estimate").isNotNull())
        .groupBy(bucket.alias("days_vs_estimate"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("review_score").alias("reviewed"),
            F.avg("review_score").alias("avg_score"),
            (F.count_if(~F.col("is_on_time")) / F.count(F.lit(1))).alias("late_share"),
        )
    )


def orders_missing_children(fct: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per purchase month: orders lacking items, payments, reviews, or all three."""
    reviewed = reviews.select("order_id").distinct().withColumn("_has_review", F.lit(True))
    flags = fct.join(reviewed, "order_id", "left").select(
        "order_month",
        (F.col("items_count") == 0).alias("_no_items"),
        F.col("payment_methods_count").isNull().alias("_no_payments"),
        F.col("_has_review").isNull().alias("_no_review"),
    )
    return flags.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("_no_items").alias("no_items"),
        F.count_if("_no_payments").alias("no_payments"),
        F.count_if("_no_review").alias("no_review"),
        F.count_if(F.col("_no_items") & F.col("_no_payments") & F.col("_no_review")).alias("none_at_all"),
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per status and purchase month, with the status's share of the month."""
    grouped = orders.groupBy(month_start("purchased_at").alias("order_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("order_month"))
    return grouped.withColumn("share", F.col("orders") / month_total)


# ---------------------------------------------------------------- geography


def geolocation_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: points, distinct points, mean coordinates and distinct states."""
    typed = raw_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_lat").try_cast("double").alias("_lat"),
        F.col("geolocation_lng").try_cast("double").alias("_lng"),
        F.col("geolocation_state").alias("_state"),
    ).where(
        F.col("zip_prefix").isNotNull()
        & F.col("_lat").isNotNull()
        & F.col("_lng").isNotNull()
        & ~F.isnan("_lat")
        & ~F.isnan("_lng")
    )
    return typed.groupBy("zip_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("_lat", "_lng").alias("distinct_points"),
        F.avg("_lat").alias("lat"),
        F.avg("_lng").alias("lng"),
        F.count_distinct("_state").alias("states"),
    )


def seller_customer_distance(
    fct: DataFrame, items: DataFrame, customers: DataFrame, sellers_dim: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Great-circle distance between customer and seller zip centroids per (order, seller)."""
    pairs = (
        order_items_in_fact(fct, items, "customer_id")
        .where(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id", "customer_id")
        .agg(F.sum(cents("freight_value")).alias("_freight"))
    )
    cust = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip"))
    sell = sellers_dim.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
    c_pts = centroids.select(F.col("zip_prefix").alias("customer_zip"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    s_pts = centroids.select(F.col("zip_prefix").alias("seller_zip"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    joined = (
        pairs.join(cust, "customer_id", "left")
        .join(sell, "seller_id", "left")
        .join(c_pts, "customer_zip", "left")
        .join(s_pts, "seller_zip", "left")
    )
    return joined.select(
        "order_id",
        "seller_id",
        "customer_zip",
        "seller_zip",
        haversine_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng")).alias("distance_km"),
        from_cents("_freight").alias("freight"),
    )


# ---------------------------------------------------------------- raw-layer monitoring


def late_arrival_report(raw_orders: DataFrame) -> DataFrame:
    """Rows and orders per day lag between purchase and load, with the cumulative share of rows.

    The running share is a window over the per-lag rows, whose number is bounded
    by the calendar span, not by the data volume.
    """
    purchased = to_timestamp("order_purchase_timestamp", "raw_orders.order_purchase_timestamp")
    per_lag = (
        raw_orders.where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("lag_days", days_between(purchased, F.col("_loaded_at")))
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"))
    )
    running = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    return per_lag.select(
        "lag_days",
        "rows",
        "orders",
        (F.sum("rows").over(running) / F.sum("rows").over(everything)).alias("cumulative_share"),
    )


# ---------------------------------------------------------------- delivery and review scorecards


def seller_delivery_scorecard(fct: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, over delivered orders holding its items: on-time share, mean and worst lateness.

    An order counts once for each seller with items in it. Only orders with
    status 'delivered' and a delivery time count.
    """
    delivered = fct.where(F.col("is_delivered") & F.col("delivered_at").isNotNull()).select(
        "order_id", "is_on_time", "days_vs_estimate"
    )
    pairs = (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
        .join(delivered, "order_id", "inner")
    )
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("is_on_time").alias("on_time_orders"),
        (F.count_if("is_on_time") / F.count(F.lit(1))).alias("on_time_share"),
        F.avg("days_vs_estimate").alias("avg_days_vs_estimate"),
        F.max(F.when(F.col("days_vs_estimate") > 0, F.col("days_vs_estimate"))).alias("max_days_late"),
    )


def category_review_scores(fct: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean latest-review score and share of low scores (1 or 2) per English category and purchase month.

    An order counts once per category it holds items of; orders without a
    review score are left out.
    """
    reviewed = fct.where(F.col("review_score").isNotNull()).select("order_id", "order_month", "review_score")
    order_categories = (
        items.join(_product_categories(products), "product_id", "left").select("order_id", "category").distinct()
    )
    return (
        order_categories.join(reviewed, "order_id", "inner")
        .groupBy("category", "order_month")
        .agg(
            F.count(F.lit(1)).alias("reviewed_orders"),
            F.avg("review_score").alias("avg_score"),
            (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("low_score_share"),
        )
    )
