"""Runnable jobs: each takes a session and the folder holding the raw tables and returns its result.

The raw tables are read as one Parquet dataset per table under root
(<root>/raw_orders.parquet and so on). Jobs that store tables take a fresh
working folder under the cluster's shared folder (see ordermart.runtime).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import quality, source_tests, versions
from ordermart.plans import addresses, approx, categories, drift, extracts, fact_history, incremental, marts, metrics, models, monitoring, pipeline, quarantine, reports, restatements, staging
from ordermart.runtime import fresh_dir
from ordermart.sources.tables import RawReader, parquet_catalog, table_path
from ordermart.streaming import jobs as streaming_jobs


class Warehouse:
    """Lazy staging and mart frames over one set of raw tables."""

    def __init__(self, raw: RawReader):
        self.raw = raw

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Warehouse:
        return cls(parquet_catalog(spark, root))

    @cached_property
    def stg(self) -> Mapping[str, DataFrame]:
        return staging.build_all(self.raw)

    @cached_property
    def marts(self) -> Mapping[str, DataFrame]:
        return marts.build_all(self.stg)

    @property
    def fct(self) -> DataFrame:
        return self.marts["fct_orders"]

    @property
    def core(self) -> DataFrame:
        """The fact without review columns, for metrics that use none."""
        return self.marts["order_core"]

    @property
    def items(self) -> DataFrame:
        return self.stg["stg_order_items"]

    @property
    def customers(self) -> DataFrame:
        return self.marts["dim_customers"]

    @property
    def products(self) -> DataFrame:
        return self.marts["dim_products"]

    @property
    def sellers(self) -> DataFrame:
        return self.marts["dim_sellers"]


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.at(spark, root)


# ---------------------------------------------------------------- staging models


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stg["stg_orders"]


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stg["stg_order_items"]


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stg["stg_order_payments"]


def stg_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stg["stg_order_reviews"]


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stg["stg_customers"]


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stg["stg_sellers"]


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stg["stg_products"]


# ---------------------------------------------------------------- marts


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).fct


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).customers


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).products


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).sellers


def dim_sellers_one_review(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return marts.dim_sellers_one_review(w.stg["stg_sellers"], w.items, w.stg["stg_order_reviews"])


def latest_review_per_order(spark: SparkSession, root: str) -> DataFrame:
    latest = marts.latest_review_per_order(_w(spark, root).stg["stg_order_reviews"])
    return latest.select("order_id", "review_id", "review_score", "review_comment_message", "review_created_at")


def payment_mix_per_order(spark: SparkSession, root: str) -> DataFrame:
    return marts.payment_mix_per_order(_w(spark, root).stg["stg_order_payments"])


# ---------------------------------------------------------------- metrics


def gmv_daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.gmv_daily(_w(spark, root).core)


def gmv_monthly(spark: SparkSession, root: str) -> DataFrame:
    return metrics.gmv_monthly(_w(spark, root).core)


def delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delivery_rate(_w(spark, root).core)


def delivery_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return metrics.delivery_rate_by_state(w.core, w.customers)


def avg_ticket(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return metrics.avg_ticket(w.core, w.items, w.customers, w.products)


def seller_score(spark: SparkSession, root: str) -> DataFrame:
    return metrics.seller_score(_w(spark, root).sellers)


def cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cycle_time(_w(spark, root).core)


# ---------------------------------------------------------------- reports


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.seller_monthly_revenue(w.core, w.items)


def top_sellers_per_state(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.top_sellers_per_state(w.core, w.items, w.sellers)


def shipping_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.shipping_limit_breaches(w.stg["stg_orders"], w.items)


def category_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.category_revenue_monthly(w.core, w.items, w.products)


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.freight_share_by_category(w.items, w.products)


def top_categories_per_state(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.top_categories_per_state(w.core, w.items, w.customers, w.products)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.repeat_customers(w.core, w.customers)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.customer_cohort_retention(w.core, w.customers)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.rfm_scores(w.core, w.customers)


def payment_type_share(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.payment_type_share(w.stg["stg_orders"], w.stg["stg_order_payments"])


def order_payment_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_payment_mismatch(_w(spark, root).core)


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_response_time(_w(spark, root).stg["stg_order_reviews"])


def score_by_delay(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_by_delay(_w(spark, root).fct)


def orders_missing_children(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.orders_missing_children(w.core, w.stg["stg_order_reviews"])


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_status_funnel(_w(spark, root).stg["stg_orders"])


def geolocation_centroids(spark: SparkSession, root: str) -> DataFrame:
    return reports.geolocation_centroids(_w(spark, root).raw("raw_geolocation"))


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    centroids = reports.geolocation_centroids(w.raw("raw_geolocation"))
    return reports.seller_customer_distance(w.core, w.items, w.customers, w.sellers, centroids)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_report(_w(spark, root).raw("raw_orders"))


# ---------------------------------------------------------------- raw-layer monitoring and history


def raw_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.raw_duplicate_report(parquet_catalog(spark, root))


def load_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.load_volume_by_day(parquet_catalog(spark, root))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_column_profile(parquet_catalog(spark, root))


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """The address history, merged into a history table: each customer's versions replace those stored before."""
    history = versions.address_history(parquet_catalog(spark, root)("raw_customers"))
    path = f"{fresh_dir(spark, 'customer_address_history')}/customer_address_history"
    return versions.merge_into(spark, history, path, ["customer_id"])


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return versions.status_history(parquet_catalog(spark, root)("raw_orders"))


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return approx.approx_distinct_customers_monthly(w.core, w.customers)


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_delivery_quantiles(_w(spark, root).core)


def approx_heavy_sellers(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_sellers(_w(spark, root).items)


# ---------------------------------------------------------------- quality checks and source tests


def _check(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Results of the gate's rules of one kind, reading only the tables and columns they need."""
    return quality.suite_rows(quality.run_checkpoint(parquet_catalog(spark, root), quality.of_kind(quality.raw_suites(), kind)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, quality.NOT_NULL)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, quality.UNIQUE)


def check_in_set(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, quality.IN_SET)


def check_between(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, quality.BETWEEN)


def check_length(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, quality.LENGTH)


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, quality.ROW_COUNT).select("table_name", "row_count", "success")


def run_source_tests(spark: SparkSession, root: str) -> DataFrame:
    return source_tests.run_source_tests(parquet_catalog(spark, root))


def test_not_null(spark: SparkSession, root: str) -> DataFrame:
    """The not-null source test on raw_order_items.product_id, as failing rows."""
    return source_tests.null_rows(parquet_catalog(spark, root)("raw_order_items"), "product_id")


def test_unique(spark: SparkSession, root: str) -> DataFrame:
    return source_tests.unique_failures(parquet_catalog(spark, root))


def test_relationships(spark: SparkSession, root: str) -> DataFrame:
    return source_tests.relationship_failures(parquet_catalog(spark, root))


# ---------------------------------------------------------------- gate, history and builds


def _run_name() -> str:
    return "run_" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")


def validate_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The 28 gate rules, stored under a timestamped run name in a fresh history; returns this run's rows."""
    warehouse = fresh_dir(spark, "validate_checkpoint")
    return pipeline.validate_checkpoint(parquet_catalog(spark, root), warehouse, _run_name(), enforce=False)


def check_history(spark: SparkSession, root: str) -> DataFrame:
    """Two gate runs appended to one history table; returns the whole history."""
    warehouse = fresh_dir(spark, "check_history")
    raw = parquet_catalog(spark, root)
    for run_name in ("run_20250101T060000", "run_20250102T060000"):
        pipeline.validate_checkpoint(raw, warehouse, run_name, enforce=False)
    return spark.read.schema(quality.RESULT_SCHEMA).parquet(pipeline.history_path(warehouse))


def check_gate(spark: SparkSession, root: str) -> DataFrame:
    """Suites with failed rules after the results are stored; pipeline.validate_checkpoint raises on them."""
    warehouse = fresh_dir(spark, "check_gate")
    stored = pipeline.validate_checkpoint(parquet_catalog(spark, root), warehouse, _run_name(), enforce=False)
    return quality.failed_suites(stored)


def daily_run_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """A daily run that sets unusable rows aside; returns each table's rows by what became of them."""
    return quarantine.daily_run(spark, parquet_catalog(spark, root), fresh_dir(spark, "quarantine"), _run_name())


def build_staging(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.build_staging(spark, parquet_catalog(spark, root))


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    warehouse = fresh_dir(spark, "build_marts")
    return pipeline.build_marts(spark, staging.build_all(parquet_catalog(spark, root)), warehouse)


# ---------------------------------------------------------------- incremental maintenance


INCREMENTAL_CUT = "2024-07-01 06:00:00"


def incremental_fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """The fact stored as of the cut time, then merged with each later load."""
    path = f"{fresh_dir(spark, 'incremental_fct_orders')}/fct_orders"
    return incremental.maintain_fact(spark, parquet_catalog(spark, root), path, INCREMENTAL_CUT).read()


def staged_orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Each load of raw orders upserted into a stored staged-orders table."""
    path = f"{fresh_dir(spark, 'staged_orders_upsert')}/stg_orders"
    return incremental.maintain_staged_orders(spark, parquet_catalog(spark, root)("raw_orders"), path).read()


FIRST_RUN, KEEP_FROM = datetime(2024, 1, 1, 6), datetime(2024, 7, 1, 6)


def fact_versions(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the fact as of each monthly run whose version is still kept."""
    path = f"{fresh_dir(spark, 'fact_versions')}/fct_orders"
    return fact_history.version_totals(fact_history.keep_versions(spark, parquet_catalog(spark, root), path, FIRST_RUN, KEEP_FROM))


# ---------------------------------------------------------------- streams over the raw tables


def stream_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_latest_orders")
    return streaming_jobs.stream_latest_orders(spark, table_path(root, "raw_orders"), work)


def stream_gmv_daily(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_gmv_daily")
    paths = {t: table_path(root, t) for t in streaming_jobs.GMV_TABLES}
    return streaming_jobs.stream_gmv_daily(spark, paths, work)


def stream_gate_counts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_gate_counts")
    return streaming_jobs.stream_gate_counts(spark, table_path(root, "raw_orders"), work)


# ---------------------------------------------------------------- learned models


def _order_features(spark: SparkSession, root: str) -> DataFrame:
    return models.order_features(_w(spark, root).core)


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return models.customer_segments(w.core, w.customers)


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    return models.delivery_days_model(_order_features(spark, root))


def late_delivery_classifier(spark: SparkSession, root: str) -> DataFrame:
    return models.late_delivery_classifier(_order_features(spark, root))


def review_score_from_text(spark: SparkSession, root: str) -> DataFrame:
    return models.review_score_from_text(_w(spark, root).stg["stg_order_reviews"])


# ---------------------------------------------------------------- categories, addresses and restatements


def category_cross_sell(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return categories.cross_sell(w.stg["stg_orders"], w.items, w.stg["stg_customers"], w.stg["stg_products"])


FORECAST_START = date(2024, 7, 1)


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return categories.demand_forecast(w.stg["stg_orders"], w.items, w.stg["stg_products"], FORECAST_START)


def standardised_addresses(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return addresses.standardised_addresses(w.stg["stg_customers"], w.stg["stg_sellers"], w.raw("raw_geolocation"))


def gmv_restatements(spark: SparkSession, root: str) -> DataFrame:
    raw = parquet_catalog(spark, root)
    return restatements.gmv_restatements(raw("raw_orders"), raw("raw_order_items"))


# ---------------------------------------------------------------- scorecards


def seller_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.seller_delivery_scorecard(w.core, w.items)


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.category_review_scores(w.fct, w.items, w.products)


# ---------------------------------------------------------------- drift of raw values and extracts of orders


def raw_data_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.raw_data_drift(parquet_catalog(spark, root))


def overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return extracts.overdue_orders(w.core, w.items, w.customers, w.raw("raw_orders"))


REFERENCE_SECRET = "k7"


def shareable_orders(spark: SparkSession, root: str, secret: str = REFERENCE_SECRET) -> DataFrame:
    """Callers who share the extract pass a secret of their own."""
    w = _w(spark, root)
    return extracts.shareable_orders(w.fct, w.stg["stg_customers"], secret)
