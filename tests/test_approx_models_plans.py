"""Error bounds of the approximate queries, quality bars of the learned models, and physical-plan properties."""

from __future__ import annotations

import bisect

import pytest
from frames import data_dir, duck
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans.reference_sql import APPROX_TARGETS, PRELUDE
from ordermart.sources.tables import RAW_TABLES


def split_time():
    return F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_persons_within_three_percent(spark, folder):
    root = data_dir(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck(root).sql(APPROX_TARGETS["approx_distinct_customers_monthly"]).fetchall()}
    got = jobs.approx_distinct_customers_monthly(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        orders, persons = exact[r["order_month"]]
        assert r["orders"] == orders
        assert r["persons_estimate"] >= 1
        assert abs(r["persons_estimate"] - persons) <= 0.03 * persons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_quantiles_rank_error(spark, folder):
    root = data_dir(folder)
    values = {}
    for r in jobs.fct_orders(spark, root).where(F.col("days_to_deliver").isNotNull()).select("order_month", "days_to_deliver").collect():
        values.setdefault(r[0], []).append(r[1])
    got = jobs.approx_delivery_quantiles(spark, root).collect()
    assert {r["order_month"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["order_month"]])
        n = len(xs)
        assert r["delivered_orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            assert lo <= hi, f"{v} is not a value of the month"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n or abs(q * n - lo) <= 0.01 * n + 1


def test_heavy_sellers(spark):
    root = data_dir("sf0.01")
    items = jobs.stg_order_items(spark, root).where(F.col("seller_id").isNotNull())
    counts = {r[0]: r[1] for r in items.groupBy("seller_id").count().collect()}
    total = sum(counts.values())
    got = {r["seller_id"]: r["items_estimate"] for r in jobs.approx_heavy_sellers(spark, root).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.009 * total for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)


def test_column_profile(spark):
    root = data_dir("odd")
    con = duck(root)
    got = {(r["table_name"], r["column_name"]): r for r in jobs.approx_column_profile(spark, root).collect()}
    assert len(got) == sum(len(s.schema) for s in RAW_TABLES.values())
    for (table, column), r in got.items():
        rows, nulls, distinct = con.sql(f'SELECT count(*), count_if("{column}" IS NULL), count(DISTINCT "{column}") FROM {table}').fetchall()[0]
        assert (r["rows"], r["nulls"]) == (rows, nulls)
        if distinct < 100:
            assert r["distinct_estimate"] == distinct
        else:
            assert abs(r["distinct_estimate"] - distinct) <= 0.05 * distinct


# ---------------------------------------------------------------- learned models (quality bars)


def _labels(spark, root):
    return jobs.fct_orders(spark, root)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_delivery_days_beats_training_median(spark, folder):
    root = data_dir(folder)
    fct = _labels(spark, root).where(F.col("days_to_deliver").isNotNull())
    median = fct.where(F.col("purchased_at") < split_time()).agg(F.percentile("days_to_deliver", 0.5)).collect()[0][0]
    pred = jobs.delivery_days_model(spark, root).join(fct.select("order_id", "days_to_deliver"), "order_id")
    expected = fct.where(F.col("purchased_at") >= split_time()).count()
    row = pred.agg(
        F.count(F.lit(1)),
        F.avg(F.abs(F.col("predicted_days") - F.col("days_to_deliver"))),
        F.avg(F.abs(F.lit(median) - F.col("days_to_deliver"))),
        F.min("predicted_days"),
    ).collect()[0]
    assert row[0] == expected
    assert row[1] < row[2]
    assert row[3] >= 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_late_classifier_auc(spark, folder):
    root = data_dir(folder)
    fct = _labels(spark, root).where(F.col("delivered_at").isNotNull())
    labels = fct.select("order_id", (~F.col("is_on_time")).cast("double").alias("label"))
    scored = jobs.late_delivery_classifier(spark, root).join(labels, "order_id")
    assert scored.count() == fct.where(F.col("purchased_at") >= split_time()).count()
    assert scored.agg(F.min("late_probability"), F.max("late_probability")).collect()[0][0] >= 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.58


def test_review_score_from_text_beats_median(spark):
    root = data_dir("sf0.01")
    reviews = jobs.stg_order_reviews(spark, root).where(
        F.col("review_score").between(1, 5) & F.col("review_comment_message").isNotNull()
    )
    median = reviews.where(F.col("review_created_at") < split_time()).agg(F.percentile("review_score", 0.5)).collect()[0][0]
    pred = jobs.review_score_from_text(spark, root).join(reviews.select("review_id", "review_score"), "review_id")
    row = pred.agg(
        F.avg(F.abs(F.col("predicted_score") - F.col("review_score"))),
        F.avg(F.abs(F.lit(median) - F.col("review_score"))),
        F.min("predicted_score"),
        F.max("predicted_score"),
    ).collect()[0]
    assert row[0] < row[1] and row[2] >= 1 and row[3] <= 5


def test_segments_cover_every_person(spark):
    root = data_dir("sf0.01")
    seg = jobs.customer_segments_kmeans(spark, root)
    persons = duck(root).sql(
        PRELUDE + "SELECT count(DISTINCT c.customer_unique_id) FROM fct_orders f JOIN dim_customers c USING (customer_id)"
        " WHERE f.purchased_at IS NOT NULL"
    ).fetchall()[0][0]
    assert seg.count() == persons
    assert seg.select("segment").distinct().count() > 1


# ---------------------------------------------------------------- physical plans


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_QUERIES = ["fct_orders", "dim_sellers", "avg_ticket", "top_sellers_per_state", "customer_address_history", "check_not_null"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark):
    df = jobs.stg_orders(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_key_filter_reaches_the_scan(spark):
    df = jobs.stg_order_reviews(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(review_id), IsNotNull(order_id)]" in text


def test_seller_dimension_reads_no_orders(spark):
    text = plan_text(jobs.dim_sellers(spark, data_dir("sf0.001")))
    assert "raw_orders.parquet" not in text


def test_metrics_without_review_columns_skip_reviews(spark):
    assert "raw_order_reviews.parquet" not in plan_text(jobs.gmv_daily(spark, data_dir("sf0.001")))


def test_rules_read_only_their_columns(spark):
    text = plan_text(jobs.check_not_null(spark, data_dir("sf0.001")))
    orders_scans = [line for line in text.splitlines() if "raw_orders.parquet" in line]
    assert orders_scans and all("order_approved_at" not in line for line in orders_scans)
