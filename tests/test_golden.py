"""Hand-worked cases for the semantics that are easy to get wrong.

Every input below is made up for the test: a few raw rows built in the test,
with ids like 'o1' and 's1', including the odd rows each rule is about.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ordermart.functions import round_half_up_ratio
from ordermart.operators import quality, source_tests
from ordermart.plans import marts, staging
from ordermart.sources.tables import RAW_TABLES

T0 = datetime(2024, 1, 2, 6, 0)
T1 = datetime(2024, 1, 3, 6, 0)


def raw(spark, table, rows, loaded_at=T0):
    """Raw rows of a table: data tuples, each stamped with the load time and its file name."""
    spec = RAW_TABLES[table]
    return spark.createDataFrame([tuple(r) + (loaded_at, spec.file_name) for r in rows], spec.schema)


def order(oid, status="delivered", bought="2024-01-01 10:00:00", delivered="2024-01-05 10:00:00", estimate="2024-01-10 00:00:00", cust="c1"):
    return (oid, cust, status, bought, bought, bought, delivered, estimate)


def empty(spark, table):
    return spark.createDataFrame([], RAW_TABLES[table].schema)


# ---------------------------------------------------------------- typing


@pytest.mark.parametrize("text,expected", [("3.0", 3), ("3.5", 4), ("41.0", 41), ("-3.5", -4), ("7", 7)])
def test_integer_text_rounds_half_away_from_zero(spark, text, expected):
    df = raw(spark, "raw_order_payments", [("o1", "1", "boleto", text, "1.00")])
    assert staging.stg_order_payments(df).collect()[0]["payment_installments"] == expected


def test_unparseable_integer_fails_the_job(spark):
    df = raw(spark, "raw_order_payments", [("o1", "1", "boleto", "abc", "1.00")])
    with pytest.raises(Exception, match="payment_installments"):
        staging.stg_order_payments(df).collect()


def test_latest_load_wins(spark):
    early = raw(spark, "raw_orders", [order("o1", status="shipped")], T0)
    late = raw(spark, "raw_orders", [order("o1", status="delivered")], T1)
    rows = staging.stg_orders(early.unionByName(late)).collect()
    assert [(r["order_status"], r["ingested_at"]) for r in rows] == [("delivered", T1)]


def test_item_key_compared_after_cast(spark):
    df = raw(
        spark,
        "raw_order_items",
        [("o1", "01", "p1", "s1", "2024-01-02 00:00:00", "10.00", "1.00"), ("o1", "1", "p1", "s1", "2024-01-02 00:00:00", "10.00", "1.00")],
    )
    assert staging.stg_order_items(df).count() == 1


def test_rows_without_required_columns_drop(spark):
    df = raw(spark, "raw_order_items", [("o1", "1", None, "s1", None, "1.00", "0.00"), (None, "2", "p1", "s1", None, "1.00", "0.00")])
    assert staging.stg_order_items(df).count() == 0


def test_category_translation_falls_back_to_original(spark):
    products = raw(
        spark,
        "raw_products",
        [("p1", "casa", None, None, None, None, None, None, None), ("p2", "Casa", None, None, None, None, None, None, None), ("p3", None, None, None, None, None, None, None, None)],
    )
    lookup = raw(spark, "raw_category_translation", [("casa", "home")])
    got = {r["product_id"]: r["product_category_name_en"] for r in staging.stg_products(products, lookup).collect()}
    assert got == {"p1": "home", "p2": "Casa", "p3": None}


# ---------------------------------------------------------------- the order fact


def fact(spark, orders, items=(), payments=(), reviews=()):
    stg = {
        "o": staging.stg_orders(raw(spark, "raw_orders", orders)),
        "i": staging.stg_order_items(raw(spark, "raw_order_items", list(items)) if items else empty(spark, "raw_order_items")),
        "p": staging.stg_order_payments(raw(spark, "raw_order_payments", list(payments)) if payments else empty(spark, "raw_order_payments")),
        "r": staging.stg_order_reviews(raw(spark, "raw_order_reviews", list(reviews)) if reviews else empty(spark, "raw_order_reviews")),
    }
    return {r["order_id"]: r for r in marts.fct_orders(stg["o"], stg["i"], stg["p"], stg["r"]).collect()}


def test_payment_mix(spark):
    got = fact(
        spark,
        [order("o1")],
        payments=[("o1", "1", "voucher", "1", "10.00"), ("o1", "2", "credit_card", "3", "80.00"), ("o1", "3", "voucher", "1", "5.00")],
    )["o1"]
    assert (got["total_paid"], got["payment_methods_count"], got["payment_types"]) == (95.0, 2, "credit_card, voucher")


def test_untyped_payment(spark):
    got = fact(spark, [order("o1")], payments=[("o1", "1", None, "1", "7.00")])["o1"]
    assert (got["total_paid"], got["payment_methods_count"], got["payment_types"]) == (7.0, 0, "")


def test_childless_order(spark):
    got = fact(spark, [order("o1")])["o1"]
    assert (got["items_count"], got["items_revenue"], got["freight_total"], got["total_paid"]) == (0, 0.0, 0.0, 0.0)
    assert got["payment_methods_count"] is None and got["payment_types"] is None and got["review_score"] is None


def test_day_boundary_counts_calendar_days(spark):
    got = fact(spark, [order("o1", bought="2024-01-01 23:00:00", delivered="2024-01-02 01:00:00")])["o1"]
    assert got["days_to_deliver"] == 1


def test_same_day_late(spark):
    got = fact(spark, [order("o1", delivered="2024-01-10 09:00:00", estimate="2024-01-10 00:00:00")])["o1"]
    assert got["days_vs_estimate"] == 0 and got["is_on_time"] is False


def test_undelivered(spark):
    got = fact(spark, [order("o1", status="shipped", delivered=None)])["o1"]
    assert got["days_to_deliver"] is None and got["days_vs_estimate"] is None
    assert got["is_on_time"] is False and got["is_delivered"] is False


def test_delivered_flag_is_exact_text(spark):
    got = fact(spark, [order("o1", status="Delivered"), order("o2", status=None)])
    assert got["o1"]["is_delivered"] is False and got["o2"]["is_delivered"] is False


def test_truncation_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = fact(spark, [order("o1", bought="2017-10-15 12:00:00")])["o1"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got["order_date"] == datetime(2017, 10, 15) and got["order_month"] == datetime(2017, 10, 1)


def test_undated_review_counts_as_latest(spark):
    reviews = [
        ("r1", "o1", "5", None, "good", "2024-01-06 00:00:00", None),
        ("r2", "o1", "1", None, "bad", None, None),
    ]
    assert fact(spark, [order("o1")], reviews=reviews)["o1"]["review_score"] == 1


def test_review_shared_by_two_orders_stays_with_one(spark):
    reviews = [("r1", "a", "5", None, None, "2024-01-06 00:00:00", None), ("r1", "b", "5", None, None, "2024-01-06 00:00:00", None)]
    staged = staging.stg_order_reviews(raw(spark, "raw_order_reviews", reviews)).collect()
    assert [r["order_id"] for r in staged] == ["a"]


# ---------------------------------------------------------------- the seller dimension


def seller_case(spark):
    sellers = staging.stg_sellers(raw(spark, "raw_sellers", [("s1", "01000", "x", "SP"), ("idle", "00000", "none", "00")]))
    items = staging.stg_order_items(
        raw(
            spark,
            "raw_order_items",
            [
                ("a", "1", "p1", "s1", None, "10.00", "0.00"),
                ("a", "2", "p2", "s1", None, "20.00", "0.00"),
                ("b", "1", "p3", "s1", None, "5.00", "0.00"),
            ],
        )
    )
    reviews = staging.stg_order_reviews(
        raw(
            spark,
            "raw_order_reviews",
            [
                ("ra1", "a", "1", None, None, "2024-01-05 00:00:00", None),
                ("ra2", "a", "5", None, None, "2024-01-06 00:00:00", None),
                ("rb1", "b", "4", None, None, "2024-01-05 00:00:00", None),
            ],
        )
    )
    return sellers, items, reviews


def test_seller_fan_out_reproduced(spark):
    got = {r["seller_id"]: r for r in marts.dim_sellers(*seller_case(spark)).collect()}
    assert (got["s1"]["total_orders"], got["s1"]["total_revenue"], got["s1"]["avg_review_score"]) == (2, 65.0, 3.2)
    assert (got["idle"]["total_orders"], got["idle"]["total_revenue"], got["idle"]["avg_review_score"]) == (0, 0.0, None)


def test_seller_one_review_per_order(spark):
    got = {r["seller_id"]: r for r in marts.dim_sellers_one_review(*seller_case(spark)).collect()}
    assert (got["s1"]["total_orders"], got["s1"]["total_revenue"], got["s1"]["avg_review_score"]) == (2, 35.0, 4.67)


def test_rounding_is_half_up_on_exact_ratio(spark):
    row = spark.range(1).select(
        round_half_up_ratio(F.lit(201), F.lit(200)).alias("a"),
        round_half_up_ratio(F.lit(2), F.lit(3)).alias("b"),
        round_half_up_ratio(F.lit(1), F.lit(0)).alias("c"),
    ).collect()[0]
    assert (row["a"], row["b"], row["c"]) == (1.01, 0.67, None)


# ---------------------------------------------------------------- rules and source tests


def values_frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def rule_result(spark, values, rule):
    return quality.run_suite(values_frame(spark, values), [rule], "t").collect()[0]


def test_uniqueness_counts_rows_and_values(spark):
    values = ["a", "a", "a", "b", None, None]
    assert rule_result(spark, values, quality.unique("v"))["unexpected_count"] == 3
    assert rule_result(spark, values, quality.not_null("v"))["unexpected_count"] == 2
    repeated = source_tests.repeated_values(values_frame(spark, values), "v").collect()
    assert [(r["value"], r["occurrences"]) for r in repeated] == [("a", 3)]


def test_range_rule_reads_numbers(spark):
    values = ["0", "9.5", "24", "25", "x", "NaN", None]
    got = rule_result(spark, values, quality.between("v", 0, 24))
    assert (got["unexpected_count"], got["success"], got["row_count"]) == (3, False, 7)


def test_in_set_and_length_are_exact(spark):
    assert rule_result(spark, ["delivered", "Delivered", "delivered ", None], quality.in_set("v", ["delivered"]))["unexpected_count"] == 2
    assert rule_result(spark, ["SP", "ABC", "S ", None], quality.length_equals("v", 2))["unexpected_count"] == 1


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], "v string")
    rows = {r["rule"]: r for r in quality.run_suite(empty_df, [quality.not_null("v"), quality.row_count_between(1, None)], "t").collect()}
    assert rows["not_null"]["success"] is True and rows["row_count"]["success"] is False


def test_gate_names_failed_suites(spark):
    results = quality.run_checkpoint(
        {"good": values_frame(spark, ["a"]), "bad": values_frame(spark, [None])},
        {"good": [quality.not_null("v")], "bad": [quality.not_null("v")]},
        "run_1",
    )
    with pytest.raises(quality.GateFailed, match="bad"):
        quality.enforce(results)


def test_orphans_ignore_nulls(spark):
    child = values_frame(spark, ["a", "x", "x", None])
    parent = values_frame(spark, ["a", "b"])
    rows = source_tests.orphan_values(child, "v", parent, "v").collect()
    assert [(r["value"], r["child_rows"]) for r in rows] == [("x", 2)]
