"""Category forecasts, standardised addresses and restated revenue on small, made-up rows and on the test tables."""

from __future__ import annotations

import math
import unicodedata
from datetime import date, datetime

import pytest
from frames import assert_same_rows, data_dir, rows_of
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.functions.text import plain_words, trimmed
from ordermart.plans import addresses, categories


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_each_categorys_mean(spark, folder):
    w = jobs.Warehouse.at(spark, data_dir(folder))
    sold = categories.purchases(w.stg["stg_orders"], w.items, w.stg["stg_products"]).where("purchased_at is not null")
    counts = {(r.category, r.month): r.n for r in sold.groupBy("category", F.trunc("purchased_at", "month").alias("month")).agg(F.count("*").alias("n")).collect()}
    forecast = jobs.category_demand_forecast(spark, data_dir(folder)).collect()
    known = {c for c, month in counts if month < date(2024, 7, 1)}
    assert len(forecast) == 6 * len(known) and {r.category for r in forecast} == known and min(r.predicted_items for r in forecast) >= 0
    mean = {c: sum(n for (k, month), n in counts.items() if k == c and month < date(2024, 7, 1)) / 30 for c in known}
    error = lambda guess: math.sqrt(sum((guess(r) - counts.get((r.category, r.order_month.date()), 0)) ** 2 for r in forecast) / len(forecast))
    assert error(lambda r: r.predicted_items) < error(lambda r: mean[r.category])


def test_later_orders_do_not_influence_the_forecast(spark):
    orders = [(str(i), "c", datetime(2024, 1 + i % 6, 3)) for i in range(30)]
    late = [(f"late{i}", "c", datetime(2024, 7, 1)) for i in range(50)]
    items = spark.createDataFrame([(o, "p" if i % 3 else "q") for i, (o, _, _) in enumerate(orders + late)], "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("r", "unsold")], "product_id string, product_category_name string")
    frame = lambda rows: spark.createDataFrame(rows, "order_id string, customer_id string, purchased_at timestamp_ntz")
    results = [sorted(map(str, categories.demand_forecast(frame(rows), items, products, date(2024, 7, 1)).collect())) for rows in (orders, orders + late)]
    assert results[0] == results[1] and len(results[0]) == 12
    assert categories.demand_forecast(frame(late), items, products, date(2024, 7, 1)).collect() == []
    one_month = categories.demand_forecast(frame(orders[5:6]), items, products, date(2024, 7, 1), 2).collect()
    assert [round(r.predicted_items, 6) for r in one_month] == [1.0, 1.0]


def strip(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))


def test_plain_words_ignores_case_accents_and_spaces(spark):
    cities = ["São Paulo", "SÃO  PAULO ", " são\tpaulo ", "São Paulo", "Åre", "Łódź", "Đà Nẵng", "İzmir", "Straße", "한국 시", "  ", "", None, "Ǖ"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cities], "c string").coalesce(1).select(plain_words("c")).collect()]
    assert got[:4] == ["sao paulo"] * 4 and got[4:7] == ["are", "łodz", "đa nang"] and got[7:10] == ["izmir", "straße", "한국 시"]
    assert got[10:] == [None, None, None, "u"]
    latin = [chr(c) for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)] if unicodedata.category(chr(c)).startswith("L")]
    plain = [r[0] for r in spark.createDataFrame([(c,) for c in latin], "c string").coalesce(1).select(plain_words("c")).collect()]
    assert plain == [strip(c.lower()) for c in latin]


def test_addresses_standardise_once_and_are_confirmed_by_any_spelling(spark):
    schema = "customer_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    customers = spark.createDataFrame([("a", " 123", "SÃO  José", "sp "), ("b", "12345", "Rio", "ABC"), ("c", None, "rio", None), ("d", "x1", " ", "")], schema)
    sellers = spark.createDataFrame([("s", "00123", "sao jose", "SP")], schema.replace("customer", "seller"))
    points = spark.createDataFrame([("123", "São JOSÉ", "SP"), ("00123", "sao jose ", "SP"), (None, "rio", "RJ")], "geolocation_zip_code_prefix string, geolocation_city string, geolocation_state string")
    found = addresses.standardised_addresses(customers, sellers, points)
    assert sorted(map(tuple, found.collect())) == [
        ("customer", "a", "00123", "sao jose", "SP", True),
        ("customer", "b", "12345", "rio", "ABC", False),
        ("customer", "c", None, "rio", None, False),
        ("customer", "d", "x1", None, None, False),
        ("seller", "s", "00123", "sao jose", "SP", True),
    ]
    again = addresses.standardise(found, "zip_prefix", "city", "state").select(found.columns)
    assert_same_rows(rows_of(again), rows_of(found))
    assert spark.range(1).select(trimmed(F.lit("  a b \n"))).first()[0] == "a b"


def test_last_snapshot_of_restatements_equals_monthly_revenue(spark):
    restated = {}
    for r in jobs.gmv_restatements(spark, data_dir("sf0.01")).orderBy("known_at").collect():
        restated[r.order_month] = (r.known_at, r.orders, r.gmv)
    last = max(known_at for known_at, _, _ in restated.values())
    monthly = {r.order_month: (last, r.orders, r.gmv) for r in jobs.gmv_monthly(spark, data_dir("sf0.01")).collect() if r.order_month}
    assert restated == {month: row for month, row in monthly.items() if month < last.replace(day=1, hour=0)}
