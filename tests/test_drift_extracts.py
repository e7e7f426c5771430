"""Drift of raw values and extracts of orders on small, made-up rows."""

from __future__ import annotations

from datetime import datetime

from ordermart.plans import drift, extracts


def test_drift_of_text_and_numbers(spark):
    months = {
        1: [("a", "1"), ("a", "2"), ("b", "x"), (None, None)],
        3: [("a", "1.0"), ("a", "2"), ("b", "NaN"), (None, "")] * 2,  # the same shares; February has no rows
        4: [("c", "50"), ("c", None)],
        5: [("c", "no number")],
    }
    rows = [(datetime(2024, month, 5), *values) for month, found in months.items() for values in found]
    df = spark.createDataFrame(rows, "_loaded_at timestamp_ntz, kind string, price string")
    found = {(r.column_name, r.load_month.month): (r.rows, r.null_share, r.drift) for r in drift.column_drift(df, "t", {"kind": "text", "price": "number"}).collect()}
    assert found == {
        ("kind", 3): (8, 0.25, 0.0), ("price", 3): (8, 0.0, 0.0),
        ("kind", 4): (2, 0.0, 1.0), ("price", 4): (2, 0.5, 1.0),
        ("kind", 5): (1, 0.0, 0.0), ("price", 5): (1, 0.0, None),
    }
    assert drift.column_drift(df.limit(0), "t", {"kind": "text"}).collect() == []


def test_areas_hold_enough_persons(spark):
    rows = [("12345", "SP", f"p{i}") for i in range(3)]  # enough persons by zip
    rows += [("12399", "SP", "p0"), ("12398", "SP", "q"), ("12397", "SP", "r")]  # enough by the first three digits
    rows += [("77777", "SP", "s"), (None, "SP", "t"), ("88888", "SP", "t"), ("99999", "SP", "u"), ("66666", "RJ", "v"), (None, None, "w")]
    orders = spark.createDataFrame([(z, z and z[:3], s, p) for z, s, p in rows], "zip string, zip3 string, state string, person string")
    found = extracts.shared_areas(orders, 3).collect()
    assert len(found) == len(rows)
    areas = {}
    for r in found:
        areas.setdefault(r.area, set()).add(r.person)
    assert areas == {"12345": {"p0", "p1", "p2"}, "123": {"p0", "q", "r"}, "SP": {"s", "t", "u"}, None: {"v", "w"}}
