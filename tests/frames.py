"""Helpers of the tests: the test-data folder, DuckDB views over it, and a comparer of rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

RAW_NAMES = (
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_customers",
    "raw_sellers",
    "raw_products",
    "raw_category_translation",
    "raw_geolocation",
)


def data_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1, odd) under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per raw table of the folder."""
    con = duckdb.connect()
    for name in RAW_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [got.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)) and not isinstance(ve, bool):
                assert math.isclose(va, float(ve), rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            elif isinstance(ve, float) and isinstance(va, int) and not isinstance(va, bool):
                assert math.isclose(float(va), ve, rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                assert va == ve, f"{ra} != {re_}"
