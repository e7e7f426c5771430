"""Landing-file reading and load-once behaviour, on small CSV files written by the tests.

All file contents here are made up for the test.
"""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest

from ordermart.sources import loader
from ordermart.sources.tables import RAW_TABLES, TableSpec

THREE = TableSpec("raw_three", "three.csv", ("a", "b", "c"))
THREE_ML = TableSpec("raw_three", "three.csv", ("a", "b", "c"), multiline=True)
SELLERS = RAW_TABLES["raw_sellers"]


def write(path, text: str | bytes) -> str:
    data = text.encode("utf-8") if isinstance(text, str) else text
    with open(path, "wb") as fh:
        fh.write(data)
    return str(path)


def rows(df, spec=THREE):
    return [tuple(r[c] for c in spec.columns) for r in df.collect()]


def seller_file(path, n: int) -> str:
    lines = ["seller_id,seller_zip_code_prefix,seller_city,seller_state"] + [f"s{i},0100{i},city,SP" for i in range(n)]
    return write(path, "\n".join(lines) + "\n")


def test_load_history(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    src = seller_file(landing / "sellers.csv", 3)
    wh = str(tmp_path / "wh")
    first = loader.load_all(spark, {"raw_sellers": src}, wh, "2024-01-02 06:00:00", ["raw_sellers"])
    assert (first[0].status, first[0].rows_loaded) == ("loaded", 3)
    again = loader.load_all(spark, {"raw_sellers": src}, wh, "2024-01-03 06:00:00", ["raw_sellers"])
    assert (again[0].status, again[0].rows_loaded) == ("skipped", 0)
    assert loader.raw_table(spark, wh, "raw_sellers").count() == 3
    time.sleep(1.1)
    seller_file(landing / "sellers.csv", 4)
    changed = loader.load_all(spark, {"raw_sellers": src}, wh, "2024-01-04 06:00:00", ["raw_sellers"])
    assert (changed[0].status, changed[0].rows_loaded) == ("loaded", 4)
    assert loader.raw_table(spark, wh, "raw_sellers").count() == 7
    reloaded = loader.reload_tables(spark, {"raw_sellers": src}, wh, "2024-01-05 06:00:00", ["raw_sellers"])
    assert (reloaded[0].status, reloaded[0].rows_loaded) == ("loaded", 4)
    table = loader.raw_table(spark, wh, "raw_sellers")
    assert table.count() == 4
    assert {r[0] for r in table.select("_loaded_at").distinct().collect()} == {datetime(2024, 1, 5, 6, 0)}
    after = loader.load_all(spark, {"raw_sellers": src}, wh, "2024-01-06 06:00:00", ["raw_sellers"])
    assert after[0].status == "skipped"


def test_lineage_is_one_zoneless_time_and_bare_name(spark, tmp_path):
    folder = tmp_path / "landing" / "sellers"
    folder.mkdir(parents=True)
    src = seller_file(folder / "sellers.csv", 3)
    wh = str(tmp_path / "wh")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        loader.load_all(spark, {"raw_sellers": src}, wh, "2025-01-02 06:00:00", ["raw_sellers"])
        got = loader.raw_table(spark, wh, "raw_sellers").select("_loaded_at", "_source_file").distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r[0], r[1]) for r in got] == [(datetime(2025, 1, 2, 6, 0), "sellers.csv")]


def test_missing_file_fails_only_its_table(spark, tmp_path):
    src = seller_file(tmp_path / "sellers.csv", 2)
    sources = {"raw_sellers": src, "raw_customers": str(tmp_path / "customers.csv")}
    results = {r.table_name: r for r in loader.load_all(spark, sources, str(tmp_path / "wh"), "2024-01-02 06:00:00", list(sources))}
    assert results["raw_sellers"].status == "loaded"
    assert (results["raw_customers"].status, results["raw_customers"].error) == ("error", "file not found")
    summary = loader.load_summary(loader.results_frame(spark, list(results.values()))).collect()[0]
    assert (summary["tables"], summary["tables_error"], summary["success"]) == (2, 1, False)
    with pytest.raises(loader.LoadFailed, match="raw_customers"):
        loader.enforce(list(results.values()))


def test_unknown_table_is_an_error(spark, tmp_path):
    with pytest.raises(loader.UnknownTable):
        loader.load_all(spark, {}, str(tmp_path / "wh"), "2024-01-02 06:00:00", ["raw_nothing"])


def test_empty_file_is_empty_not_skipped(spark, tmp_path):
    src = seller_file(tmp_path / "sellers.csv", 0)
    got = loader.load_all(spark, {"raw_sellers": src}, str(tmp_path / "wh"), "2024-01-02 06:00:00", ["raw_sellers"])
    assert (got[0].status, got[0].rows_loaded) == ("empty", 0)


def test_a_file_stored_in_parts_keeps_its_name(spark, tmp_path):
    folder = tmp_path / "landing" / "sellers.csv"
    folder.mkdir(parents=True)
    for part in ("part-0", "part-1"):
        seller_file(folder / part, 2)
    wh = str(tmp_path / "wh")
    result = loader.load_all(spark, {"raw_sellers": str(folder)}, wh, "2024-01-02 06:00:00", ["raw_sellers"])
    assert (result[0].status, result[0].rows_loaded) == ("loaded", 4)
    assert {r["_source_file"] for r in loader.raw_table(spark, wh, "raw_sellers").collect()} == {"sellers.csv"}
