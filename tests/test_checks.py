"""Quality checks read only what their rules need, and the build's type check evaluates every column."""

from __future__ import annotations

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import monitoring, pipeline


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_length_check_reads_one_table(spark):
    plan = plan_of(jobs.check_length(spark, data_dir("sf0.001")))
    assert plan.count("Relation [") == 1
    assert "customer_state" in plan


def test_type_check_fails_on_a_value_that_cannot_be_cast(spark):
    texts = spark.createDataFrame([("not a number",)], "v string")  # made up
    with pytest.raises(Exception, match="not a number"):
        pipeline.verify_typed(texts.select(F.col("v").cast("int")))


def test_duplicate_figures_of_one_table(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 1, "y"), (None, 1, "z"), (None, 1, "z"), ("c", 1, "x")]
    table = spark.createDataFrame(rows, "id string, _loaded_at int, v string")
    got = monitoring.duplicate_summary(table, "t", ["id"]).first().asDict()
    assert got == {"table_name": "t", "rows": 8, "distinct_rows": 6, "null_keys": 2, "repeated_keys": 2, "multi_load_keys": 1}
