"""Every job with reference SQL returns exactly what the SQL states, on clean and odd data."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, data_dir, duck, rows_of, sql_rows
from ordermart import jobs
from ordermart.plans.reference_sql import BY_QUERY


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    expected = sql_rows(duck(root), BY_QUERY[name], df.columns)
    assert_same_rows(rows_of(df), expected)
