"""Every report with reference SQL equals that SQL, run in DuckDB, on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from wallpulse import jobs
from wallpulse.plans.sql import load_all

SQL = load_all()


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, roots, name, root_name):
    root = roots[root_name]
    result = getattr(jobs, name)(spark, root)
    columns = result.columns
    got = spark_rows(result, columns)
    want = duckdb_rows(root, SQL[name], columns)
    assert got == want, diff(got, want)
