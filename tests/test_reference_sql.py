"""Every job with reference SQL returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tunelens.oracles import reference_sql
from tunelens.plans import jobs

SQL = reference_sql()


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dirs, name, data_set):
    data_dir = data_dirs[data_set]
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(result, duckdb_result(SQL[name], data_dir))
