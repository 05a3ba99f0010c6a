"""Every job that has reference SQL returns exactly the SQL's rows (DuckDB over the
same landed tables), on the small table copy with NULLs, repeated rows and keys."""

import os

import pytest

from changeflow.plans.catalog import JOBS
from changeflow.plans.oracle import reference_sql
from compare import compare

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    ok, message = compare(JOBS[name](spark, folder), SQL[name], folder)
    assert ok, message
