"""Each job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from starforge.plans import jobs
from starforge.plans.oracle import ORACLE_SQL
from starforge.streaming import jobs as stream_jobs

from .compare import assert_same_rows, duck_with_raw, rows_of_duckdb, rows_of_spark


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    got = rows_of_spark(_job(name)(spark, root))
    want = rows_of_duckdb(duck_with_raw(root), ORACLE_SQL[name])
    assert_same_rows(got, want)
