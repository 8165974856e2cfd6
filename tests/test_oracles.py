"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

import starwright.jobs as jobs
from starwright.oracles import ORACLES
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb(spark, tables_dir, name):
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, ORACLES[name])
