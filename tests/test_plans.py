"""Plan checks: the jobs stay inside the JVM and read only the columns they use."""

import contextlib
import io
import os

import pytest

import starwright.jobs as jobs
from tests.conftest import data_root

READ_ONLY_JOBS = [
    "yoy_growth", "cohort_retention", "cohort_retention_by_customer_id", "shipping_performance",
    "geo_penetration", "type_feed", "upsert_staging", "union_history", "replace_by_key",
    "insert_if_absent", "retype_columns", "check_dates", "check_numbers", "check_blanks",
    "locate_value", "check_required", "check_unique", "check_references", "load_counts",
    "customer_history_audit", "high_water_marks", "customer_snapshot", "build_fact_sales",
    "feed_file_drift",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_analysis_reads_only_needed_fact_columns(spark):
    text = plan_text(jobs.shipping_performance(spark, os.path.join(data_root(), "sf0.001")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("ProductKey" not in s and "CustomerKey" not in s for s in schema)
