"""Loads: bootstrap, refresh and publish keep their invariants and fail safely."""

import datetime as dt
import os

import pytest
from starwright.operators.staging import insert_if_absent, yearly_files
from starwright.plans import warehouse as W
from starwright.schema import STAR_TABLES
from starwright.sources.tables import read_feed, read_star
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    d = os.path.join(data_root(), "sf0.001")
    return read_feed(spark, d), read_star(spark, d)


def snapshot_rows(star):
    return {n: sorted(map(tuple, star[n].collect()), key=str) for n in STAR_TABLES}


def test_bootstrap_rerun_gives_the_same_tables(spark, small, scratch):
    feed, _ = small
    a = W.bootstrap_warehouse(spark, feed, f"{scratch}/a")
    b = W.bootstrap_warehouse(spark, feed.repartition(5), f"{scratch}/b")
    assert snapshot_rows(a) == snapshot_rows(b)


def test_publish_retypes_postal_codes_and_counts_rows(spark, small, scratch):
    _, star = small
    counts = {r["table_name"]: r["rows"] for r in W.publish_tables(spark, star, f"{scratch}/pub").collect()}
    assert counts == {n: star[n].count() for n in STAR_TABLES}
    geo = spark.table("dim_geography")
    assert dict(geo.dtypes)["PostalCode"] == "bigint"


def test_refresh_can_leave_facts_untouched(spark, small, scratch):
    feed, star = small
    root = f"{scratch}/wh"
    W.import_star(spark, star, root)
    new = W.refresh_warehouse(spark, feed, root, refresh_facts=False)
    assert sorted(map(tuple, new["fact_sales"].collect()), key=str) == \
        sorted(map(tuple, star["fact_sales"].collect()), key=str)
    assert new["dim_products"].count() >= star["dim_products"].count()
