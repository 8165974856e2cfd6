"""What each rule of the feed does to single lines, worked out by hand.  All lines are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import starwright.jobs as jobs
from starwright.functions.parsing import parse_row_id
from starwright.operators import staging as S
from starwright.schema import FEED_COLUMNS
from starwright.sources.tables import to_utc_ntz

GOOD = {
    "Row_ID": "7", "OrderID": "US-2020-000001", "OrderDate": "03/02/2020", "ShipDate": "05/02/2020",
    "ShipMode": "First Class", "CustomerID": "AB-00001", "CustomerName": " Ann  O'Hara ", "Segment": "Home",
    "Country": "Land", "City": "Ashby", "State": "Ash", "PostalCode": "00501.0", "Region": "East",
    "ProductID": "P-1", "Category": "Office", "SubCategory": "", "ProductName": "Pen, 3\"", "Sales": " 12.34565 ",
}


def feed(spark, *changes):
    """One landed line per dict of changes to GOOD, in file a.csv from line 2 on unless it says otherwise."""
    rows = []
    for i, change in enumerate(changes):
        line = {**GOOD, "file_name": "2020_00.csv", "line_no": i + 2, **change}
        rows.append(tuple(line[c] for c in [*FEED_COLUMNS, "file_name", "line_no"]))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*FEED_COLUMNS, "file_name"])
                                 + ", line_no long")


def test_typing_of_a_line(spark):
    row = S.type_feed(feed(spark, {})).first()
    assert (row.Row_ID, row.OrderDate, row.ShipDate) == (7, dt.date(2020, 2, 3), dt.date(2020, 2, 5))
    assert (row.Sales, row.PostalCode, row.SubCategory) == (Decimal("12.3457"), "00501", None)
    assert row.CustomerName == " Ann  O'Hara " and row.ProductName == 'Pen, 3"'


@pytest.mark.parametrize("change, reasons", [
    ({}, []),
    ({"ShipDate": None}, []),
    ({"Row_ID": "7a"}, ["row_id"]),
    ({"OrderDate": "31/02/2020"}, ["order_date"]),
    ({"OrderDate": "3/2/2020"}, ["order_date"]),
    ({"OrderDate": "01/01/0000"}, ["order_date"]),
    ({"ShipDate": "soon", "Sales": "n/a"}, ["sales", "ship_date"]),
    ({"CustomerID": "", "ShipMode": None}, ["missing:CustomerID", "missing:ShipMode"]),
])
def test_rejected_lines_name_every_reason(spark, change, reasons):
    accepted, rejected = S.quarantine_feed_lines(feed(spark, change))
    assert [r.reasons for r in rejected.collect()] == ([reasons] if reasons else [])
    assert accepted.count() == (0 if reasons else 1)


def test_which_arrival_of_a_row_id_counts(spark):
    lines = feed(spark, {"Sales": "1"}, {"Sales": "2", "file_name": "2021_00.csv"}, {"Sales": "3"},
                 {"Sales": "n/a", "file_name": "2021_01.csv"}, {"Row_ID": "8", "Sales": "4"})
    sales = lambda df: {int(r.Row_ID): str(r.Sales) for r in df.collect()}
    assert sales(S.replace_by_key(lines)) == {7: "2.0000", 8: "4.0000"}
    assert sales(S.insert_if_absent(lines)) == {7: "1.0000", 8: "4.0000"}
    assert sales(S.upsert_staging(lines)) == {7: "n/a", 8: "4"}
    assert S.union_history(lines).count() == 5


def test_version_times_survive_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.range(1).select(F.timestamp_micros(F.lit(1636266600123456)).alias("t"))
        assert df.select(to_utc_ntz(df, "t").alias("t")).first().t == dt.datetime(2021, 11, 7, 6, 30, 0, 123456)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def before_shuffle(df, key="Row_ID"):
    """The first steps of the plan below its last shuffle by `key`, the nearest first."""
    return df._jdf.queryExecution().simpleString().split(f"hashpartitioning({key}", 1)[1].split("\n")[1:3]


def test_lines_are_not_sorted_before_the_shuffle(spark):
    lines = feed(spark, {}, {"Sales": "2"})
    for merged in (S.replace_by_key(lines), S.insert_if_absent(lines), S.upsert_staging(lines),
                   S.first_and_last_arrivals(S.accepted_lines(lines))):
        assert not any("Sort" in step.split("(")[0].split("[")[0] for step in before_shuffle(merged))


def test_only_lines_of_repeated_row_ids_are_shuffled(spark):
    lines = feed(spark, {}, {"Row_ID": "8"}, {"Row_ID": "007", "Sales": "2"}, {"Row_ID": "x"}, {"Row_ID": "x"})
    once, rest = S.split_repeated(lines, parse_row_id("Row_ID"))
    assert sorted(r.Row_ID for r in rest.collect()) == ["007", "7"]
    assert sorted(r.Row_ID for r in once.collect()) == ["8", "x", "x"]
    for merged, sales in ((S.insert_if_absent(lines), "12.3457"), (S.replace_by_key(lines), "2.0000")):
        assert sorted((r.Row_ID, str(r.Sales)) for r in merged.collect()) == [(7, sales), (8, "12.3457")]
        assert merged._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def test_lines_without_a_row_id_keep_their_last_arrival(spark):
    lines = feed(spark, {"Row_ID": "", "Sales": "1"}, {"Row_ID": "", "Sales": "2"}, {"Row_ID": None, "Sales": "3"}, {})
    assert sorted((str(r.Row_ID), r.Sales.strip()) for r in S.upsert_staging(lines).collect())[:1] == [("", "2")]
    assert S.upsert_staging(lines).count() == 3
