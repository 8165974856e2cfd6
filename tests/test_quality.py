"""Quality checks, batches and appended members over a few made-up lines, with results worked out by hand."""

import datetime as dt
from starwright.operators import staging as S
from starwright.sources.batches import scan_batches
from tests.test_feed_rules import feed

CUSTOMERS = ("CustomerKey long, CustomerID string, CustomerName string, Segment string, "
             "StartDate timestamp_ntz, EndDate timestamp_ntz, IsCurrent boolean")


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_yearly_and_change_files_are_taken_in_name_order(spark):
    lines = feed(spark, {"file_name": "2020_01.csv"}, {"file_name": "2020_00.csv"}, {"file_name": "2020_00.csv"},
                 {"file_name": "train_changes_00.csv"})
    assert rows(scan_batches(lines)) == [("2020_00.csv", 1, 2, 4), ("2020_01.csv", 2, 1, 2)]
    assert rows(scan_batches(lines, "change")) == [("train_changes_00.csv", 1, 1, 5)]
