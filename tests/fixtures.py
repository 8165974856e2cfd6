"""Small hand-made inputs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starwright.schema import MASTER_SCHEMA

D = dt.date

# Six order lines (invented).  Customer names equal their IDs, every segment is
# Consumer, each state has one city; Oak has no postal code.
SIX_LINES = [
    (1, "o1", D(2020, 1, 10), D(2020, 1, 14), "Standard Class", "c1", "East", "Ash", "p1", "Desk", "Furniture", 400),
    (2, "o1", D(2020, 1, 10), D(2020, 1, 14), "Standard Class", "c1", "East", "Ash", "p2", "Pen", "Office", 100),
    (3, "o2", D(2020, 6, 1), D(2020, 6, 5), "First Class", "c2", "East", "Elm", "p3", "Ink", "Office", 50),
    (4, "o3", D(2021, 3, 1), D(2021, 3, 1), "Same Day", "c1", "East", "Ash", "p1", "Desk", "Furniture", 200),
    (5, "o4", D(2022, 2, 1), None, "Second Class", "c3", "West", "Oak", "p3", "Ink", "Office", 50),
    (6, "o5", D(2022, 7, 1), D(2022, 7, 8), "Standard Class", "c2", "East", "Elm", "p1", "Desk XL", "Furniture", 200),
]
POSTAL = {"Ash": "00501", "Elm": "20002", "Oak": None}


def six_line_master(spark):
    rows = []
    for rid, oid, od, sd, mode, cust, region, state, pid, pname, cat, sales in SIX_LINES:
        rows.append((rid, oid, od, sd, mode, cust, cust, "Consumer", "Land", f"{state}ville", state,
                     POSTAL[state], region, pid, cat, "General", pname, Decimal(sales)))
    return spark.createDataFrame(rows, MASTER_SCHEMA)
