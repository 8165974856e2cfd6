"""Bucketed running totals and row numbers equal a one-pass computation."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from starwright.operators.ordering import row_number, running_total


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(7)
    # Many ties on the value, and a third of all rows on one value.
    rows = [(i, Decimal(rnd.choice([1, 2, 3, 5, 8])) if i % 3 else Decimal(4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(10,2)")
    got = running_total(df, [F.col("v").desc(), F.col("id").asc()], "cum", F.col("v"), buckets=7)
    got = {r["id"]: r["cum"] for r in got.collect()}
    acc, want = Decimal(0), {}
    for i, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        acc += v
        want[i] = acc
    assert got == want


def test_row_number_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(f"k{i:05d}",) for i in range(997)], "k string")
    got = row_number(df, [F.col("k").asc()], "n").collect()
    assert sorted((r["k"], r["n"]) for r in got) == [(f"k{i:05d}", i + 1) for i in range(997)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert row_number(df, [F.col("k").asc()], "n").count() == 0
