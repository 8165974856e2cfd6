"""Reading the landed feed and a star of Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.schema import (
    DIM_CUSTOMERS_COLUMNS, DIM_GEOGRAPHY_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_COLUMNS,
    FEED_COLUMNS,
)

STAR_COLUMNS = {
    "dim_products": DIM_PRODUCTS_COLUMNS,
    "dim_customers": DIM_CUSTOMERS_COLUMNS,
    "dim_geography": DIM_GEOGRAPHY_COLUMNS,
    "fact_sales": FACT_COLUMNS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed feed lines: 18 text columns plus file_name and line_no."""
    df = read_table(spark, folder, "feed_lines")
    return df.select(*[F.col(c).cast("string") for c in FEED_COLUMNS],
                     F.col("file_name").cast("string"), F.col("line_no").cast("bigint"))


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four star tables, with version bounds as timestamp_ntz holding UTC."""
    out = {}
    for name, cols in STAR_COLUMNS.items():
        df = read_table(spark, folder, name)
        if name == "dim_customers":
            df = df.select(*[to_utc_ntz(df, c) if c in ("StartDate", "EndDate") else F.col(c)
                             for c in cols])
        out[name] = df.select(*cols)
    return out


def to_utc_ntz(df: DataFrame, c: str) -> Column:
    """A timestamp column as timestamp_ntz holding its UTC wall clock.

    It is counted from the epoch, so neither the session time zone nor its daylight
    saving can shift it.
    """
    if dict(df.dtypes)[c] == "timestamp_ntz":
        return F.col(c)
    seconds = (F.unix_micros(c).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).alias(c)
