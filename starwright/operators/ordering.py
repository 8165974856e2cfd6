"""Running totals and row numbers over a global order, without a one-task window.

An unpartitioned window sends every row to one task.  Here the rows are range
partitioned on the order into buckets; each bucket gets a local running total, the
small table of bucket totals is prefix-summed and broadcast back (its size is the
bucket count), and the two are added.  The bucketed rows are checkpointed to the
shared checkpoint folder before the bucket totals are taken, so both uses see the
same bucket of every row even if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint_root, shuffle_partitions


def running_total(df: DataFrame, order: list[Column], out: str,
                  value: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Add `out`, the sum of `value` over all rows up to this one in `order` (a ROWS frame).

    With no value the result is the 1-based row number.  `order` must be a total
    order (end it with a unique column) for the result to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = buckets or shuffle_partitions(spark)
    v = value if value is not None else F.lit(1).cast("bigint")
    ranged = (
        df.withColumn("_rt_value", v)
        .repartitionByRange(n, *order)
        .withColumn("_rt_bucket", F.spark_partition_id())
    )
    frame = Window.partitionBy("_rt_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_rt_local", F.sum("_rt_value").over(frame)).checkpoint(eager=True)
    totals = local.groupBy("_rt_bucket").agg(F.sum("_rt_value").alias("_rt_total"))
    before = Window.orderBy("_rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_rt_bucket",
        F.coalesce(F.sum("_rt_total").over(before), F.lit(0)).alias("_rt_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_rt_bucket")
        .withColumn(out, F.col("_rt_offset") + F.col("_rt_local"))
        .drop("_rt_value", "_rt_bucket", "_rt_local", "_rt_offset")
    )


def row_number(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add `out`, the 1-based position of each row in a total `order`."""
    return running_total(df, order, out).withColumn(out, F.col(out).cast("bigint"))
