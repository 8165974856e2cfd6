"""Which feed files a refresh applies, and in what order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.ordering import row_number
from starwright.operators.staging import change_files, yearly_files


def scan_batches(feed: DataFrame, mode: str = "yearly") -> DataFrame:
    """One row per taken file: its batch position (name byte order), lines and last line.

    Mode 'yearly' takes files whose name lacks 'train'; 'change' takes the others.
    """
    if mode not in ("yearly", "change"):
        raise ValueError("mode is 'yearly' or 'change'")
    taken = yearly_files(feed) if mode == "yearly" else change_files(feed)
    files = taken.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("max_line_no"))
    return row_number(files, [F.col("file_name").asc()], "batch").select(
        "file_name", F.col("batch").cast("int").alias("batch"),
        F.col("lines").cast("bigint").alias("lines"), F.col("max_line_no").cast("bigint"))
