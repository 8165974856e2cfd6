"""Streaming landed feed files into the typed line store.

Landing files (Parquet with the feed's text columns, `file_name` and `line_no`) are
read as a file stream.  Each micro-batch splits its lines into accepted typed lines
and rejected lines with reasons and writes both under a folder named by the batch id,
replacing that folder if the batch is run again; Spark's checkpoint records which
files are done.  So a stop at any point and a restart neither lose nor double-apply a
line.  The store is read as "last accepted arrival per Row_ID", where arrival is
(file_name, line_no): the result does not depend on the order in which files or
batches were processed, and copies of a line count once.

`compact_line_store` writes the reduced store as a new base and logs the last batch
it covers; readers then reduce only the base and the batches after it.  The stream does
so itself at fixed numbers of batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.staging import last_arrivals, quarantine_feed_lines
from starwright.schema import FEED_TEXT_SCHEMA, MASTER_COLUMNS


def _lines_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/lines"


def _quarantine_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/quarantine"


def _apply_batch(store_dir: str, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = quarantine_feed_lines(batch)
        accepted.write.mode("overwrite").parquet(f"{_lines_path(store_dir)}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{_quarantine_path(store_dir)}/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact_line_store(batch.sparkSession, store_dir)
    return apply


def start_feed_stream(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      processing_time: str | None = None, bytes_per_batch: int = 10 << 30,
                      compact_every: int = 50):
    """Start the ingest query; returns the StreamingQuery.

    A micro-batch takes waiting files up to `bytes_per_batch`, so many small files need few
    batches; `files_per_batch` bounds their number instead.  After every `compact_every`
    batches the store is compacted.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    stream = (
        spark.readStream.schema(FEED_TEXT_SCHEMA)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(_apply_batch(store_dir, compact_every)) \
        .option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _bases_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/_bases"


def _latest_base(spark: SparkSession, store_dir: str):
    try:
        rows = spark.read.parquet(_bases_path(store_dir)).orderBy(F.col("upto").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return rows[0] if rows else None


def _reduced(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per Row_ID the last accepted arrival, with its file_name and line_no."""
    lines = spark.read.parquet(_lines_path(store_dir))
    base = _latest_base(spark, store_dir)
    cols = MASTER_COLUMNS + ["file_name", "line_no"]
    if base is not None:
        lines = spark.read.parquet(base["path"]).select(*cols).unionByName(
            lines.where(F.col("batch_id") > base["upto"]).select(*cols))
    return last_arrivals(lines, keep_arrival=True)


def read_line_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The line store: per Row_ID the typed values of its last accepted arrival."""
    return _reduced(spark, store_dir).select(*MASTER_COLUMNS)


def compact_line_store(spark: SparkSession, store_dir: str) -> str:
    """Write the reduced store as a new base covering every batch written so far."""
    upto = spark.read.parquet(_lines_path(store_dir)).agg(F.max("batch_id")).collect()[0][0]
    path = f"{store_dir.rstrip('/')}/base/{uuid.uuid4().hex[:12]}"
    _reduced(spark, store_dir).write.parquet(path)
    spark.createDataFrame([(path, int(upto))], "path string, upto bigint") \
        .write.mode("append").parquet(_bases_path(store_dir))
    return path


def read_stream_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(_quarantine_path(store_dir)).drop("batch_id") \
        .dropDuplicates(["file_name", "line_no"])


def stream_feed_to_master(spark: SparkSession, landing_dir: str, store_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest every landing file not yet processed, then return the line store."""
    query = start_feed_stream(spark, landing_dir, store_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_line_store(spark, store_dir)
