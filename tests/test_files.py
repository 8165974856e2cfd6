"""Feed CSV files: exact round trips, staging rules and streamed ingestion."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from starwright.operators.staging import replace_by_key
from starwright.schema import FEED_COLUMNS, MASTER_COLUMNS
from starwright.streaming.feed_stream import compact_line_store, read_line_store, start_feed_stream

# Made-up order lines with the awkward text a feed carries.
AWKWARD = [
    (1, "CA-2019-000001", dt.date(2019, 3, 7), None, "Same Day", "AB-00001", "Ann O'Neil ", "Consumer",
     "Land", "Köln", "North", "00042", "East", "P-1", "Office", None, 'Table 30", oak, "large"', Decimal("1.2345")),
    (2, "CA-2019-000002", dt.date(2019, 12, 31), dt.date(2020, 1, 2), "First Class", "AB-00002",
     "  Two  Spaces", "Home", "Land", "Ely", "South", None, "West", "P-2", "Tech", "Cables",
     "Cable\nwith a line break", Decimal("-20.0000")),
    (3, "US-2020-000003", dt.date(2020, 2, 29), dt.date(2020, 3, 1), "Standard Class", "AB-00003", "Zoë",
     "Consumer", "Land", "Ely", "South", "01234", "West", "P-3", "Tech", "Cables", "x" * 290,
     Decimal("99999999999999.9999")),
]


def _shuffles(df):
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    return [line for line in plan.toString().splitlines() if "Exchange" in line and "BroadcastExchange" not in line]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,"
          "State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales\n")
LINE = "{rid},O-1,01/02/2020,03/02/2020,Same Day,C-1,Name,Seg,Land,Town,St,00001,R,P-1,Cat,Sub,\"A, B\",1.5\n"


def _landing_feed(spark):
    rows = []
    for f, n in (("2019_00.csv", 40), ("2020_00.csv", 40), ("train_changes_00.csv", 10)):
        for i in range(n):
            rid = str(i if f != "2020_00.csv" else i + 20)
            seg = "Changed" if f.startswith("train") else "Seg"
            sales = "n/a" if i == 7 else f"{i}.5"
            rows.append((rid, "O-1", "01/02/2020", "", "Same Day", "C-1", "Name", seg, "Land", "Town", "St",
                         "nan", "R", "P-1", "Cat", "", "Prod", sales, f, i + 2))
    rows.append(rows[0])  # one line delivered twice
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS)
                                 + ", file_name string, line_no bigint")


def test_stream_restarts_without_loss_or_double_apply(spark, scratch):
    feed = _landing_feed(spark)
    for i, f in enumerate(["2019_00.csv", "2020_00.csv", "train_changes_00.csv"]):
        feed.where(F.col("file_name") == f).coalesce(1).write.parquet(f"{scratch}/landing/part{i}")
    first = start_feed_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt",
                              files_per_batch=1, available_now=False, processing_time="1 second")
    first.processAllAvailable()
    first.stop()
    compact_line_store(spark, f"{scratch}/store")
    second = start_feed_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt")
    second.awaitTermination()
    got = read_line_store(spark, f"{scratch}/store")
    want = replace_by_key(feed)
    assert sorted(map(tuple, got.select(*MASTER_COLUMNS).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
    assert got.where("Segment = 'Changed'").count() == 9  # line 7 of the change file is rejected


def test_line_store_shuffles_lines_before_reducing_them(spark, scratch):
    _landing_feed(spark).write.parquet(f"{scratch}/landing")
    start_feed_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt").awaitTermination()
    plan = read_line_store(spark, f"{scratch}/store")._jdf.queryExecution().sparkPlan().toString()
    # Reducing first would sort, and on large files spill, all lines in the tasks that read them.
    assert plan.index("Aggregate") < plan.index("Exchange") and "REPARTITION_BY_COL" in plan


def test_many_small_files_need_few_batches(spark, scratch):
    feed = _landing_feed(spark)
    feed.repartition(30, "Row_ID").write.parquet(f"{scratch}/landing")
    query = start_feed_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt")
    query.awaitTermination()
    assert len(os.listdir(f"{scratch}/store/lines")) == 1
    # With a few files a batch, the store is compacted on the way and reads the same.
    query = start_feed_stream(spark, f"{scratch}/landing", f"{scratch}/single", f"{scratch}/ckpt2",
                              files_per_batch=12, compact_every=2)
    query.awaitTermination()
    assert len(spark.read.parquet(f"{scratch}/single/_bases").collect()) == 1
    rows = [sorted(map(tuple, read_line_store(spark, f"{scratch}/{s}").collect()), key=str) for s in ("store", "single")]
    assert rows[0] == rows[1] == sorted(map(tuple, replace_by_key(feed).collect()), key=str)
