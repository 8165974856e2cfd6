"""Named jobs: each reads the tables of a folder and returns one DataFrame.

Every job takes (spark, tables_dir), where tables_dir holds the landed feed
(`feed_lines.parquet`) and the published star (`dim_products.parquet`,
`dim_customers.parquet`, `dim_geography.parquet`, `fact_sales.parquet`).  Jobs that
write (loads, exports, staging) do so in a fresh folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import analytics as A
from starwright.operators import customer_views as C
from starwright.operators import dimensions as D
from starwright.operators import quality as Q
from starwright.operators import resample as R
from starwright.operators import sales_views as V
from starwright.operators import staging as S
from starwright.operators.facts import FACT_SOURCE_COLUMNS
from starwright.operators.facts import build_fact_sales as _build_fact_sales
from starwright.operators.keys import new_product_keys
from starwright.plans import warehouse as W
from starwright.plans.analyses import run_analyses as _run_analyses
from starwright.plans.analyses import sql_over_star as _sql_over_star
from starwright.plans.generate import end_to_end_run as _end_to_end_run
from starwright.plans.generate import generate_feed_files as _generate_feed_files
from starwright.schema import CUSTOMER_COLUMNS, LOCATION_COLUMNS, PRODUCT_COLUMNS
from starwright.session import new_work_dir
from starwright.sources.csv_files import export_feed as _export_feed
from starwright.sources.csv_files import read_back_typed
from starwright.sources.tables import read_feed, read_star, read_table, to_utc_ntz


def _star(spark, tables_dir):
    return read_star(spark, tables_dir)


def _master(spark, tables_dir):
    return S.replace_by_key(read_feed(spark, tables_dir))


def _members_source(spark, tables_dir, columns: list[str], yearly_only=False) -> DataFrame:
    """Only these columns of the line store, for building a dimension."""
    feed = read_feed(spark, tables_dir)
    return S.last_arrivals(S.accepted_lines(S.yearly_files(feed) if yearly_only else feed), columns=columns)


def _customer_lines(spark, tables_dir) -> DataFrame:
    """What the line store says of customers, with the arrival of each line."""
    return S.last_arrivals(S.accepted_lines(read_feed(spark, tables_dir)), True, CUSTOMER_COLUMNS)


def _stored(spark, df: DataFrame) -> DataFrame:
    """Checkpoint an input that a job reads several times, so the feed is typed once."""
    from starwright.session import checkpoint_root
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


# Analyses ------------------------------------------------------------------

def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return A.yoy_growth(s["fact_sales"], s["dim_products"]).orderBy("Category", "Year")


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return A.cohort_retention(s["fact_sales"]).orderBy("Cohort_Year", "Order_Year")


def cohort_retention_by_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return A.cohort_retention_by_customer_id(s["fact_sales"], s["dim_customers"]) \
        .orderBy("Cohort_Year", "Order_Year")


def abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return A.abc_classes(s["fact_sales"], s["dim_products"]).orderBy(
        F.col("Revenue").desc(), "ProductID")


def abc_classes_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return A.abc_classes_by_row(s["fact_sales"], s["dim_products"]).orderBy(
        F.col("Revenue").desc(), "ProductID")


def shipping_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return A.shipping_performance(s["fact_sales"]).orderBy(F.col("Anomaly_pct").desc(), "ShipMode")


def geo_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return A.geo_penetration(s["fact_sales"], s["dim_geography"]).orderBy("Region", "Revenue_Rank")


def run_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_analyses(_star(spark, tables_dir), new_work_dir(spark, "analyses"))


def sql_over_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sql_over_star(spark, _star(spark, tables_dir), new_work_dir(spark, "sql"))


def customer_versions_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines with the customer version valid at their order date."""
    s, history = _star(spark, tables_dir), read_table(spark, tables_dir, "customer_history")
    for bound in ("StartDate", "EndDate"):
        history = history.withColumn(bound, to_utc_ntz(history, bound))
    return V.customer_versions_as_of(s["fact_sales"], s["dim_customers"], history)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return V.products_bought_together(s["fact_sales"], s["dim_products"])


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every customer for recency, frequency and revenue, to choose whom a campaign addresses."""
    s = _star(spark, tables_dir)
    return C.score_customers(s["fact_sales"], s["dim_customers"])


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every customer that go best with what the customer has bought."""
    s = _star(spark, tables_dir)
    return C.recommend_products(s["fact_sales"], s["dim_products"], s["dim_customers"])


def revenue_after_segment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue in the 180 days before and after customers changed segment."""
    s, history = _star(spark, tables_dir), read_table(spark, tables_dir, "customer_history")
    return C.revenue_after_segment_change(
        s["fact_sales"], s["dim_customers"], history.withColumn("StartDate", to_utc_ntz(history, "StartDate")))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.revenue_restatements(read_feed(spark, tables_dir), _star(spark, tables_dir)["fact_sales"])


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales cube, written as a table and registered as temp view `sales_cube`."""
    out = new_work_dir(spark, "cube")
    V.sales_cube(_star(spark, tables_dir)).write.parquet(out)
    cube = spark.read.parquet(out)
    cube.createOrReplaceTempView("sales_cube")
    return cube


# Feed staging and typing ---------------------------------------------------

def type_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.type_feed(read_feed(spark, tables_dir))


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with their reasons; accepted and rejected lines are also written."""
    accepted, rejected = S.quarantine_feed_lines(read_feed(spark, tables_dir))
    out = new_work_dir(spark, "quarantine")
    accepted.write.parquet(f"{out}/staging")
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def upsert_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.upsert_staging(read_feed(spark, tables_dir))


def union_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.union_history(read_feed(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.insert_if_absent(S.yearly_files(read_feed(spark, tables_dir)))


def replace_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.replace_by_key(read_feed(spark, tables_dir))


def retype_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.retype_columns(_star(spark, tables_dir)["dim_geography"])


def scan_batches(spark: SparkSession, tables_dir: str, mode: str = "yearly") -> DataFrame:
    from starwright.sources.batches import scan_batches as _scan
    return _scan(read_feed(spark, tables_dir), mode)


def export_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the line store as one feed CSV per order year and read it back."""
    out = new_work_dir(spark, "export")
    names = _export_feed(_master(spark, tables_dir), f"{out}/feed")
    return read_back_typed(spark, [f"{out}/feed/{n}" for n in names])


# Quality -------------------------------------------------------------------

def check_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_dates(read_feed(spark, tables_dir))


def check_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_numbers(read_feed(spark, tables_dir))


def check_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_blanks(read_feed(spark, tables_dir))


def locate_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.locate_value(read_feed(spark, tables_dir))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_required(read_feed(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique(_star(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_references(_star(spark, tables_dir))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {"feed_lines": read_feed(spark, tables_dir), **_star(spark, tables_dir)}
    return Q.load_counts(tables)


def feed_file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, rejected, accepted, new and restated Row_IDs."""
    return Q.feed_file_drift(read_feed(spark, tables_dir), _star(spark, tables_dir)["fact_sales"])


def customer_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.customer_history_audit(_star(spark, tables_dir)["dim_customers"])


# Dimensions and facts ------------------------------------------------------

def assign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_product_keys(_star(spark, tables_dir)["dim_products"],
                            _members_source(spark, tables_dir, ["ProductID"]))


def build_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_dim_products(_members_source(spark, tables_dir, PRODUCT_COLUMNS))


def build_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_dim_customers(_members_source(spark, tables_dir, CUSTOMER_COLUMNS))


def build_dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_dim_geography(_members_source(spark, tables_dir, LOCATION_COLUMNS))


def append_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.append_products(_star(spark, tables_dir)["dim_products"],
                             _members_source(spark, tables_dir, PRODUCT_COLUMNS, yearly_only=True))


def append_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.append_locations(_star(spark, tables_dir)["dim_geography"],
                              _members_source(spark, tables_dir, LOCATION_COLUMNS, yearly_only=True))


def append_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.append_customers(_star(spark, tables_dir)["dim_customers"],
                              _members_source(spark, tables_dir, CUSTOMER_COLUMNS, yearly_only=True))


def customer_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.customer_snapshot(_customer_lines(spark, tables_dir))


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = _stored(spark, D.customer_snapshot(_customer_lines(spark, tables_dir)))
    return D.scd2_merge(_star(spark, tables_dir)["dim_customers"], snapshot)


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    lines = S.last_arrivals(S.accepted_lines(read_feed(spark, tables_dir)), columns=FACT_SOURCE_COLUMNS)
    return _build_fact_sales(lines, s["dim_products"], s["dim_customers"],
                             s["dim_geography"])


# Loads ----------------------------------------------------------------------

def bootstrap_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "warehouse")
    return W.bootstrap_warehouse(spark, read_feed(spark, tables_dir), root)["fact_sales"]


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "warehouse")
    W.import_star(spark, _star(spark, tables_dir), root)
    return W.refresh_warehouse(spark, read_feed(spark, tables_dir), root)["fact_sales"]


def withdraw_delivery(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """What every order line holds after the feed files of one delivery year are undone."""
    root, feed = new_work_dir(spark, "warehouse"), read_feed(spark, tables_dir)
    W.import_star(spark, _star(spark, tables_dir), root)
    W.refresh_warehouse(spark, feed, root)
    return W.withdraw_delivery(spark, feed, root, year)["order_lines"]


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "published")
    return W.publish_tables(spark, _star(spark, tables_dir), root)


# Resampling -----------------------------------------------------------------

def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.high_water_marks(read_feed(spark, tables_dir))


def resample_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resample_feed(read_feed(spark, tables_dir))


def segment_change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resegment_feed(S.yearly_files(read_feed(spark, tables_dir)))


def generate_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _generate_feed_files(spark, read_feed(spark, tables_dir), new_work_dir(spark, "feed"))


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _end_to_end_run(spark, read_feed(spark, tables_dir), _star(spark, tables_dir),
                           new_work_dir(spark, "run"))
