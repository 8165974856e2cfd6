"""Loading the star: first load, refresh and publication.

Every load writes a new snapshot (see sources.snapshots) and commits it only after
its checks pass, so a failure at any step publishes nothing.  Intermediate tables
are written into the snapshot and read back, which cuts lineage and lets a
recomputed stage start from stored data instead of the feed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import dimensions as D
from starwright.operators.facts import build_fact_sales, upsert_facts
from starwright.operators.quality import check_references, check_unique, require_empty
from starwright.operators.staging import (
    accepted_lines, arrival, change_files, first_and_last_arrivals, last_stored_arrivals, rejected_lines,
    retype_columns, without_files, yearly_files,
)
from starwright.schema import (
    CUSTOMER_COLUMNS, FACT_COLUMNS, FEED_COLUMNS, LOCATION_COLUMNS, MASTER_COLUMNS, PRODUCT_COLUMNS, STAR_TABLES,
)
from starwright.sources.line_store import LINE_COLUMNS, LineStore
from starwright.sources.snapshots import SnapshotWriter, Warehouse


# What later loads need besides the star and the line store, as far as a snapshot has it.
STATE_TABLES = {"applied", "customer_lines", "pending", "imported_facts", "withdrawn", "order_lines"}


# What dimension members are made from.
MEMBER_COLUMNS = [*CUSTOMER_COLUMNS, *LOCATION_COLUMNS, *PRODUCT_COLUMNS]


class ChangedFileError(ValueError):
    """Lines of a feed file that an earlier load applied were changed or removed."""


def _read_state(wh: Warehouse) -> dict[str, DataFrame]:
    return wh.read_all([*STAR_TABLES, *(STATE_TABLES & set(wh.head()["tables"]))])


def _by_year() -> Column:
    return F.year("OrderDate")


def applied_state(feed: DataFrame) -> DataFrame:
    """Per feed file its last line number, its number of lines and a checksum of them.

    A line delivered twice counts once.
    """
    lines = feed.select("file_name", "line_no", F.xxhash64(*FEED_COLUMNS).alias("_hash")).distinct()
    return lines.groupBy("file_name").agg(
        F.max("line_no").alias("last_line"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_hash").cast("decimal(38,0)")).alias("checksum"))


def unapplied_lines(feed: DataFrame, applied: DataFrame) -> DataFrame:
    """Lines of new files and lines appended to files in `applied` (see applied_state).

    A delivery may hold an applied file in whole or only the lines appended to it.  Raises
    ChangedFileError if it holds some of the applied lines, but not all, or changed ones.
    """
    marked = feed.join(applied.select("file_name", "last_line"), "file_name", "left")
    before = applied_state(marked.where("line_no <= last_line"))
    changed = before.join(applied, ["file_name", "lines", "checksum"], "left_anti").select(
        "file_name").limit(1).collect()
    if changed:
        raise ChangedFileError(f"lines already applied from {changed[0][0]} have changed or are missing")
    return marked.where("last_line IS NULL OR line_no > last_line").select(*feed.columns)


def _record_applied(applied: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """The record of applied files with the newly applied lines added."""
    new = applied_state(fresh)
    return new if applied is None else applied.unionByName(new).groupBy("file_name").agg(
        F.max("last_line").alias("last_line"), F.sum("lines").alias("lines"),
        F.sum("checksum").cast("decimal(38,0)").alias("checksum"))


def _describe_customers(snap: SnapshotWriter, known: DataFrame | None, lines: DataFrame, store: LineStore) -> DataFrame:
    """Store the describing line of every customer after `lines` changed, from those `known` before.

    `lines` carry in `was` the customer that their Row_ID had before.  Only if a describing line
    went to another customer, or was removed, does the old one need to be looked up in the store.
    """
    latest = D.latest_customer_lines(lines.where("file_name IS NOT NULL"))
    if known is not None:
        lost = lines.where("was IS NOT NULL AND (file_name IS NULL OR was <> CustomerID)").select(
            "Row_ID", F.col("was").alias("CustomerID"))
        lost = snap.write("lost_customers", known.join(lost, ["CustomerID", "Row_ID"], "left_semi").select("CustomerID"))
        parts = [known.join(lost, "CustomerID", "left_anti"), latest]
        if not lost.isEmpty():
            parts.append(D.latest_customer_lines(store.lines().join(lost, "CustomerID", "left_semi")))
        latest = D.latest_customer_lines(reduce(DataFrame.unionByName, parts))
    return snap.write("customer_lines", latest)


def audit_star(star: dict[str, DataFrame], written_facts: DataFrame | None = None) -> None:
    """Gate: unique keys, and every non-NULL key of the facts this load wrote resolvable
    in its dimension (facts a load leaves untouched keep whatever keys they had)."""
    require_empty(check_unique(star), "unique key check")
    facts = star["fact_sales"] if written_facts is None else written_facts
    require_empty(check_references({**star, "fact_sales": facts}).where(F.col("orphan_rows") > 0),
                  "fact key check")


def bootstrap_warehouse(spark: SparkSession, feed: DataFrame, root: str,
                        t: dt.datetime | str = D.FIRST_LOAD_TIME) -> dict[str, DataFrame]:
    """First load of an empty warehouse from the yearly feed files.

    Lines are accepted as in the quarantine and typed; per Row_ID the first arrival is
    kept.  Dimensions take each member's smallest-Row_ID line, keys are numbered by
    first Row_ID (so a rerun gives the same keys), and facts look the keys up.  When
    the warehouse already holds a snapshot nothing is done.  Lines that these files
    correct wait, in table `pending`, for the first refresh that has something to apply.
    """
    wh = Warehouse(spark, root)
    if wh.exists():
        return wh.read_all(STAR_TABLES)
    yearly = yearly_files(feed)
    snap = wh.begin()
    snap.write("quarantine", rejected_lines(yearly))
    arrivals = snap.write("arrivals", first_and_last_arrivals(accepted_lines(yearly)))
    lines = arrivals.select("first.*").select(*MASTER_COLUMNS)
    star = {
        "dim_products": snap.write("dim_products", D.build_dim_products(lines)),
        "dim_customers": snap.write("dim_customers", D.build_dim_customers(lines, t)),
        "dim_geography": snap.write("dim_geography", D.build_dim_geography(lines)),
    }
    star["fact_sales"] = snap.write_parts("fact_sales", build_fact_sales(
        lines, star["dim_products"], star["dim_customers"], star["dim_geography"]), _by_year())
    audit_star(star)
    store = LineStore(wh)
    last = store.add(snap, arrivals.select("last.*"))
    snap.write("customer_lines", D.latest_customer_lines(last))
    snap.write("pending", arrivals.where("struct(first.file_name, first.line_no) <> struct(last.file_name, last.line_no)")
               .select("last.Row_ID"))
    snap.write("applied", applied_state(yearly))
    snap.commit("bootstrap")
    return star


def import_star(spark: SparkSession, star: dict[str, DataFrame], root: str) -> str:
    """Start a warehouse from an existing published star (no line store yet)."""
    wh = Warehouse(spark, root)
    snap = wh.begin()
    for name in STAR_TABLES:
        if name == "fact_sales":
            snap.write_parts(name, star[name], _by_year())
            snap.keep_parts("imported_facts", {k.split("/", 1)[1]: p for k, p in snap.parts.items()})
        else:
            snap.write(name, star[name])
    return snap.commit("import")


def refresh_warehouse(spark: SparkSession, feed: DataFrame, root: str,
                      t1: dt.datetime | str = D.FIRST_LOAD_TIME,
                      t2: dt.datetime | str = D.CHANGE_LOAD_TIME,
                      refresh_facts: bool = True) -> dict[str, DataFrame]:
    """Apply the feed lines not yet applied: yearly files at t1, then change files at t2.

    Products, locations and customers without any version are appended from the
    yearly files.  Only if the new lines include a change file is the customer snapshot
    merged as Type 2 history at t2; it covers every line the warehouse has taken in, so one
    delivery and the same files in several deliveries follow one rule.  Facts are upserted
    by Row_ID, the last arrival winning even if an older file brings a line later; only the
    order years that lose or gain a line are written, the others are kept from the last
    snapshot.  The line store takes in only the lines that changed (see sources.line_store),
    and customers are described by a stored line each, so older lines are not read again.
    With refresh_facts=False only dimensions change, and the facts' lines wait for the next
    refresh that has something to apply.  The new star is committed only after
    the SCD2 and key checks pass.  Lines applied by a committed load are skipped, so
    replaying files changes nothing; lines appended to them later are applied once, and a
    change to lines already applied raises ChangedFileError.  `feed` needs to hold only
    what was delivered since the last load; nothing else is read or hashed again.
    """
    wh = Warehouse(spark, root)
    head = wh.latest()
    if head is None:
        raise FileNotFoundError(f"no warehouse at {root}; bootstrap it first")
    old = _read_state(wh)
    if "withdrawn" in old:
        feed = feed.join(old["withdrawn"], "file_name", "left_anti").select(*feed.columns)
    snap, store = wh.begin(), LineStore(wh)
    # Stored first if joined: all steps read the delivery, and planning them over its joins takes far longer.
    fresh = snap.write("delivered", unapplied_lines(feed, old["applied"])) if "applied" in old else feed
    if fresh.isEmpty():
        snap.discard()
        return {n: old[n] for n in STAR_TABLES}

    snap.write("quarantine", rejected_lines(fresh))
    accepted = snap.write("accepted", accepted_lines(fresh))
    batch = last_stored_arrivals(accepted, keep_arrival=True)
    known = store.find(accepted, ["file_name", "line_no", "CustomerID"])
    if known is None:
        changed = store.add(snap, batch).withColumn("was", F.lit(None).cast("string"))
    else:
        before = known.select("Row_ID", F.struct("file_name", "line_no").alias("_at"), F.col("CustomerID").alias("was"))
        changed = snap.write("changed_lines", batch.join(before, "Row_ID", "left").where(
            F.col("_at").isNull() | (F.col("_at") < arrival())).drop("_at"))
        store.add(snap, changed)
    described = _describe_customers(snap, old.get("customer_lines"), changed, store)

    y_lines = snap.write("yearly_batch", last_stored_arrivals(yearly_files(accepted), columns=MEMBER_COLUMNS))
    products = snap.write("dim_products", D.append_products(old["dim_products"], y_lines))
    geography = snap.write("dim_geography", D.append_locations(old["dim_geography"], y_lines))
    customers = D.append_customers(old["dim_customers"], y_lines, t1)
    if not change_files(fresh).isEmpty():
        customers = D.scd2_merge(snap.write("customers_t1", customers),
                                 described.select(*CUSTOMER_COLUMNS), t2)
    customers = snap.write("dim_customers", customers)

    dims = {"dim_products": products, "dim_customers": customers, "dim_geography": geography}
    if refresh_facts:
        lines = changed.select(*MASTER_COLUMNS)
        if "pending" in old:
            waiting = old["pending"].join(lines.select("Row_ID"), "Row_ID", "left_anti")
            lines = snap.write("new_lines", lines.unionByName(store.find(waiting, MASTER_COLUMNS[1:])))
        facts = _write_facts(wh, snap, dims, lines)
    else:
        facts = old["fact_sales"]
        snap.keep("fact_sales")
        audit_star({**dims, "fact_sales": facts.limit(0)})
        if "pending" in old:
            changed = changed.select("Row_ID").union(old["pending"]).distinct()
        snap.write("pending", changed.select("Row_ID"))
    snap.write("applied", _record_applied(old.get("applied"), fresh))
    for name in {"withdrawn", "imported_facts"} & set(old):
        snap.keep(name)
    snap.commit("refresh")
    return {**dims, "fact_sales": facts}


def withdraw_delivery(spark: SparkSession, feed: DataFrame, root: str, year: int) -> dict[str, DataFrame]:
    """Undo the applied feed files of one delivery year, those named `year`_...

    `feed` holds all landed files, since older lines come back from them.  Every Row_ID returns to
    its last accepted line in the other files, else to the fact that the warehouse was started
    with, else it goes.  The snapshot also holds `order_lines`, what every Row_ID now holds and
    where it comes from, and `removed_lines`, the Row_IDs that went.  Later refreshes skip the
    withdrawn files.  Dimension members and customer history stay, as facts of other files may
    use them.  Withdrawing the same year again changes nothing.
    """
    wh = Warehouse(spark, root)
    old = _read_state(wh)
    if "withdrawn" in old:
        feed = feed.join(old["withdrawn"], "file_name", "left_anti")
    taken = feed.join(old["applied"].select("file_name", "last_line"), "file_name").where("line_no <= last_line")
    ours = F.col("file_name").startswith(f"{year}_")
    names = taken.where(ours).select("file_name").distinct()
    if names.isEmpty():
        return {n: old[n] for n in [*STAR_TABLES, "order_lines"] if n in old}

    snap, store = wh.begin(), LineStore(wh)
    accepted = snap.write("accepted", accepted_lines(taken))
    found = snap.write("line_versions", without_files(
        accepted, old.get("imported_facts", old["fact_sales"].limit(0)), ours))
    order_lines = snap.write("order_lines", found.where("line IS NOT NULL").select(
        "Row_ID", *[f"line.{c}" for c in ("OrderID", "OrderDate", "ShipDate", "ShipMode", "Sales")],
        F.col("line.file_name").alias("source_file"), "restored"))
    removed = snap.write("removed_lines", found.where("line IS NULL").select("Row_ID"))

    changed = found.where("restored")
    if "pending" in old:
        changed = changed.unionByName(found.where("NOT restored").join(old["pending"], "Row_ID", "left_semi"))
    before = store.find(changed, ["CustomerID"]).withColumnRenamed("CustomerID", "was")
    changed = snap.write("changed_lines", changed.select("Row_ID", "line.*").join(before, "Row_ID", "left"))
    store.add(snap, changed.select(*[F.when(F.col("file_name").isNotNull() | (F.lit(c) == "Row_ID"), F.col(c)).alias(c)
                                     for c in LINE_COLUMNS]))
    _describe_customers(snap, old["customer_lines"], changed, store)
    rows = order_lines.where("restored AND source_file IS NULL").select("Row_ID")
    for name in STAR_TABLES[:-1]:
        snap.keep(name)
    facts = _write_facts(wh, snap, {n: old[n] for n in STAR_TABLES[:-1]},
                         changed.where("file_name IS NOT NULL").select(*MASTER_COLUMNS),
                         old["imported_facts"].join(rows, "Row_ID", "left_semi") if "imported_facts" in old else None,
                         removed)
    for name in {"applied", "imported_facts"} & set(old):
        snap.keep(name)
    snap.write("withdrawn", names.union(old["withdrawn"]) if "withdrawn" in old else names)
    snap.commit("withdraw")
    return {**{n: old[n] for n in STAR_TABLES[:-1]}, "fact_sales": facts, "order_lines": order_lines}


def _write_facts(wh: Warehouse, snap: SnapshotWriter, dims: dict[str, DataFrame], lines: DataFrame,
                 rows: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Write the order years that lose or gain a fact and return all facts.

    Stored feed `lines` are upserted by Row_ID; finished fact `rows` replace those of their
    Row_ID, and `removed` Row_IDs go.
    """
    spark, parts, old = wh.spark, wh.parts("fact_sales"), wh.read("fact_sales")
    ids = reduce(DataFrame.union, [x.select("Row_ID") for x in (lines, rows, removed) if x is not None])
    gained = reduce(DataFrame.union, [x.select("OrderDate") for x in (lines, rows) if x is not None])
    lost = old.select("Row_ID", "OrderDate").join(ids, "Row_ID", "left_semi").select("OrderDate")
    years = {str(r[0]) if r[0] is not None else "none"
             for r in lost.union(gained).select(_by_year()).distinct().collect()}
    touched = [parts[y] for y in sorted(years & set(parts))]
    facts = spark.read.parquet(*touched) if touched else old.limit(0)
    written = upsert_facts(facts, lines, dims["dim_products"], dims["dim_customers"], dims["dim_geography"])
    if rows is not None:
        written = written.join(rows.select("Row_ID"), "Row_ID", "left_anti").unionByName(rows.select(*FACT_COLUMNS))
    if removed is not None:
        written = written.join(removed, "Row_ID", "left_anti")
    kept = {y: path for y, path in parts.items() if y not in years}
    facts = snap.write_parts("fact_sales", written, _by_year(), kept)
    new = [p for k, p in snap.parts.items() if k.startswith("fact_sales/") and k.split("/", 1)[1] not in kept]
    rewritten = spark.read.parquet(*new) if new else facts.limit(0)
    audit_star({**dims, "fact_sales": rewritten}, rewritten.join(lines.select("Row_ID"), "Row_ID", "left_semi"))
    return facts


def publish_tables(spark: SparkSession, star: dict[str, DataFrame], root: str,
                   register_views: bool = True) -> DataFrame:
    """Publish an analytic copy of the star as one new snapshot and switch readers to it.

    Geography postal codes become integers; all else is copied.  Readers switch when
    the commit row is written, after all four tables.  Returns the rows written per
    table, counted from the written files.
    """
    wh = Warehouse(spark, root)
    snap = wh.begin()
    written = {}
    for name in STAR_TABLES:
        df = retype_columns(star[name]) if name == "dim_geography" else star[name]
        written[name] = snap.write(name, df)
    snap.commit("publish")
    if register_views:
        for name, df in written.items():
            df.createOrReplaceTempView(name)
    counts = [(name, int(df.count())) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def published_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return Warehouse(spark, root).read_all(STAR_TABLES)


__all__ = [
    "bootstrap_warehouse", "refresh_warehouse", "withdraw_delivery", "publish_tables", "import_star",
    "published_star", "audit_star",
]
