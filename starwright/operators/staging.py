"""Typing, quarantine and keyed merges of landed feed lines.

A landed line carries its `file_name` and `line_no`; arrival order is file_name
ascending (byte order), then line_no.  Rows equal in both are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.parsing import (
    blank_to_null, clean_postal_code, is_blank, parse_day_first_date, parse_money, parse_row_id,
    postal_code_number,
)
from starwright.schema import (
    ARRIVAL_COLUMNS, DIM_GEOGRAPHY_COLUMNS, FEED_COLUMNS, MASTER_COLUMNS, REQUIRED_COLUMNS,
)

# Bits that mark repeated Row_IDs.
_MARKS = 1 << 26


def arrival() -> Column:
    """Arrival order of a landed line: file name, then line number."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def yearly_files(feed: DataFrame) -> DataFrame:
    """Lines of the yearly files: every file whose name lacks 'train'."""
    return feed.where(~F.col("file_name").contains("train"))


def change_files(feed: DataFrame) -> DataFrame:
    """Lines of the customer change files: names containing 'train'."""
    return feed.where(F.col("file_name").contains("train"))


def typed_columns() -> list[Column]:
    """Expressions that type one feed line."""
    out = []
    for c in FEED_COLUMNS:
        if c == "Row_ID":
            e = parse_row_id(c)
        elif c in ("OrderDate", "ShipDate"):
            e = parse_day_first_date(c)
        elif c == "Sales":
            e = parse_money(c)
        elif c == "PostalCode":
            e = clean_postal_code(c)
        else:
            e = blank_to_null(c)
        out.append(e.alias(c))
    return out


def type_feed(feed: DataFrame) -> DataFrame:
    """One typed row per landed line, repeats kept; unparsable values become NULL."""
    return feed.select(*typed_columns(), "file_name", "line_no")


def rejection_reasons() -> Column:
    """The sorted reasons a line is rejected; empty when it is accepted."""
    checks = [F.when(parse_row_id("Row_ID").isNull(), F.lit("row_id"))]
    checks += [F.when(is_blank(c), F.lit(f"missing:{c}")) for c in REQUIRED_COLUMNS]
    for c, reason, parser in (
        ("OrderDate", "order_date", parse_day_first_date),
        ("ShipDate", "ship_date", parse_day_first_date),
        ("Sales", "sales", parse_money),
    ):
        checks.append(F.when(~is_blank(c) & parser(c).isNull(), F.lit(reason)))
    return F.array_sort(F.array_compact(F.array(*checks)))


def with_reasons(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reasons", rejection_reasons())


def _typed_with_raw_ship_date(feed: DataFrame) -> DataFrame:
    return feed.select(*typed_columns(), "file_name", "line_no", F.col("ShipDate").alias("_raw_ship"))


def _is_accepted() -> Column:
    """Acceptance over typed columns: typing turns blanks and malformed values into
    NULL, so a line is accepted when its key and required values survived typing and
    a ShipDate that was given also parsed."""
    cond = F.col("Row_ID").isNotNull()
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col("ShipDate").isNotNull() | is_blank("_raw_ship"))


def accepted_lines(feed: DataFrame) -> DataFrame:
    """Typed lines that pass every acceptance rule, copies kept."""
    return _typed_with_raw_ship_date(feed).where(_is_accepted()).drop("_raw_ship")


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Rejected lines with every reason, once per (file_name, line_no)."""
    return (
        with_reasons(feed).where(F.size("reasons") > 0)
        .select("file_name", "line_no", "Row_ID", "reasons")
        .dropDuplicates(["file_name", "line_no"])
    )


def quarantine_feed_lines(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (accepted typed lines, rejected lines with reasons).

    Rejected lines are reported once per (file_name, line_no).  Accepted lines keep
    their copies; the keyed merges below make copies harmless.
    """
    return accepted_lines(feed), rejected_lines(feed)


def _line(columns: list[str]) -> Column:
    """A line that compares by its arrival, so that its extremes need no separate order column."""
    return F.struct(*ARRIVAL_COLUMNS, *[c for c in columns if c != "Row_ID"])


def split_repeated(lines: DataFrame, row_id: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """`lines` whose Row_ID no other line has, and the rest, which may hold some more of the former.

    Most Row_IDs come once, and those lines need no shuffle.  Only Row_IDs are shuffled to find the
    repeated ones.  Each of these sets one of _MARKS bits, and every task gets the bits in words of 64,
    so what is sent to it is bounded however many there are.  `row_id` tells the Row_ID of an untyped line.
    """
    key = F.col("Row_ID") if row_id is None else row_id
    mark = F.pmod(F.xxhash64(F.col("_id")), F.lit(_MARKS))
    bit = F.pmod("_mark", F.lit(64)).cast("int")
    repeated = lines.select(key.alias("_id")).where("_id IS NOT NULL").repartition("_id").groupBy("_id").count().where(
        "count > 1").select(mark.alias("_mark"))
    words = repeated.groupBy(F.shiftright("_mark", 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = lines.withColumn("_id", key).withColumn("_mark", mark).withColumn("_word", F.shiftright("_mark", 6)).join(
        F.broadcast(words), "_word", "left")
    again = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(~again).select(*lines.columns), marked.where(again).select(*lines.columns)


def _payload(keep_arrival: bool, columns: list[str]) -> list[str]:
    return [c for c in columns if c != "Row_ID"] + (ARRIVAL_COLUMNS if keep_arrival else [])


def _reduce_by_row_id(typed: DataFrame, pick, keep_arrival: bool, columns: list[str] = MASTER_COLUMNS) -> DataFrame:
    """The `pick` (F.min or F.max) of each Row_ID's lines in arrival order.

    A file has a Row_ID once, so reducing lines before the shuffle would save few of them, but
    would sort, and on large files spill, all of them.
    """
    return typed.repartition("Row_ID").groupBy("Row_ID").agg(pick(_line(columns)).alias("_w")).select(
        "Row_ID", *[f"_w.{c}" for c in _payload(keep_arrival, columns)])


def _merge_feed(feed: DataFrame, reduce, keep_arrival: bool) -> DataFrame:
    # Lines are split before they are typed, so each is typed once.
    once, rest = split_repeated(feed, parse_row_id("Row_ID"))
    return accepted_lines(once).select("Row_ID", *_payload(keep_arrival, MASTER_COLUMNS)).unionByName(
        reduce(accepted_lines(rest), keep_arrival))


def replace_by_key(feed: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The typed line store ("Master"): per Row_ID the last accepted arrival."""
    return _merge_feed(feed, last_arrivals, keep_arrival)


def insert_if_absent(feed: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Per Row_ID the first accepted arrival; later arrivals of a known Row_ID are ignored."""
    return _merge_feed(feed, first_arrivals, keep_arrival)


def last_stored_arrivals(accepted: DataFrame, keep_arrival: bool = False,
                         columns: list[str] = MASTER_COLUMNS) -> DataFrame:
    """`last_arrivals` of lines that are cheap to read again: only those of repeated Row_IDs are shuffled."""
    once, rest = split_repeated(accepted)
    return once.select("Row_ID", *_payload(keep_arrival, columns)).unionByName(
        last_arrivals(rest, keep_arrival, columns))


def last_arrivals(accepted: DataFrame, keep_arrival: bool = False,
                  columns: list[str] = MASTER_COLUMNS) -> DataFrame:
    """From accepted typed lines, per Row_ID the last arrival, with some `columns` or all."""
    return _reduce_by_row_id(accepted, F.max, keep_arrival, columns)


def first_arrivals(accepted: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """From accepted typed lines, per Row_ID the first arrival."""
    return _reduce_by_row_id(accepted, F.min, keep_arrival)


def first_and_last_arrivals(accepted: DataFrame) -> DataFrame:
    """From accepted typed lines, per Row_ID the lines of its `first` and `last` arrival."""
    line = F.struct(*ARRIVAL_COLUMNS, *MASTER_COLUMNS)
    # Lines are shuffled before they are paired, each once.
    return accepted.repartition("Row_ID").groupBy("Row_ID").agg(
        F.min(line).alias("first"), F.max(line).alias("last")).drop("Row_ID")


def without_files(accepted: DataFrame, facts: DataFrame, withdrawn: Column) -> DataFrame:
    """What each Row_ID holds once the files that `withdrawn` is true for never arrived.

    Columns: Row_ID; `line`, the last accepted line of the other files, else the row of `facts`
    (with a null file_name and only its own columns filled), else null; and `restored`, true if a
    withdrawn file supplied the values before.
    """
    line = [c for c in MASTER_COLUMNS if c != "Row_ID"] + ARRIVAL_COLUMNS
    published = facts.select("Row_ID", *[(F.col(c) if c in facts.columns else F.lit(None)).cast(
        accepted.schema[c].dataType).alias(c) for c in line])
    states = accepted.select("Row_ID", *line).unionByName(published)
    gone = F.coalesce(withdrawn, F.lit(False))
    once, rest = split_repeated(states)
    return once.select("Row_ID", F.when(~gone, F.struct(*line)).alias("line"), gone.alias("restored")).unionByName(
        rest.repartition("Row_ID").groupBy("Row_ID").agg(
            F.max_by(F.struct(*line), F.when(~gone, arrival())).alias("line"),
            F.max_by(gone, arrival()).alias("restored")))


def upsert_staging(feed: DataFrame) -> DataFrame:
    """Text staging: per Row_ID text the last arriving line, nothing typed or validated."""
    line = [f"_w.{c}" for c in FEED_COLUMNS if c != "Row_ID"] + [f"_w.{c}" for c in ARRIVAL_COLUMNS]
    # Lines without a Row_ID are one group, which may be large: each task reduces its own first.
    unnamed = feed.where(is_blank("Row_ID")).groupBy("Row_ID").agg(F.max(_line(FEED_COLUMNS)).alias("_w"))
    return _reduce_by_row_id(feed.where(~is_blank("Row_ID")), F.max, True, FEED_COLUMNS).unionByName(
        unnamed.select("Row_ID", *line))


def add_if_absent(master: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch's rows whose Row_ID is new; existing rows stay as they are."""
    return master.unionByName(batch.join(master.select("Row_ID"), "Row_ID", "left_anti")
                              .select(*master.columns))


def union_history(feed: DataFrame, ordered: bool = False) -> DataFrame:
    """All landed lines by column name, repeats kept, with a numeric Row_ID."""
    cols = [parse_row_id("Row_ID").alias("Row_ID")] + [
        F.col(c) if c in feed.columns else F.lit(None).cast("string").alias(c)
        for c in FEED_COLUMNS if c != "Row_ID"
    ] + [F.col("file_name"), F.col("line_no")]
    out = feed.select(*cols)
    if ordered:
        out = out.orderBy(F.col("Row_ID").asc_nulls_last(), "file_name", "line_no")
    return out


def retype_columns(geography: DataFrame) -> DataFrame:
    """Geography for analysts: PostalCode as a bigint, leading zeros lost."""
    return geography.select(
        *[postal_code_number("PostalCode").alias("PostalCode") if c == "PostalCode" else F.col(c)
          for c in DIM_GEOGRAPHY_COLUMNS]
    )
