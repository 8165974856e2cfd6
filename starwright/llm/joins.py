"""Joining with a small table only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(stored: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """`stored` marked for broadcast if it has at most `max_rows` rows, else as it is.

    It should be checkpointed or read from files, as its rows are counted first.
    """
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def join_skewed(rows: DataFrame, by_key: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of `rows` with `by_key`, which has one row per key, without hot keys in the shuffle.

    `count` is the column of `by_key` with the key's number of rows, `total` at least their sum.  Keys
    with over a thousandth of `total` are fewer than 1,000, so they are joined by broadcast where
    their rows lie; the rows of all others are shuffled.
    """
    hot = F.col(count) * 1000 > total
    few = F.broadcast(by_key.where(hot))
    rest = rows.join(few.select(key), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(by_key.where(~hot), key))
