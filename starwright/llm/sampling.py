"""Bounded, repeatable row samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(df: DataFrame, key: str, max_rows: int, by: str, least: int = 100) -> DataFrame:
    """All rows of `df` if there are at most `max_rows`, else about that many of them.

    A row is chosen by a hash of its key, so the choice depends neither on partitions
    nor on row order.  Of each value of column `by`, which has no nulls, about `least` rows
    are taken even if its share of the sample is smaller, or all if it has fewer; with many
    values less, so that this adds at most `max_rows` more.
    """
    sizes = {r[by]: r["count"] for r in df.groupBy(by).count().collect()}
    rows = sum(sizes.values())
    if rows <= max_rows:
        return df
    least = min(least, max(1, max_rows // len(sizes)))
    chosen = F.lit(int(_PARTS * max_rows / rows))
    rare = [F.lit(x) for value, n in sizes.items() if n * max_rows < least * rows
            for x in (value, _PARTS * min(least, n) // n)]
    if rare:
        chosen = F.coalesce(F.create_map(*rare)[F.col(by)], chosen)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_PARTS)) < chosen)
