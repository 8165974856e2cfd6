"""Vectors packed into blocks of rows, and the best inner products between blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MATCHES = "query_id long, vec_id long, score double"
_HELD_ROWS = 1_000_000


def whole_vectors(embeddings: DataFrame, of: Column) -> DataFrame:
    """(vec_id, vector, dim) of the rows whose vector is not null or empty and has only finite components.

    `of` is the vector as an array of double, derived from the columns of `embeddings`.  A
    vec_id names one vector: of rows that repeat it, the one with the smallest vector stays.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.select("vec_id", of.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).groupBy("vec_id").agg(
        F.min("vector").alias("vector")).withColumn("dim", F.size("vector"))


def length_of(vector: str) -> Column:
    """The Euclidean length of a vector column."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))


def packed(rows: DataFrame, keys: list[str], ids: str, vectors: str) -> DataFrame:
    """One row per `keys`: the ids of its rows, ascending, and their vectors end to end."""
    return rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("vec_id", "vector"))).alias("_rows")).select(
        *keys, F.col("_rows.vec_id").alias(ids), F.flatten("_rows.vector").alias(vectors))


def best_of(matches: pd.DataFrame, k: int) -> pd.DataFrame:
    """The `k` highest scores of each query, each vector once, ties to the smaller vec_id."""
    matches = matches.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    matches = matches[~matches.duplicated(["query_id", "vec_id"])]
    return matches[matches.groupby("query_id").cumcount() < k]


def block_matches(pairs: DataFrame, k: int,
                  compare: Callable[[pd.Series], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The best `k` matches of each query within each task, from rows that pair two blocks.

    `compare` takes such a row and gives query ids, vector ids and scores.  Matches are
    held until there are many and then reduced, so memory stays bounded.
    """

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            for _, pair in batch.iterrows():
                held.append(pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), compare(pair)))))
                rows += len(held[-1])
                if rows > _HELD_ROWS:
                    held = [best_of(pd.concat(held), k)]
                    if len(held[0]) > _HELD_ROWS // 2:
                        yield held.pop()
                    rows = sum(map(len, held))
        if held:
            yield best_of(pd.concat(held), k)

    return pairs.mapInPandas(match, MATCHES)


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray,
                 k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's `k` highest inner products with other ids, ties to the smaller vec_id.

    Scores below a query's `least` are left out.  `vec_ids` must be ascending.
    """
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ vectors.T
        scores[query_ids[at:at + 256, None] == vec_ids[None]] = -np.inf
        n = min(k, scores.shape[1])
        floor = np.partition(scores, scores.shape[1] - n, axis=1)[:, -n]
        if least is not None:
            floor = np.maximum(floor, least[at:at + 256])
        q, v = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        s = scores[q, v]
        order = np.lexsort((v, -s, q))
        q, v, s = q[order], v[order], s[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        q, v, s = q[rank < k], v[rank < k], s[rank < k]
        found.append((query_ids[at + q], vec_ids[v], s))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (query_ids, query_ids, query_ids * 1.0)


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the best `k` distinct vectors of each query, ranks from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
