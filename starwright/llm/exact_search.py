"""Exact search for the highest inner products, with vectors grouped by length.

Vectors are kept in buckets of similar length.  A query first meets the longest vectors,
which gives it a score to beat; for any other bucket that score, divided by the lengths
of the query and of the bucket's longest vector, is the cosine a vector there must reach.
Above 1 the bucket is skipped.  A high cosine limits the values that one coordinate can
take, a low one only the length; whichever leaves fewer vectors is used, and the products
of those left are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.vector_blocks import block_matches, length_of, packed, ranked, top_products, whole_vectors
from starwright.session import checkpoint_root

_FIRST = 1024


def search_bucket(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray,
                  vec_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The matches of a block of queries in one bucket that reach each query's score `least`."""
    lengths, wanted = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.nan_to_num(least / (wanted * lengths.max()), nan=-1.0, posinf=2.0, neginf=-1.0)
        unit = np.nan_to_num(vectors / lengths[:, None])
    slack = 1e-9
    near = np.flatnonzero((cosine > 0.8) & (cosine <= 1 + slack))
    found = [top_products(queries[far], query_ids[far], vectors, vec_ids, k, least[far])
             for far in [np.flatnonzero(cosine <= 0.8)] if len(far)]
    if len(near):
        focus = np.abs(queries[near]).argmax(axis=1)
        for coordinate in np.unique(focus):
            rows = near[focus == coordinate]
            angle = np.arccos(np.clip(queries[rows, coordinate] / wanted[rows], -1, 1))
            apart = np.arccos(np.minimum(cosine[rows], 1))
            low = np.cos(np.minimum(angle + apart, np.pi)) - slack
            high = np.cos(np.maximum(angle - apart, 0)) + slack
            values = unit[:, coordinate]
            left = np.flatnonzero((values >= low.min()) & (values <= high.max()))
            long = np.flatnonzero(lengths * wanted[rows].max() >= least[rows].min() * (1 - slack))
            left = left if len(left) < len(long) else long
            if len(left):
                found.append(top_products(queries[rows], query_ids[rows], vectors[left], vec_ids[left], k,
                                          least[rows]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (query_ids[:0], query_ids[:0], least[:0])


def exact_top_k(embeddings: DataFrame, queries_every: int, k: int = 10, scale: int = 1024,
                rows_per_bucket: int = 4096, rows_per_query_block: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score) of the `k` highest integer inner products of each query.

    Components x become floor(scale * x).  Queries are the rows whose vec_id is divisible
    by `queries_every`; candidates are all other rows of the same dimension.  Vectors that
    are null or empty, or hold null or non-finite components, take no part.  Ties go to the
    smaller vec_id.  Scores are exact while they stay below 2**53.  A length class with
    many vectors, such as copies of one, is split into several buckets by a hash of vec_id.
    """
    checkpoint_root(embeddings.sparkSession)
    whole = whole_vectors(embeddings, F.transform("embedding", lambda x: x.cast("double"))).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))).withColumn(
        "length", length_of("vector")).withColumn(
        "class", F.floor(F.log(F.greatest("length", F.lit(1.0))) * 50).cast("int")).checkpoint()
    sizes = whole.groupBy("dim", "class").agg(
        F.ceil(F.count("*") / rows_per_bucket).cast("int").alias("parts"), F.max("length").alias("longest"))
    buckets = packed(whole.join(sizes, ["dim", "class"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts")), ["dim", "class", "part"], "vec_ids", "vectors")
    places = sizes.select("dim", "class", "longest", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - F.lit(1).cast("long"))).alias("part"))

    asked = whole.where(F.col("vec_id") % queries_every == 0)
    blocks = max(1, -(-asked.count() // rows_per_query_block))
    longest = whole.select("vec_id", "vector").orderBy(F.desc("length"), "vec_id").limit(_FIRST).toPandas()
    longest = longest.sort_values("vec_id")

    def to_beat(ids: pd.Series, vectors: pd.Series) -> pd.Series:
        """Each query's k-th best score among the longest vectors, or no bound."""
        out = np.full(len(ids), -np.inf)
        for dim in vectors.map(len).unique():
            rows, first = np.flatnonzero(vectors.map(len) == dim), longest[longest.vector.map(len) == dim]
            if len(first) > k:
                scores = np.stack(vectors.iloc[rows]) @ np.stack(first.vector).T
                scores[ids.to_numpy()[rows, None] == first.vec_id.to_numpy()[None]] = -np.inf
                out[rows] = np.partition(scores, -k, axis=1)[:, -k]
        return pd.Series(out)

    asked = asked.withColumn("least", F.pandas_udf(to_beat, "double")("vec_id", "vector")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).checkpoint()
    query_blocks = packed(asked, ["dim", "block"], "query_ids", "queries").join(
        asked.groupBy("dim", "block").agg(
            F.array_sort(F.collect_list(F.struct("vec_id", "least"))).alias("bounds"),
            F.min(F.col("least") / F.greatest("length", F.lit(1.0))).alias("reach")), ["dim", "block"]).select(
        "dim", "block", "query_ids", "queries", F.col("bounds.least").alias("least"), "reach")
    pairs = query_blocks.select("dim", "block", "reach").join(places, "dim").where(
        "longest >= reach * (1 - 1e-9)").select("dim", "block", "class", "part")

    def compare(pair: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_bucket(np.reshape(pair.queries, (-1, pair.dim)), np.array(pair.query_ids),
                             np.array(pair.least), np.reshape(pair.vectors, (-1, pair.dim)),
                             np.array(pair.vec_ids), k)

    matched = pairs.join(buckets, ["dim", "class", "part"]).join(query_blocks.drop("reach"), ["dim", "block"])
    return ranked(block_matches(matched, k, compare), k).withColumn("score", F.col("score").cast("long"))
