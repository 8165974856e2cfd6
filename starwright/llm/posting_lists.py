"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again at the median of its widest direction, which
gives centroids of equally full lists.  Every vector is indexed in the list of its nearest
centroid and, if it lies near a boundary, in those of a few others.  Centroids are found by
walking a neighbour graph kept in memory; a query reads the lists whose centroid is not
much farther than the nearest one.  How far and how many is set by trial: some queries are
compared with every vector, and the lists that hold their true neighbours show what the
others must read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.vector_blocks import (MATCHES, best_of, block_matches, length_of, packed, ranked, top_products,
                                          whole_vectors)
from starwright.session import checkpoint_root


class CentroidGraph:
    """Centroids linked to their nearest ones, searched by best-first walks in lockstep."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        n = len(centroids)
        near = np.vstack([np.argsort(self._distances(centroids[at:at + 256]), axis=1, kind="stable")[:, :links]
                          for at in range(0, n, 256)])
        ring = np.stack([np.roll(np.arange(n), 1), np.roll(np.arange(n), -1)], axis=1)
        self.links = np.hstack([near, ring])

    def _distance(self, nodes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        c = self.centroids[nodes]
        return np.sqrt(np.maximum(((c - vectors[:, None]) ** 2).sum(axis=2), 0))

    def _distances(self, vectors: np.ndarray) -> np.ndarray:
        """The distances of each vector to all centroids."""
        squares = (vectors**2).sum(axis=1)[:, None] + (self.centroids**2).sum(axis=1)
        return np.sqrt(np.maximum(squares - 2 * vectors @ self.centroids.T, 0))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each vector, nearest first, and their distances.

        A walk so wide that it would meet as many centroids as there are is replaced by a full scan.
        """
        n = len(self.centroids)
        width = min(width, n)
        if width * self.links.shape[1] >= n:
            apart = self._distances(vectors)
            found = np.argsort(apart, axis=1, kind="stable")[:, :width]
            return found, np.take_along_axis(apart, found, 1)
        beam = np.linspace(0, n - 1, width).astype(int)[None].repeat(len(vectors), 0)
        while True:
            nodes = np.sort(np.hstack([beam, self.links[beam].reshape(len(beam), -1)]), axis=1)
            apart = self._distance(nodes, vectors)
            apart[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = np.inf
            order = np.argsort(apart, axis=1, kind="stable")[:, :width]
            found = np.take_along_axis(nodes, order, 1)
            if (found == beam).all():
                return found, np.take_along_axis(apart, order, 1)
            beam = found


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of about `lists` equally large parts of the sample, each cut at the median of its widest direction."""
    parts = [sample]
    while len(parts) < lists and len(parts[0]) > 1:
        halves = []
        for part in parts:
            spread = part - part.mean(axis=0)
            way = spread[np.argmax((spread**2).sum(axis=1))]
            for _ in range(8):
                way = spread.T @ (spread @ way)
                way = way / (np.linalg.norm(way) or 1)
            order = np.argsort(spread @ way, kind="stable")
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = sorted(halves, key=len, reverse=True)
    return np.stack([p.mean(axis=0) for p in parts if len(p)])


def nearest_vectors(embeddings: DataFrame, queries_every: int, k: int = 20, list_rows: int = 2048,
                    max_lists: int = 4096, sample_rows: int = 16_384, copies: int = 2,
                    boundary: float = 1.05, reach: float = 1.3, width: int = 64,
                    recall: float = 0.97, trials: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` highest inner products found for each query.

    Queries are the rows whose vec_id is divisible by `queries_every`; candidates are all
    other rows of the same dimension.  Vectors that are null, empty or zero, or hold null or
    non-finite components, take no part.  Scores are exact inner products in double
    precision; ties go to the smaller vec_id.

    Centroids are fitted on about `sample_rows` vectors; every vector is indexed, in up to
    `copies` lists whose centroid is within `boundary` times the nearest distance.  A query
    reads the lists within `reach` times its nearest distance, out of the `width` nearest
    found.  Both are raised as far as `trials` of the queries need to find a share `recall` of
    their true neighbours, so the lists read grow with the table where its vectors have little
    structure.  Vectors are first scaled by the greatest length and given one more coordinate
    that makes all equally long, so the largest inner product is the smallest distance.  Long
    lists, such as those of many copies, are split over tasks.
    """
    checkpoint_root(embeddings.sparkSession)
    whole = whole_vectors(embeddings, F.transform("embedding", lambda x: x.cast("double"))).withColumn(
        "length", length_of("vector")).where("length > 0").checkpoint()
    found = None
    for size in whole.groupBy("dim").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).collect():
        one = _search(whole.where(F.col("dim") == size.dim), size.rows, size.longest, queries_every, k, list_rows,
                      max_lists, sample_rows, copies, boundary, reach, width, recall, trials)
        found = one if found is None else found.union(one)
    if found is None:
        found = whole.select(F.col("vec_id").alias("query_id"), "vec_id", F.col("length").alias("score"))
    return ranked(found, k)


def _ratios(apart: np.ndarray) -> np.ndarray:
    """Ascending distances as multiples of the first of their row."""
    return apart / np.maximum(apart[:, :1], 1e-9)


def _covering(needed: np.ndarray, recall: float) -> float:
    """The least bound that loses at most half of the neighbours that `recall` allows to miss."""
    return np.quantile(needed, (1 + recall) / 2, method="higher") if len(needed) else 0


def _needed(tried: pd.DataFrame, levelled: np.ndarray, whole: DataFrame, listed: DataFrame, graph: CentroidGraph,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each true neighbour of the tried queries, the place and distance ratio of the first list that holds it."""
    queries, query_ids = np.stack(tried.vector), tried.vec_id.to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            batch = batch.sort_values("vec_id")
            found = pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), top_products(
                queries, query_ids, np.stack(batch.vector), batch.vec_id.to_numpy(), k))))
            best = found if best is None else best_of(pd.concat([best, found]), k)
        if best is not None:
            yield best

    true = ranked(whole.select("vec_id", "vector").mapInPandas(compare, MATCHES), k)
    held = listed.select("vec_id", "list").join(F.broadcast(true.select("query_id", "vec_id")), "vec_id").toPandas()
    nodes, apart = graph.search(levelled, len(graph.centroids))
    row = pd.Index(query_ids).get_indexer(held.query_id)
    held["place"] = np.argsort(nodes, axis=1)[row, held.list]
    first = held.groupby(["query_id", "vec_id"]).place.min().reset_index()
    return first.place.to_numpy(), _ratios(apart)[pd.Index(query_ids).get_indexer(first.query_id), first.place]


def _search(whole: DataFrame, rows: int, longest: float, queries_every: int, k: int, list_rows: int,
            max_lists: int, sample_rows: int, copies: int, boundary: float, reach: float, width: int,
            recall: float, trials: int) -> DataFrame:
    def level(vectors: pd.Series, query: bool) -> np.ndarray:
        x = np.stack(vectors)
        if query:
            return np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))])
        x = x / longest
        return np.hstack([x, np.sqrt(np.maximum(1 - (x**2).sum(axis=1, keepdims=True), 0))])

    chosen = whole.where(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 30))
                         < int((1 << 30) * min(1.0, sample_rows / rows))).select("vector").toPandas()
    sample = level(chosen.vector, False) if len(chosen) else np.zeros((1, 1 + whole.first().dim))
    graph = CentroidGraph(balanced_centroids(sample, min(max_lists, -(-rows // list_rows))))

    def lists(query: bool, most: int, ratio: float) -> Column:
        def assign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                out = []
                for at in range(0, len(batch), 256):
                    nodes, apart = graph.search(level(batch[at:at + 256], query), max(most, 8))
                    near = _ratios(apart) <= ratio + 1e-9
                    out += [n[keep][:most] for n, keep in zip(nodes, near)]
                yield pd.Series(out, dtype=object)
        return F.explode(F.pandas_udf(assign, "array<int>")("vector")).alias("list")

    listed = whole.select("vec_id", "vector", lists(False, copies, boundary)).checkpoint()
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / (2 * list_rows)).cast("int").alias("parts"))
    postings = packed(listed.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")),
                      ["list", "part"], "vec_ids", "vectors")
    asked = whole.where(F.col("vec_id") % queries_every == 0)
    if len(graph.centroids) > 1:
        tried = asked.select("vec_id", "vector").orderBy(F.xxhash64(F.lit("trial"), "vec_id"), "vec_id").limit(
            trials).toPandas()
        if len(tried):
            places, ratios = _needed(tried, level(tried.vector, True), whole, listed, graph, k)
            width = max(width, _covering(places + 1, recall))
            reach = max(reach, _covering(ratios, recall))
    asked = asked.select("vec_id", "vector", lists(True, int(width), float(reach)))
    blocks = max(1, -(-rows // queries_every // 1024))
    queries = packed(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))),
                     ["list", "block"], "query_ids", "queries")

    def compare(pair: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, others = np.array(pair.query_ids), np.array(pair.vec_ids)
        return top_products(np.reshape(pair.queries, (len(ids), -1)), ids,
                            np.reshape(pair.vectors, (len(others), -1)), others, k)

    return block_matches(queries.join(postings, "list"), k, compare)
