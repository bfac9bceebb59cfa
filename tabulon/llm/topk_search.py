"""Exact top-k search by inner product, as no-random-access aggregation over sorted lists.

Every dimension of a block of vectors is one list, sorted by what it adds to a query's score.
The lists are read from their best end to growing depths. What has been read bounds each vector's
score from below and above; the next unread value of every list stands in for what has not. Reading
stops once few vectors can still enter the best k, and only their final scores are worked out.
Queries and vectors meet in blocks, so no task holds all of either.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
#: Least number of vector blocks, so that small tables are searched in parallel too.
LEAST_BLOCKS = 32
#: Vectors whose lists are sorted and read together; the first such part is read to its end.
FIRST_PART, PART = 256, 2048


class SortedLists:
    """The lists of one part: per dimension, rows in ascending order of their value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1).astype(np.float64)

    def bounds(self, query: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper score bounds of all rows after reading ``depth`` entries a list."""
        n = len(self.vectors)
        rising = query < 0
        weight = query.astype(np.float64)[:, None]
        order = np.where(rising[:, None], self.order[:, :depth], self.order[:, n - depth:])
        read = weight * np.where(rising[:, None], self.values[:, :depth],
                                 self.values[:, n - depth:])
        worst = np.where(rising, self.values[:, -1], self.values[:, 0])[:, None] * weight
        if depth == n:
            exact = np.bincount(order.ravel(), read.ravel(), n)
            return exact, exact
        next_up = np.where(rising, self.values[:, depth], self.values[:, n - depth - 1])[:, None]
        limit = next_up * weight
        rows = order.ravel()
        return (worst.sum() + np.bincount(rows, (read - worst).ravel(), n),
                limit.sum() + np.bincount(rows, (read - limit).ravel(), n))


def best_rows(lists: SortedLists, query: np.ndarray, k: int, floor: float) -> np.ndarray:
    """Rows that can be among the best k, given that k scores of ``floor`` are known already."""
    n = len(lists.vectors)
    depth = n if floor == -math.inf else max(1, n // 8)
    while True:
        lower, upper = lists.bounds(query, depth)
        known = np.partition(lower, n - k)[n - k] if n >= k else -math.inf
        open_rows = np.flatnonzero(upper >= max(floor, known))
        if depth == n or len(open_rows) <= max(k, n // 32):
            return open_rows
        depth = min(n, depth * 2)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int) -> pd.DataFrame:
    """Best k rows of one block for each query, ties to the smaller id, never its own id."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
    start = 0
    while start < len(ids):
        end = min(len(ids), start + (PART if start else FIRST_PART))
        lists, part = SortedLists(vectors[start:end]), ids[start:end]
        for q, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
            scores, found = best[q]
            floor = float(scores[-1]) if len(scores) == k else -math.inf
            # One more row than k, as the query's own vector may be among them.
            rows = best_rows(lists, query, k + 1, floor)
            rows = rows[part[rows] != own]
            scores = np.append(scores, lists.vectors[rows] @ query)
            found = np.append(found, part[rows])
            top = np.lexsort((found, -scores))[:k]
            best[q] = scores[top], found[top]
        start = end
    return pd.DataFrame({
        "query_id": np.repeat(query_ids, [len(s) for s, _ in best]),
        "vec_id": np.concatenate([f for _, f in best]),
        "score": np.concatenate([s for s, _ in best])})


def scaled(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x), without NULL or non-finite vectors."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products.

    Both inputs are (vec_id, vector array<bigint>). A query never finds rows of its own id. Ties
    go to the smaller id; equal rows each count. Only vectors of the query's length take part.
    Of several queries with one id, the one with the smallest vector counts. Scores must fit in
    53 bits.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    blocks = max(LEAST_BLOCKS, math.ceil(vectors.count() / VECTOR_BLOCK))

    def all_of(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"),
        F.size("vector").alias("length"), "vec_id", "vector",
        all_of(blocks).alias("block"))
    right = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.size("vector").alias("length"), "vec_id", "vector",
        all_of(query_blocks).alias("query_block"))

    def one(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
        held = held.sort_values("vec_id")
        return search_block(np.stack(asked["vector"]), asked["vec_id"].to_numpy(),
                            np.stack(held["vector"]), held["vec_id"].to_numpy(), k)

    keys = ["query_block", "block", "length"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        one, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
