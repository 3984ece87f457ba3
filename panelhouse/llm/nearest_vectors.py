"""Exact nearest vectors by inner product, from a block matrix join.

Queries and candidates are dealt into blocks of a bounded size, and every block of queries
meets every block of candidates in one group. There, both sides are rounded to 8-bit codes.
Their products, taken tile by tile, are whole numbers, so an inner product is known up to the
rounding of the codes, which has a bound for each pair. Pairs whose bound lies below what the
query has already found are out. The rest are computed again in double precision and kept in a
heap for each query. The heaps of all blocks are merged by rank.

Work and shuffle grow with queries times candidates, split evenly over the blocks. Rows with
equal vectors meet the queries as one candidate, so a vector that many rows share costs no
more than any other. Only the smallest ids among them can be in a result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelhouse.llm.vectors import all_finite, as_matrix

#: Vectors in a block of either side. Equal sizes send the fewest copies of vectors around.
BLOCK = 16_384
#: Queries and candidates in a tile of products.
TILE = (1024, 4096)
#: Pairs computed again at once.
PAIRS = 65_536


class Coded(NamedTuple):
    """Vectors as ``codes * scale``: with each one's length, and its distance from its code."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray


def coded(vectors: np.ndarray) -> Coded:
    scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(np.float64).tiny)
    codes = np.rint(vectors / scale[:, None])
    length = np.linalg.norm(vectors, axis=1)
    # The last term covers the rounding of the arithmetic itself.
    error = np.linalg.norm(vectors - codes * scale[:, None], axis=1) + 1e-12 * length
    return Coded(codes.astype(np.int8), scale, length, error)


def product_bounds(queries: Coded, candidates: Coded) -> tuple[np.ndarray, np.ndarray]:
    """For each pair, a number near its inner product and the most by which it can be off."""
    # Sums of 8-bit products stay whole in single precision up to 2^24.
    exact = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    near = (queries.codes.astype(exact) @ candidates.codes.T.astype(exact)).astype(np.float64)
    near *= queries.scale[:, None]
    near *= candidates.scale
    off = np.column_stack([queries.error, queries.length + queries.error]) @ np.vstack([candidates.length, candidates.error])
    return near, off


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, in an order of summing that depends on nothing but the vectors' length."""
    parts = [(left[i:i + PAIRS] * right[i:i + PAIRS]).sum(axis=1) for i in range(0, len(left), PAIRS)]
    return np.concatenate(parts) if parts else np.empty(0)


def fill_heaps(heaps: list[list], queries: np.ndarray, candidates: np.ndarray, first_ids: np.ndarray, size: int) -> None:
    """Let ``heaps``, one for each query, hold the ``size`` best candidates: (inner product,
    minus the smallest id, row of the candidate), the worst on top."""
    for q in range(0, len(queries), TILE[0]):
        own, some = heaps[q:q + TILE[0]], coded(queries[q:q + TILE[0]])
        for c in range(0, len(candidates), TILE[1]):
            near, off = product_bounds(some, coded(candidates[c:c + TILE[1]]))
            least = np.array([heap[0][0] if len(heap) == size else -np.inf for heap in own])
            if np.isinf(least).any() and near.shape[1] >= size:
                least = np.maximum(least, np.partition(near - off, -size, axis=1)[:, -size])
            at, to = np.nonzero(near + off >= least[:, None])
            for i in range(0, len(at), PAIRS):
                rows, columns = at[i:i + PAIRS], to[i:i + PAIRS] + c
                scores = inner_products(queries[rows + q], candidates[columns])
                for row, score, first, column in zip(rows.tolist(), scores.tolist(), first_ids[columns].tolist(), columns.tolist()):
                    heap, item = own[row], (score, -first, column)
                    if len(heap) < size:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)


def search_block(k: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function from a block of queries and a block of candidates to each query's ``k``
    nearest among them."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return schema.empty_table()
        ids, query_ids = candidates["ids"].to_pylist(), queries["query_id"].to_pylist()
        heaps: list[list] = [[] for _ in query_ids]
        # One more than asked for, since a candidate may stand for the query's own row alone.
        fill_heaps(heaps, as_matrix(queries["vector"]), as_matrix(candidates["vector"]),
                   np.array([i[0] for i in ids]), k + 1)

        def nearest() -> Iterator[tuple]:
            for query, mark, heap in zip(query_ids, queries["query_mark"].to_pylist(), heaps):
                rows = ((-score, i) for score, _, column in heap for i in ids[column] if i != query)
                for score, i in heapq.nsmallest(k, rows):
                    yield query, mark, i, -score

        columns = list(zip(*nearest())) or [[]] * 4
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return search


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """(mark, vector, ids): each different vector once, with the ``ids`` smallest ids that have it."""
    ranked = vectors.withColumn("_nth", F.dense_rank().over(Window.partitionBy("mark", "vector").orderBy("vec_id")))
    return (ranked.where(F.col("_nth") <= ids).groupBy("mark", "vector")
            .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``candidates`` with the largest inner product with each row of
    ``queries`` (both: ``vec_id``, ``embedding``; other columns are ignored): ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller ``vec_id``.

    A candidate with the query's own id is left out. With fewer than ``k`` others, all are
    returned. Null ids take no part, nor do vectors that are null, empty or all zero, or that
    hold null, NaN or infinity. Neither do candidates whose length differs from the query's.
    Repeated rows count once; query rows that share an id but not their vector are searched
    one by one.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding")
        kept = rows.where(F.col("vec_id").isNotNull() & all_finite(vector) & F.exists(vector, lambda x: x != 0))
        return kept.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("length"),
                           F.xxhash64(vector).alias("mark"))

    def every(blocks: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))

    query_blocks = max(math.ceil(queries.count() / BLOCK), 1)
    candidate_blocks = max(math.ceil(candidates.count() / BLOCK), 1)
    asked = usable(queries).distinct().select(
        F.col("vec_id").alias("query_id"), F.col("mark").alias("query_mark"), "vector", "length",
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block"),
        F.explode(every(candidate_blocks)).alias("candidate_block"))
    given = distinct_vectors(usable(candidates).drop("length"), k + 1).select(
        "ids", "vector", F.size("vector").alias("length"),
        F.explode(every(query_blocks)).alias("query_block"),
        F.pmod("mark", F.lit(candidate_blocks)).alias("candidate_block"))
    schema = pa.schema([("query_id", pa.int64()), ("query_mark", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    blocks = ["query_block", "candidate_block", "length"]
    found = asked.groupBy(*blocks).cogroup(given.groupBy(*blocks)).applyInArrow(
        search_block(k, schema), "query_id long, query_mark long, vec_id long, score double")
    best = Window.partitionBy("query_id", "query_mark").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
