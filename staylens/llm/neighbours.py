"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks of bounded size, and every pair of blocks is a
tile that one task works on. A tile first multiplies vectors rounded to 8-bit integers. The
rounding error of each product has a known bound, so only pairs that may still be among the
nearest are multiplied again at full precision. The best of each tile are merged by heaps.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEAREST = 20
# Vectors in a block of either side. Every candidate is sent once for each block of queries, and
# every query once for each block of candidates, so equal blocks send least for what a task holds.
CANDIDATE_ROWS = QUERY_ROWS = 8192
QUERIES_AT_ONCE = 256
# Products of 8-bit values summed over this many components are exact in single precision.
EXACT_COMPONENTS = 1024

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One vector per id, without those that are null, zero or hold a null or non-finite component.

    Where an id has several vectors, the smallest in order of components stands for it.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(
        F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))
    return usable.groupBy(F.col(vec_id).alias("vec_id")).agg(F.min(vector).alias("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    flat = np.asarray(pc.list_flatten(vectors), dtype=float)
    return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)


def _round(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each vector, and the length of what rounding took away."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    scale = np.where(scale > 0, scale, 1)  # components too small to divide
    rounded = np.rint(vectors / scale).astype(np.int8)
    return rounded, scale, np.linalg.norm(vectors - rounded * scale, axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two 8-bit matrices."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT_COMPONENTS):
        part = slice(at, at + EXACT_COMPONENTS)
        total += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return total


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query in a block, ties to the smaller id.

    With x' and y' the rounded vectors, the error of x'y' is at most |x - x'||y| + |x'||y - y'|.
    A pair is dropped only if its product plus that bound stays below k products minus theirs.
    """
    a, a_scale, a_lost = _round(queries)
    b, b_scale, b_lost = _round(vectors)
    about = _product(a, b) * a_scale * b_scale.T
    bound = np.outer(a_lost, np.linalg.norm(vectors, axis=1)) + np.outer(np.linalg.norm(a * a_scale, axis=1), b_lost)
    bound = bound * (1 + 1e-9) + np.abs(about) * 1e-12  # the rounding of this sum itself
    own = query_ids[:, None] == vec_ids[None, :]
    low = np.where(own, -np.inf, about - bound)
    least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] >= k else np.full(len(low), -np.inf)
    row, column = np.nonzero((about + bound >= least[:, None]) & ~own)
    exact = np.einsum("ij,ij->i", queries[row], vectors[column])
    order = np.lexsort((vec_ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return query_ids[row[place < k]], vec_ids[column[place < k]], exact[place < k]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest candidates of each query, both as ``usable_vectors`` returns them.

    Only vectors of the same length are compared. Vectors are dealt to blocks by a hash of
    their ids, which are unique, so all blocks are of about the same size.
    """
    across = max(1, -(-candidates.count() // CANDIDATE_ROWS))
    down = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("vec_id", "vector", F.size("vector").alias("length"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    tile = ["length", "column", "row"]
    left = dealt(queries, "row", down, "column", across).groupBy(*tile)
    right = dealt(candidates, "column", across, "row", down).groupBy(*tile)

    def multiply(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if asked.num_rows and given.num_rows:
            (query_ids, queries), (vec_ids, vectors) = _matrix(asked), _matrix(given)
            parts = [slice(at, at + QUERIES_AT_ONCE) for at in range(0, len(query_ids), QUERIES_AT_ONCE)]
            found = map(np.concatenate, zip(*(nearest_in_tile(query_ids[p], queries[p], vec_ids, vectors, k)
                                              for p in parts)))
        return pa.table([pa.array(column) for column in found], names=["query_id", "vec_id", "score"])

    return left.cogroup(right).applyInArrow(multiply, FOUND)


def merge_nearest(found: DataFrame, k: int = NEAREST) -> DataFrame:
    """Merge the finds of all tiles: the ``k`` best of each query with their rank.

    A task keeps one heap of at most ``k`` finds per query while its rows pass.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vec, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec))
                elif (score, -vec) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec))
        rows = [(query, rank, -vec, score) for query, heap in heaps.items()
                for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1)]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
            names=["query_id", "rank", "vec_id", "score"])

    return found.repartition("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_neighbours(table: DataFrame, every: int = 20, k: int = NEAREST) -> DataFrame:
    """Ask for the neighbours of each vector whose id is divisible by ``every`` among all others."""
    vectors = usable_vectors(table)
    return merge_nearest(nearest(vectors.where(F.col("vec_id") % every == 0), vectors, k), k)
