"""Nearest vectors by inner product, as a join of matrix blocks.

Queries and candidates are dealt into groups of bounded size, and every pair of groups
meets in one task.  There, 8-bit products give all inner products with an error bound.
Only pairs that may belong to the nearest are recomputed from the original vectors,
in double precision, so the result is exact.  Heaps merge the best of all tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.llm.storage import group_starts, whole_groups

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
TILE_QUERIES = 256
PAIRS_AT_ONCE = 50_000


def usable(vector: Column) -> Column:
    """True for vectors that aren't null, empty or all zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's 8-bit codes, their scale, the norm of what they miss, and the norm of the vector."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = np.finfo(float).tiny
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1), np.linalg.norm(x, axis=1)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest candidates of one block for each query: query ids, candidate ids, scores."""
    # Products of 8-bit codes are whole numbers; they stay exact below 2**24 in single precision.
    kind = np.float32 if queries.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    codes, scale, missed, norm = _quantised(vectors)
    codes = codes.astype(kind).T
    out = []
    for at in range(0, len(query_ids), TILE_QUERIES):
        own, q = query_ids[at:at + TILE_QUERIES], queries[at:at + TILE_QUERIES]
        q_codes, q_scale, q_missed, q_norm = _quantised(q)
        product = (q_codes.astype(kind) @ codes) * (q_scale[:, None] * scale)
        # The last term covers the rounding of the bound itself.
        error = q_missed[:, None] * norm + (q_norm + q_missed)[:, None] * (missed + 1e-6 * norm)
        self_ = own[:, None] == ids
        low = np.where(self_, -np.inf, product - error)
        enough = min(k, low.shape[1])
        bar = np.partition(low, -enough, axis=1)[:, -enough]
        row, col = np.nonzero((product + error >= bar[:, None]) & ~self_)
        score = np.concatenate([np.zeros(0)] + [(q[row[i:i + PAIRS_AT_ONCE]] * vectors[col[i:i + PAIRS_AT_ONCE]])
                                                .sum(axis=1) for i in range(0, len(row), PAIRS_AT_ONCE)])
        order = np.lexsort((ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((own[row[best]], ids[col[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have two columns, an integer id and an array of numbers, in this order.
    Returns query_id, rank (from 1), vec_id and score, ties going to the smaller id.
    A row with the query's own id is no candidate.  Unusable vectors (see ``usable``)
    and vectors of another length than the query's take no part; a query without any
    candidate has no rows.
    """
    vectors, queries = (t.toDF("id", "vector").where(usable(F.col("vector")) & F.col("id").isNotNull())
                        .select(F.col("id").cast("bigint"), F.col("vector").cast("array<double>"),
                                F.size("vector").alias("width")) for t in (vectors, queries))
    rows, columns = queries.count() // QUERIES_PER_BLOCK + 1, vectors.count() // CANDIDATES_PER_BLOCK + 1
    spread = lambda t, n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.select("*", spread(queries, rows).alias("row"), every(columns).alias("col"))
    vectors = vectors.select("*", spread(vectors, columns).alias("col"), every(rows).alias("row"))

    def block(q: pa.Table, c: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if q.num_rows and c.num_rows:
            found = nearest_in_block(q["id"].to_numpy(), _matrix(q["vector"]), c["id"].to_numpy(),
                                     _matrix(c["vector"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["width", "row", "col"]
    best = queries.groupBy(keys).cogroup(vectors.groupBy(keys)).applyInArrow(
        block, "query_id bigint, vec_id bigint, score double")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["query_id"]):
            first = np.flatnonzero(group_starts(table, ["query_id"]))
            query, ids, score = (table[c].to_numpy() for c in ("query_id", "vec_id", "score"))
            top = [(query[a], rank, i, -s) for a, b in zip(first, np.append(first[1:], len(query)))
                   for rank, (s, i) in enumerate(heapq.nsmallest(k, zip(-score[a:b], ids[a:b])), 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*top), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                ["query_id", "rank", "vec_id", "score"])

    return (best.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double"))
