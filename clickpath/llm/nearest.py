"""Nearest neighbours by inner product, as a blocked matrix product.

Queries and candidates are cut into blocks, and each pair of blocks is a tile that
one task works on.  Vectors are quantised to 8 bits; a tile's product of the
quantised blocks comes with a bound on its error.  Pairs whose bound shows that
they can't be among a query's nearest are dropped, the rest are computed again in
double precision from the original vectors.  Each tile passes on its best few per
query, and heaps merge the tiles' sorted lists.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.batches import runs

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
PAIRS_AT_ONCE = 1 << 16


def usable(vector: str) -> Column:
    """Not NULL, not zero, and every component a finite number."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as one matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit integers and the scale of each row; a component is off by half a scale at most."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    return np.rint(x / scale).astype(np.int8), scale


def _tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    q, q_scale = quantised(queries)
    v, v_scale = quantised(vectors)
    # 8-bit products summed in floating point are exact up to 1000 components.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    about = (q.astype(kind) @ v.astype(kind).T) * q_scale * v_scale.T
    off = 0.5001 * (q_scale * np.abs(vectors).sum(1) + v_scale.T * (q_scale * np.abs(q.astype(np.int32)).sum(1, keepdims=True)))
    own = query_ids[:, None] == ids
    least = np.where(own, -np.inf, about - off)
    if len(ids) > k:
        least = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
    else:
        least = np.full(len(query_ids), -np.inf)
    rows, columns = np.nonzero((about + off >= least[:, None]) & ~own)
    scores = np.concatenate([
        np.einsum("ij,ij->i", queries[rows[s:s + PAIRS_AT_ONCE]], vectors[columns[s:s + PAIRS_AT_ONCE]])
        for s in range(0, max(len(rows), 1), PAIRS_AT_ONCE)])
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    starts = np.searchsorted(rows, np.arange(len(query_ids) + 1))
    for i, (a, b) in enumerate(zip(starts, starts[1:])):
        if b > a:
            b = min(b, a + k)
            yield query_ids[i], ids[columns[a:b]].tolist(), scores[a:b].tolist()


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id.  Every row but the query's own is a candidate, and a query with
    fewer than ``k`` candidates gets them all.  Rows with a NULL id, or whose vector
    is NULL, zero or holds NULL or non-finite components, take no part; nor do
    vectors of another length than the query's.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.size(vector_col).alias("dim"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    down, across = -(-sizes[1] // query_block) or 1, -(-sizes[0] // candidate_block) or 1

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tiles = rows.filter("asks").select("dim", block(down).alias("a"), every(across).alias("b"), F.lit(True).alias("asks"), "id", "v") \
        .unionByName(rows.select("dim", every(down).alias("a"), block(across).alias("b"), F.lit(False).alias("asks"), "id", "v"))
    keys = ["dim", "a", "b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            place = np.stack([table.column(c).to_numpy() for c in keys])
            edges = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            for s, e in zip([0, *edges], [*edges, table.num_rows]):
                tile = table.slice(s, e - s)
                asks, ids, v = tile.column("asks").to_numpy(), tile.column("id").to_numpy(), matrix(tile.column("v"))
                if asks.any() and not asks.all():
                    found = list(_tile(v[asks], ids[asks], v[~asks], ids[~asks], k))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "ids", "scores"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["query_id"]):
            lists: dict[int, list] = {}
            for q, ids, scores in zip(*(c.to_pylist() for c in table.columns)):
                lists.setdefault(q, []).append([(-s, i) for s, i in zip(scores, ids)])
            best = [(q, rank, i, -s) for q, found in lists.items()
                    for rank, (s, i) in enumerate(islice(heapq.merge(*found), k), 1)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*best), kinds)],
                                             ["query_id", "rank", "vec_id", "score"])

    found = tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        compare, "query_id long, ids array<long>, scores array<double>")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double")
