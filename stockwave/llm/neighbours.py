"""Exact nearest neighbours of a query set by a block matrix join.

Queries and candidates are dealt into tiles of bounded size.  A tile's
products are first taken on vectors rounded to 8 bits, together with a bound on
what the rounding can have changed; only pairs that may still belong to a
query's nearest are multiplied again from the original vectors in double
precision.  Each tile sends on its best few for each query, which are merged in
heaps.  The bounds make the result exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_TILE, CANDIDATE_TILE = 4096, 16384
STRIP, PAIRS = 256, 1 << 17


def _matrix(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By number of components: ids, keys and vectors of the rows."""
    table = table.combine_chunks()
    vectors = table.column("embedding").combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    ids, keys = (table.column(c).to_numpy() for c in ("vec_id", "row_key"))
    return {int(d): (ids[at := np.flatnonzero(lengths == d)], keys[at], flat[starts[at][:, None] + np.arange(d)])
            for d in np.unique(lengths)}


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit integers, their scales, and the norms of the rounded vectors and of what rounding took away."""
    x = x.astype(np.float64)
    scale = np.abs(x).max(1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.sqrt((back * back).sum(1)), np.sqrt(((x - back) ** 2).sum(1))


def tile_nearest(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(query id, query key, candidate ids, scores) with the ``k`` best candidates in the tile, best first."""
    q_id, q_key, q = queries
    c_id, c_key, c = candidates
    exact = np.float32 if q.shape[1] * 127 * 127 < 1 << 24 else np.float64  # sums of integers stay exact
    q8, q_scale, q_norm, q_lost = _rounded(q)
    c8, c_scale, c_norm, c_lost = _rounded(c)
    c8 = c8.astype(exact).T
    for at in range(0, len(q), STRIP):
        s = slice(at, at + STRIP)
        near = (q8[s].astype(exact) @ c8) * q_scale[s, None] * c_scale
        slack = q_lost[s, None] * (c_norm + c_lost) + q_norm[s, None] * c_lost
        slack += 1e-9 * q_norm[s, None] * c_norm
        own = (q_key[s, None] == c_key) & (q_id[s, None] == c_id)
        low = np.where(own, -np.inf, near - slack)
        bar = np.partition(low, len(c) - k, axis=1)[:, len(c) - k] if len(c) > k else np.full(len(low), -np.inf)
        row, col = np.nonzero((near + slack >= bar[:, None]) & ~own)
        score = np.concatenate([(q[s][row[i:i + PAIRS]].astype(np.float64) * c[col[i:i + PAIRS]]).sum(1)
                                for i in range(0, len(row), PAIRS)] or [np.zeros(0)])
        order = np.lexsort((c_id[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        starts = np.searchsorted(row, np.arange(len(low) + 1))
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            best = slice(a, min(b, a + k))
            yield q_id[at + i], q_key[at + i], c_id[col[best]], score[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries, which
    are themselves candidates for the others.  Ties go to the smaller vec_id.
    Rows without an id, and vectors that are null, zero, or hold a null or
    non-finite component take no part.  Exactly repeated rows count once; rows
    that share an id but not their vector are separate.  Only vectors with as
    many components as the query's are its candidates.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>"),
                           is_query.alias("asks"))
            .filter(F.col("vec_id").isNotNull() & good & F.exists("embedding", lambda x: x != 0))
            .distinct().withColumn("row_key", F.xxhash64("vec_id", "embedding")))
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = max(1, math.ceil(n / CANDIDATE_TILE)), max(1, math.ceil(asking / QUERY_TILE))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    spot = lambda count: F.pmod("row_key", F.lit(count)).cast("int")
    columns = ["vec_id", "row_key", "embedding"]
    queries = rows.filter("asks").select(*columns, spot(down).alias("down"), every(across).alias("across"))
    candidates = rows.select(*columns, spot(across).alias("across"), every(down).alias("down"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            asked, given = _matrix(left), _matrix(right)
            for d in asked.keys() & given.keys():
                found += tile_nearest(asked[d], given[d], k)
        ids, keys, near, scores = zip(*found) if found else ((), (), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "row_key": pa.array(keys, pa.int64()),
                         "near": pa.array(near, pa.list_(pa.int64())),
                         "scores": pa.array(scores, pa.list_(pa.float64()))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[tuple[int, int], list[tuple[float, int]]] = {}
        for batch in batches:
            for query, key, near, scores in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault((query, key), [])
                for item in zip(scores, (-i for i in near)):
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)
                    else:
                        break
        out = [(q, r, -i, s) for (q, _), heap in heaps.items() for r, (s, i) in enumerate(sorted(heap, reverse=True), 1)]
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         ["query_id", "rank", "vec_id", "score"])

    tiles = (queries.groupBy("across", "down").cogroup(candidates.groupBy("across", "down"))
             .applyInArrow(tile, "query_id bigint, row_key bigint, near array<bigint>, scores array<double>"))
    return tiles.repartition("query_id", "row_key").mapInArrow(
        merge, "query_id bigint, rank int, vec_id bigint, score double")
