"""Exact top-k search by inner product with a table of pivot distances.

The distances from every vector to a few pivots are computed once.  For a query
``q`` and a candidate ``x`` the triangle inequality gives the lower bound
``max |d(q, p) - d(x, p)|`` over the pivots ``p``, and since
``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``, an upper bound of the inner product.
Candidates are evaluated in the order of their bounds until no bound left can
reach the k-th best score, so the result is exact.

Vectors are packed into blocks of bounded size.  Each block of queries meets
each block of candidates in one row of a join, and the best of each meeting are
merged by a window over scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates or queries.
CANDIDATES, QUERIES = 8192, 512
PIVOTS = 16


def _packed(vectors: DataFrame, vec_id: str, vector: str, size: int, blocks: int) -> DataFrame:
    """Rows ``block, ids, data`` of at most ``size`` vectors each, packed as little-endian doubles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(0).to_numpy()
            order = np.argsort(block, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
                for start in range(0, len(rows), size):
                    part = batch.take(pa.array(rows[start:start + size]))
                    if part.num_rows:
                        ids = part.column(1).to_numpy().astype("<i8").tobytes()
                        data = part.column(2).flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(block[rows[0]])], pa.int32()), pa.array([ids]), pa.array([data])],
                            names=["block", "ids", "data"])

    numbered = vectors.select(F.pmod(F.xxhash64(vec_id), F.lit(blocks)).cast("int").alias("block"), vec_id, vector)
    return numbered.repartition(blocks, "block").mapInArrow(pack, "block int, ids binary, data binary")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  pivots: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Each query's ``k`` best rows other than itself: ``(query, row, score)``, ties to the smaller id."""
    def distances(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = (x * x).sum(axis=1)
        squares = norms[:, None] + (pivots * pivots).sum(axis=1) - 2 * (x @ pivots.T)
        return norms, np.sqrt(np.maximum(squares, 0)).astype(np.float32)

    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    (norms, table), (own_norms, own_table) = distances(rows), distances(queries)
    table = np.ascontiguousarray(table.T)
    best = []
    for q, query_id, own_norm, own in zip(queries, query_ids, own_norms, own_table, strict=True):
        bound = np.zeros(len(rows), dtype=np.float32)
        for column, distance in zip(table, own, strict=True):
            np.maximum(bound, np.abs(column - distance), out=bound)
        # Single precision may overstate a distance a little, so the bound gives way by more than that.
        low = np.maximum(bound.astype(np.float64) * (1 - 1e-5) - 1e-2, 0)
        upper = (own_norm + norms - low * low) / 2
        found, scores, taken = np.zeros(0, np.int64), np.zeros(0), 0
        size = 8 * k
        while taken < len(rows):
            size = min(len(rows), max(size, 1))
            ahead = np.argpartition(-upper, size - 1)[:size] if size < len(rows) else np.arange(len(rows))
            ahead = np.sort(ahead)
            ahead = ahead[row_ids[ahead] != query_id]
            scores = rows[ahead] @ q
            first = np.argsort(-scores, kind="stable")[:k]
            found, scores, taken = ahead[first], scores[first], size
            rest = upper.copy()
            rest[ahead] = -np.inf
            rest[row_ids == query_id] = -np.inf
            if len(found) == k and rest.max() < scores[-1]:
                break
            size *= 4
        best.extend((int(query_id), int(row_ids[r]), float(s)) for r, s in zip(found, scores, strict=True))
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector",
          pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``, itself left out.

    Vectors are arrays of whole numbers of one length.  Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller id, and fewer rows come back
    when there are fewer.  Null vectors, vectors with null elements and those of
    another length than most take no part; rows that repeat an id are ranked each on its own.
    """
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    vectors, queries = (x.select(vec_id, F.col(vector).cast("array<double>").alias(vector)).where(usable) for x in (vectors, queries))
    # Vectors have the commonest length; others, empty ones among them, take no part.
    lengths = vectors.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n")).where("length > 0")
    common = lengths.orderBy(F.desc("n"), "length").first()
    n, length = (common["n"], common["length"]) if common else (0, -1)
    vectors, queries = (x.where(F.size(vector) == length) for x in (vectors, queries))
    blocks = max(1, -(-n // CANDIDATES))
    chosen = vectors.orderBy(F.xxhash64(vec_id), vec_id).limit(pivots).collect()
    table = np.array([r[vector] for r in chosen], dtype=np.float64)
    width = table.shape[1] if len(chosen) else 0

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_data, ids, data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                found = best_of_block(
                    np.frombuffer(query_data, "<f8").reshape(-1, width), np.frombuffer(query_ids, "<i8"),
                    np.frombuffer(data, "<f8").reshape(-1, width), np.frombuffer(ids, "<i8"), table, k)
                columns = list(zip(*found, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    names=["query_id", "vec_id", "score"])

    rows = _packed(vectors, vec_id, vector, CANDIDATES, blocks)
    asked = _packed(queries, vec_id, vector, QUERIES, max(1, blocks // 4))
    # Every block of queries goes to every block of candidates, by the latter's number.
    sent = asked.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    met = sent.join(rows, "block").select("query_ids", "query_data", "ids", "data").mapInArrow(
        meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
