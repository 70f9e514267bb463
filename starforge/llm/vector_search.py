"""Exact nearest vectors by inner product, with pivots that rule candidates out.

Vectors are scaled to whole numbers.  One more component, sqrt(M^2 - |x|^2) for
a candidate x and 0 for a query, gives all candidates the same length M, so the
largest inner product is the smallest distance.  The distances of every vector
to many pivots are computed once and stored.  By the triangle inequality, the
largest difference of two vectors' pivot distances is a lower bound of their
distance, hence an upper bound of their inner product.  A query takes the
candidates in the order of that bound and stops when no later one can enter its
best k; ties go to the smaller id.

Candidates and queries are dealt into blocks of bounded size, and every pair of
blocks is one task's work, so neither side is ever held whole.  Pivots are drawn
from a bounded sample; they affect the speed only, never the result.

Vectors that are NULL or hold NULL or non-finite components take no part; one
that is shorter than the longest counts as ending in zeros.  Rows that repeat an
id are vectors of their own, and a query is never its own candidate.  Scores are
exact while they stay below 2^53.  Fewer than k candidates give fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir

PIVOTS = 48
PIVOT_SAMPLE = 2000
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 2048
STEP = 256


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = [p.flatten().to_numpy(zero_copy_only=False).reshape(len(p), -1) for p in parts if len(p)]
    return np.concatenate(rows) if rows else np.zeros((0, 1))


def _spread_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to n vectors of the sample, each far from those chosen before."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def _search_blocks(queries: pa.Table, candidates: pa.Table, top: float, k: int) -> pa.Table:
    """Best k of the candidates for each query, by bound order with an exact stop."""
    q, x = _matrix(queries["values"]), _matrix(candidates["values"])
    q_to, x_to = _matrix(queries["to_pivots"]), _matrix(candidates["to_pivots"])
    q_row, x_row = queries["row"].to_numpy(), candidates["row"].to_numpy()
    x_id = candidates["id"].to_numpy()
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    for i in range(len(q)):
        apart = np.abs(x_to - q_to[i]).max(axis=1)
        # A little slack for rounding keeps the bound safe.
        bound = (q[i] @ q[i] + top - apart * apart) / 2 + 1e-6 * (top + 1)
        bound[x_row == q_row[i]] = -np.inf
        order = np.argsort(-bound)[:int((bound > -np.inf).sum())]
        ids, scores, done, step = np.zeros(0, np.int64), np.zeros(0), 0, STEP
        while done < len(order) and (len(scores) < k or bound[order[done]] >= scores[-1]):
            part = order[done:done + step]
            ids, scores = np.concatenate([ids, x_id[part]]), np.concatenate([scores, x[part] @ q[i]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores, done, step = ids[best], scores[best], done + step, 2 * step
        found.append((i, ids, scores))
    at = np.concatenate([np.full(len(ids), i) for i, ids, _ in found]).astype(np.int64) if found else np.zeros(0, np.int64)
    return pa.table({"query_row": pa.array(q_row[at], pa.int64()), "query_id": queries["id"].take(pa.array(at)),
                     "vec_id": pa.array(np.concatenate([f[1] for f in found]) if found else [], pa.int64()),
                     "score": pa.array(np.concatenate([f[2] for f in found]).astype(np.int64) if found else [], pa.int64())})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                    scale: float = 256.0, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best candidates of every row for which ``is_query`` holds.

    A component x counts as floor(scale * x).  Every other row is a candidate.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & finite)
    size = usable.agg(F.max(F.size(vector))).first()[0]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if size is None:
        return empty
    size = max(size, 1)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    padded = F.slice(F.concat(whole, F.array_repeat(F.lit(0.0), size)), 1, size)
    path = scratch_dir(spark, "vectors")
    (usable.select(F.col(key).cast("long").alias("id"), padded.alias("values"),
                   F.coalesce(is_query, F.lit(False)).alias("is_query"), F.monotonically_increasing_id().alias("row"))
     .write.parquet(path))
    stored = spark.read.parquet(path)
    squares = F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x)
    top, n, asked = stored.agg(F.max(squares), F.count("*"), F.count_if("is_query")).first()
    sample = _matrix(stored.orderBy(F.xxhash64("row")).limit(PIVOT_SAMPLE).select("values").toArrow().column(0))

    def lengthen(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(top - (x * x).sum(axis=1), 0))])

    points = _spread_pivots(lengthen(sample), pivots)

    def add_distances(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            x = np.column_stack([x, np.zeros(len(x))]) if query else lengthen(x)
            to = np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T, 0))
            bounds = np.arange(len(x) + 1, dtype=np.int32) * len(points)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(to.ravel()))],
                                             ["id", "values", "row", "to_pivots"])

    shape = "id long, values array<double>, row long, to_pivots array<double>"
    groups, blocks = -(-n // CANDIDATE_BLOCK), max(1, -(-asked // QUERY_BLOCK))
    table = stored.select("id", "values", "row").mapInArrow(lambda b: add_distances(b, False), shape)
    sought = stored.where("is_query").select("id", "values", "row").mapInArrow(lambda b: add_distances(b, True), shape)
    own, others = F.col("row"), lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = sought.select("*", F.pmod(F.xxhash64(own), F.lit(blocks)).cast("int").alias("block"), others(groups).alias("group"))
    right = table.select("*", F.pmod(F.xxhash64(own), F.lit(groups)).cast("int").alias("group"), others(blocks).alias("block"))
    best = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(
        lambda a, b: _search_blocks(a, b, top, k), "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return nearest_vectors(embeddings, F.col("vec_id") % 50 == 0)
