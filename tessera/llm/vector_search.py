"""Exact top-k search by inner product with a pivot table.

One more component gives all vectors the same length, after which the largest
inner product belongs to the least distance.  The table keeps each vector's
distances to many pivots.  By the triangle inequality, the largest difference
between a query's and a vector's pivot distances bounds their distance from
below, and so their score from above.  Vectors are scored in the order of their
bounds until no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import tables

PIVOTS = 32
# Vectors from which the pivots are picked.
PIVOT_SAMPLE = 2000
# Queries that are sent to all tasks at once; more of them take further passes.
QUERY_BLOCK = 20_000
CANDIDATES, STEP = 2048, 256


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    counts = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(counts), width), values.dtype)
    out[np.arange(width) < counts[:, None]] = values
    return out


def lifted(vectors: np.ndarray, square: float, query: bool = False) -> np.ndarray:
    """Add the component that brings vectors to the length whose square is given; queries get zero."""
    rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, square - (vectors.astype(float) ** 2).sum(1)))
    return np.c_[vectors.astype(float), rest]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Points that are far from each other: each is the farthest from those before."""
    chosen = [0]
    near = distances(points, points[:1])[:, 0]
    while len(chosen) < min(count, len(points)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(shared, width: int, square: float, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, to_pivots = shared.value
        exact = float if square < 2**53 else np.int64
        queries = queries.astype(exact)
        lengths = (queries.astype(float) ** 2).sum(1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
        for batch in batches:
            for lo in range(0, len(batch), CANDIDATES):
                part = batch.slice(lo, CANDIDATES)
                ids = part.column("vec_id").to_numpy()
                vectors = matrix(part.column("vector"), width).astype(exact)
                table = matrix(part.column("pivots"), to_pivots.shape[1])
                apart = np.zeros((len(queries), len(ids)))
                for p in range(table.shape[1]):
                    np.maximum(apart, np.abs(to_pivots[:, p, None] - table[:, p]), out=apart)
                # Half a unit and a part in 10 ** 9 cover rounding; scores are whole numbers.
                bounds = (lengths[:, None] + square - apart**2) / 2 + 0.5 + 1e-9 * square
                for i, (query_id, query) in enumerate(zip(query_ids, queries)):
                    own_ids, own_scores = found[i]
                    order = np.argsort(-bounds[i])
                    for at in range(0, len(order), STEP):
                        if len(own_ids) == k and bounds[i, order[at]] < own_scores[-1]:
                            break
                        take = order[at:at + STEP]
                        take = take[ids[take] != query_id]
                        scores = (vectors[take] @ query).astype(np.int64)
                        own_ids, own_scores = best(np.r_[own_ids, ids[take]], np.r_[own_scores, scores], k)
                    found[i] = own_ids, own_scores
        if any(len(x) for x, _ in found):
            counts = [len(x) for x, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([x for x, _ in found])),
                 pa.array(np.concatenate([x for _, x in found]))], ["query_id", "vec_id", "score"])

    return search


def pivot_table(vectors: DataFrame, width: int, square: float, pivots: np.ndarray) -> DataFrame:
    """Every row of ``vec_id`` and ``vector`` with its distances to the pivots, in shared storage."""

    def measure(column: pa.Array) -> pa.Array:
        found = distances(lifted(matrix(column, width), square), pivots)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(pivots), dtype=np.int32), found.ravel())

    return tables.store(vectors.withColumn("pivots", F.arrow_udf(measure, "array<double>")("vector")), "pivots")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose
    products fit in 64 bits.  Ties go to the smaller id.  Rows without an id take
    no part; of rows that repeat an id, the least vector counts.  Vectors of
    unequal length are compared as if zeros followed the shorter one.
    """
    spark = vectors.sparkSession
    rows = vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = tables.store(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    width, most, queries = rows.agg(F.max(F.size("vector")), F.max(square), F.count_if(is_query)).first()
    empty = "query_id long, rank int, vec_id long, score long"
    if not queries:
        return spark.createDataFrame([], empty)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    pivots = spread_out(lifted(matrix(sample, width), most), PIVOTS)
    table = pivot_table(rows, width, most, pivots)
    passes, found = -(-queries // query_block), None
    for i in range(passes):
        own = rows.filter(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i)).toArrow()
        points = matrix(own["vector"].combine_chunks(), width)
        shared = spark.sparkContext.broadcast(
            (own["vec_id"].to_numpy(), points, distances(lifted(points, most, query=True), pivots)))
        part = table.mapInArrow(_search(shared, width, most, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, by inner product of components in steps of 1/256."""
    table = tables.read(spark, base, "embeddings").select("vec_id", "embedding")
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.filter(usable).select(F.col("vec_id").cast("long"), steps.alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
