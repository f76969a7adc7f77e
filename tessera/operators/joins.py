"""Join helpers that keep broadcast decisions behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only below this many rows; above it the join is
# left to the shuffle planner, whose adaptive skew handling splits hot keys.
BROADCAST_MAX_ROWS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The count is one cheap job over a dimension table (a Parquet footer read
    when nothing is filtered).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def enrich(facts: DataFrame, dim: DataFrame, on: str, how: str = "inner",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a dimension on ``on``.

    A broadcast join keeps every fact row in place, so a creative holding a
    tenth of all clicks costs nothing extra; without a broadcast, adaptive
    execution splits the skewed partition.
    """
    return facts.join(broadcast_if_small(dim, max_rows), on, how)


def embed_mean(docs: DataFrame, embeddings: DataFrame, key: str = "doc_id", ids: str = "ids",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``(key, mean)``: the mean embedding over every position of each document's ``ids``.

    ``embeddings`` is ``(id, vector)`` with array vectors.  Every position
    counts, padding included, and an id without an embedding adds a zero
    vector.  Positions are exploded and joined to the embedding table,
    broadcast when its row count allows; otherwise the shuffle join's hot
    ids (padding) are split by adaptive skew handling.  The sum per document
    is a partial aggregate, so only one vector per document and partition
    is shuffled.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    emb = embeddings.select(F.col("id").alias("_id"), array_to_vector(F.col("vector").cast("array<double>")).alias("_v"))
    pos = docs.select(key, F.size(ids).alias("_len"), F.explode(ids).alias("_id"))
    found = pos.join(broadcast_if_small(emb, max_rows), "_id")
    sums = found.groupBy(key, "_len").agg(Summarizer.sum(F.col("_v")).alias("_s"))
    out = sums.select(key, F.transform(vector_to_array("_s"), lambda x: x / F.col("_len")).alias("mean"))
    width = embeddings.select(F.size("vector")).first()[0]
    empty = docs.join(sums.select(key), key, "left_anti").select(key, F.array_repeat(F.lit(0.0), width).alias("mean"))
    return out.unionByName(empty)
