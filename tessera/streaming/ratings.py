"""A current ratings table maintained from a stream of rating records.

The stream's keyed state is Spark's own streaming aggregate: per
(user_id, movie) the greatest record by (rated_at, line_no), null rated_at
earliest.  In update mode each micro-batch emits only the keys whose winner
changed, and those rows are merged into the table: the previous version
without the changed keys, plus the changed rows.  Versions are keyed by
batch id and derived from the version before, so a replayed batch after a
restart writes the same rows again rather than adding duplicates.  An older
record arriving later never wins the aggregate, so it never replaces a
newer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_stream
from tessera.session import table_exists

KEY = ["user_id", "movie"]
COLUMNS = ["user_id", "movie", "rating", "rated_at", "line_no"]


def current_ratings(records: DataFrame) -> DataFrame:
    """Streaming aggregate: the winning record per (user_id, movie)."""
    best = F.max(F.struct("rated_at", "line_no", "rating"))
    return (records.filter(F.col("rating").isNotNull())
            .groupBy(*KEY).agg(best.alias("_b"))
            .select(*KEY, F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"),
                    F.col("_b.line_no").alias("line_no")))


def _versions(spark: SparkSession, table: str):
    return spark.read.parquet(table) if table_exists(spark, table) else None


def _upsert(table: str):
    def merge(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        versions = _versions(spark, table)
        prev = None
        if versions is not None:
            last = versions.filter(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            if last is not None:
                prev = versions.filter(F.col("batch") == last).drop("batch")
        merged = changes.select(*COLUMNS)
        if prev is not None:
            merged = prev.join(changes.select(*KEY), KEY, "left_anti").select(*COLUMNS).unionByName(merged)
        (merged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))
    return merge


def run_rating_upserts(spark: SparkSession, base: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the current table."""
    table = os.path.join(out, "table")
    query = (current_ratings(read_stream(spark, base, "movie_ratings", max_files_per_trigger))
             .writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .foreachBatch(_upsert(table))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    versions = _versions(spark, table)
    if versions is None:
        return spark.createDataFrame([], "user_id string, movie string, rating double, rated_at timestamp, line_no bigint")
    last = versions.agg(F.max("batch")).first()[0]
    return versions.filter(F.col("batch") == last).select(*COLUMNS)
