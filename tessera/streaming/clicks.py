"""Per-app conversion rates kept current while the click log streams in.

The click log is read as a file stream.  The stream's keyed state is Spark's
own streaming aggregate: per click_id the click's current record (largest
log_time, then the remaining columns, nulls lowest).  No watermark is set, so
late records are never dropped.

Each micro-batch stores the current records of its clicks.  What a click
counted before is its record in the last batch that had it; this is taken off
and the new record added, so a retransmitted copy changes nothing.  The
changes are joined to the static ad catalog, summed per app and merged into
the rates table.  Both tables hold one version per batch id, derived from
earlier ones, so a batch replayed after a restart rewrites the same version
instead of counting twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import table_exists
from tessera.sources.tables import read_stream, read_table

# Record fields in tie-break order after click_id.
ORDER = ["log_time", "click_time", "creative_id", "user_id", "position_id", "connection_type",
         "telecom_operator", "label", "conversion_time"]


def current_clicks(clicks: DataFrame) -> DataFrame:
    """Streaming aggregate: the creative and label of each click's greatest record."""
    return (clicks.groupBy("click_id").agg(F.max(F.struct(*ORDER)).alias("_best"))
            .select("click_id", "_best.creative_id", "_best.label"))


def _changes(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """What the batch's clicks add to the counts of their creatives, and what their earlier records take off."""
    stored = spark.read.parquet(table)
    new = stored.filter(F.col("batch") == batch_id)
    old = (stored.filter(F.col("batch") < batch_id)
           .join(new.select(F.col("click_id").alias("_id")), F.col("click_id").eqNullSafe(F.col("_id")), "left_semi")
           .groupBy("click_id").agg(F.max_by(F.struct("creative_id", "label"), "batch").alias("_last")).select("_last.*"))
    signed = new.select("creative_id", "label", F.lit(1).alias("sign")).unionByName(old.withColumn("sign", F.lit(-1)))
    return (signed.filter(F.col("label").isNotNull())
            .select("creative_id", F.col("sign").alias("d_clicks"),
                    (F.col("sign") * (F.col("label") == 1).cast("int")).alias("d_conversions")))


def _latest_version(spark: SparkSession, table: str, before: int | None = None):
    if not table_exists(spark, table):
        return None
    versions = spark.read.parquet(table)
    if before is not None:
        versions = versions.filter(F.col("batch") < before)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return versions.filter(F.col("batch") == last).drop("batch")


def _merge_rates(catalog: DataFrame, table: str, stored: str):
    def merge(current: DataFrame, batch_id: int) -> None:
        spark = current.sparkSession
        (current.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(stored))
        if not table_exists(spark, stored):
            return
        changes = _changes(spark, stored, batch_id)
        per_app = (changes.join(broadcast_if_small(catalog.select("creative_id", "app_id")), "creative_id")
                   .groupBy("app_id").agg(F.sum("d_clicks").alias("dc"), F.sum("d_conversions").alias("dv")))
        prev = _latest_version(spark, table, before=batch_id)
        if prev is None:
            merged = per_app.select("app_id", F.col("dc").alias("clicks"), F.col("dv").alias("conversions"))
        else:
            merged = (prev.join(per_app, prev["app_id"].eqNullSafe(per_app["app_id"]), "full")
                      .select(F.coalesce(prev["app_id"], per_app["app_id"]).alias("app_id"),
                              (F.coalesce("clicks", F.lit(0)) + F.coalesce("dc", F.lit(0))).alias("clicks"),
                              (F.coalesce("conversions", F.lit(0)) + F.coalesce("dv", F.lit(0))).alias("conversions")))
        (merged.filter(F.col("clicks") > 0).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))
    return merge


def run_app_rates_stream(spark: SparkSession, base: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the current rates."""
    clicks = read_stream(spark, base, "ad_clicks", max_files_per_trigger)
    catalog = read_table(spark, base, "ad_catalog")
    table = os.path.join(out, "rates")
    query = (current_clicks(clicks).writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .foreachBatch(_merge_rates(catalog, table, os.path.join(out, "clicks")))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = _latest_version(spark, table)
    if current is None:
        return spark.createDataFrame([], "app_id bigint, clicks bigint, conversions bigint, cvr double")
    return current.select("app_id", F.col("clicks").cast("bigint"), F.col("conversions").cast("bigint"),
                          (F.col("conversions") / F.col("clicks")).alias("cvr"))
