"""Past conversion rates of a click's app, creative and ad slot, as they were known before its day.

A record of the log counts from the day after both the click and the record.
It stands until a later record of the same click counts in its place.  So each
record adds to the sums on one day and is taken off on another, and a running
total per key gives the history of every day from one pass over the log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.conversion import CLICK_KEY, latest_clicks
from tessera.operators.joins import enrich
from tessera.operators.ordering import latest_per_key
from tessera.plans.conversion import _TIE_ORDER, LATEST_CLICKS_SQL
from tessera.session import cut_lineage, data_version, job_path
from tessera.sources.tables import read_table

KINDS = {"app": "app_id", "creative": "creative_id", "position": "position_id"}

# Every day's history selected, reduced and counted on its own.
CLICK_HISTORY_FEATURES_SQL = f"""
WITH clicks AS (
  SELECT c.click_id, c.click_time::DATE AS click_date, a.app_id, c.label, c.creative_id, c.position_id
  FROM ({LATEST_CLICKS_SQL}) c JOIN ad_catalog a USING (creative_id)),
days AS (SELECT DISTINCT click_date AS d FROM clicks),
known AS (
  SELECT d, ad_clicks.* FROM days JOIN ad_clicks ON click_time < d::TIMESTAMPTZ AND log_time < d::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY d, click_id ORDER BY {_TIE_ORDER}) = 1),
h AS (SELECT d, a.app_id, creative_id, position_id, label FROM known JOIN ad_catalog a USING (creative_id) WHERE label IS NOT NULL),
whole AS (SELECT d, avg((label = 1)::INTEGER) AS r FROM h GROUP BY d),
app AS (SELECT d, app_id, count(*) AS n, count(*) FILTER (label = 1) AS k FROM h WHERE app_id IS NOT NULL GROUP BY ALL),
creative AS (SELECT d, creative_id, count(*) AS n, count(*) FILTER (label = 1) AS k FROM h GROUP BY ALL),
slot AS (SELECT d, position_id, count(*) AS n, count(*) FILTER (label = 1) AS k FROM h GROUP BY ALL)
SELECT click_id, click_date, c.app_id, label, coalesce(app.n, 0)::BIGINT AS app_clicks, coalesce(app.k, 0)::BIGINT AS app_conversions,
       coalesce(creative.n, 0)::BIGINT AS creative_clicks, coalesce(creative.k, 0)::BIGINT AS creative_conversions,
       coalesce(slot.n, 0)::BIGINT AS position_clicks, coalesce(slot.k, 0)::BIGINT AS position_conversions,
       coalesce(app.k / app.n, whole.r) AS app_cvr
FROM clicks c LEFT JOIN whole ON whole.d = click_date LEFT JOIN app ON app.d = click_date AND app.app_id = c.app_id
LEFT JOIN creative ON creative.d = click_date AND creative.creative_id = c.creative_id
LEFT JOIN slot ON slot.d = click_date AND slot.position_id = c.position_id
"""


def record_changes(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each labelled record adds to the history: ``day``, the ids it counts for, ``clicks`` and ``conversions``.

    A record that a later one replaces comes again, with negative counts, on the day of that.
    """
    known = F.date_add(F.to_date(F.greatest("click_time", "log_time")), 1)
    # Of the records that become known on one day only the last matters, so a click has a few rows at most.
    records = latest_per_key(clicks.withColumn("known", known), [CLICK_KEY, "known"], ["log_time"])
    rest = [c for c in clicks.columns if c not in (CLICK_KEY, "log_time")]
    newer = Window.partitionBy(CLICK_KEY).orderBy(F.struct("log_time", *rest).desc()).rowsBetween(Window.unboundedPreceding, -1)
    standing = (records.withColumn("until", F.min("known").over(newer))
                .filter("label is not null and (until is null or known < until)"))
    days = F.array(F.struct(F.col("known").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    changes = enrich(standing, catalog.select("creative_id", "app_id"), "creative_id").select(*KINDS.values(), "label", F.inline(days))
    return changes.filter("day is not null").select(*KINDS.values(), "day", F.col("sign").alias("clicks"),
                                                    F.when(F.col("label") == 1, F.col("sign")).otherwise(0).alias("conversions"))


def click_history(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per click with the counts of its app, creative and position before its day.

    ``app_cvr`` is the app's past rate, that of all apps if it has no past, and
    null where nothing was known yet.  A null id has no past.
    """
    rows = enrich(latest_clicks(clicks), catalog.select("creative_id", "app_id"), "creative_id").select(
        CLICK_KEY, F.to_date("click_time").alias("click_date"), *KINDS.values(), "label")

    def by_kind(df: DataFrame, day: str, clicks, conversions) -> DataFrame:
        ids = [F.struct(F.lit(kind).alias("kind"), F.col(name).alias("id")) for kind, name in KINDS.items()]
        every = F.struct(F.lit("all").alias("kind"), F.lit(0).cast("long").alias("id"))
        return df.select(F.col(day).alias("day"), clicks.alias("clicks"), conversions.alias("conversions"), F.inline(F.array(*ids, every))).filter("id is not null")

    # Days of clicks come in with no change, so each click finds a running total of its own day.
    none = F.lit(0)
    daily = (by_kind(record_changes(clicks, catalog), "day", F.col("clicks"), F.col("conversions"))
             .union(by_kind(rows, "click_date", none, none))
             .groupBy("kind", "id", "day").agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")))
    running = Window.partitionBy("kind", "id").orderBy("day")
    totals = cut_lineage(daily.select("kind", "id", "day", *(F.sum(c).over(running).alias(c) for c in ("clicks", "conversions"))))
    for kind, name in KINDS.items():
        own = totals.filter(F.col("kind") == kind).select(F.col("id").alias(name), F.col("day").alias("click_date"),
                                                          *(F.col(c).alias(f"{kind}_{c}") for c in ("clicks", "conversions")))
        rows = rows.join(own, [name, "click_date"], "left")
    overall = totals.filter("kind = 'all'").select(F.col("day").alias("click_date"), F.try_divide("conversions", "clicks").alias("_overall"))
    counts = {f"{kind}_{c}": F.coalesce(f"{kind}_{c}", F.lit(0)).cast("long") for kind in KINDS for c in ("clicks", "conversions")}
    return (rows.join(F.broadcast(overall), "click_date", "left")  # one row per day
            .withColumns(counts).withColumn("app_cvr", F.coalesce(F.try_divide("app_conversions", "app_clicks"), "_overall"))
            .select(CLICK_KEY, "click_date", "app_id", "label", *counts, "app_cvr"))


def click_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Past conversion counts and rates of every click, as written by day."""
    found = click_history(read_table(spark, base, "ad_clicks"), read_table(spark, base, "ad_catalog"))
    path = os.path.join(job_path(spark, "click_history_features", data_version(spark, base)), "features")
    found.sortWithinPartitions("click_date").write.mode("overwrite").partitionBy("click_date").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)
