"""Conversion jobs over the app-ad click log.

* ``app_conversion_rates``: each app's conversion rate over the whole log.
* ``app_conversion_baseline``: each app's historical rate used as the
  probability that a later click converts, scored by log loss.
* ``approx_app_distinct_users``: distinct clicking users per app, by sketch.
* ``click_log_ingest``: the raw log cleaned, deduplicated, joined to its
  app and written partitioned by day, with bad records quarantined.
* ``conversion_logistic_regression``: a hashed-feature logistic regression
  fitted on the early clicks and scored on the later ones.

Each job reads the click log once; deduplication is one keyed aggregate,
and the ad dimension joins by broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import clip
from tessera.operators.conversion import fit_rates, labelled_clicks, latest_clicks
from tessera.operators.joins import broadcast_if_small
from tessera.operators.metrics import LOG_LOSS_EPS, log_loss_expr
from tessera.session import cut_lineage, data_version, job_path
from tessera.sources.tables import read_table

# Clicks before this instant train the baseline; later clicks validate it.
SPLIT_AT = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)

# Columns that break ties between records of one click, after log_time.
_TIE_ORDER = ("log_time DESC NULLS LAST, click_time DESC NULLS LAST, creative_id DESC NULLS LAST, "
              "user_id DESC NULLS LAST, position_id DESC NULLS LAST, connection_type DESC NULLS LAST, "
              "telecom_operator DESC NULLS LAST, label DESC NULLS LAST, conversion_time DESC NULLS LAST")

LATEST_CLICKS_SQL = f"""
SELECT * FROM ad_clicks
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY {_TIE_ORDER}) = 1
"""

APP_CONVERSION_RATES_SQL = f"""
WITH c AS ({LATEST_CLICKS_SQL}),
j AS (SELECT a.app_id, c.label FROM c JOIN ad_catalog a USING (creative_id) WHERE c.label IS NOT NULL)
SELECT app_id, count(*)::BIGINT AS clicks, sum(label)::BIGINT AS conversions,
       sum(label)::DOUBLE / count(*) AS cvr
FROM j GROUP BY app_id
"""

APP_CONVERSION_BASELINE_SQL = f"""
WITH c AS ({LATEST_CLICKS_SQL}),
j AS (SELECT a.app_id, c.label, c.click_time FROM c JOIN ad_catalog a USING (creative_id)
      WHERE c.label IS NOT NULL),
tr AS (SELECT * FROM j WHERE click_time < TIMESTAMPTZ '2026-03-24 00:00:00+00'),
va AS (SELECT * FROM j WHERE click_time >= TIMESTAMPTZ '2026-03-24 00:00:00+00'),
g AS (SELECT count(*) AS n, avg(label) AS r FROM tr),
rates AS (SELECT app_id, avg(label) AS r FROM tr WHERE app_id IS NOT NULL GROUP BY app_id),
s AS (SELECT va.label,
             least(greatest(coalesce(rates.r, (SELECT r FROM g)), 1e-15), 1 - 1e-15) AS p
      FROM va LEFT JOIN rates USING (app_id))
SELECT (SELECT n FROM g)::BIGINT AS train_clicks, (SELECT count(*) FROM va)::BIGINT AS valid_clicks,
       (SELECT r FROM g) AS global_rate,
       -avg(label * ln(p) + (1 - label) * ln(1 - p)) AS log_loss
FROM s
"""


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "ad_clicks"), read_table(spark, base, "ad_catalog")


def app_conversion_rates(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, conversions and rate per app over the deduplicated, joined log."""
    clicks, catalog = _inputs(spark, base)
    joined = labelled_clicks(clicks, catalog).select("app_id", "label")
    return fit_rates(joined, "app_id", "label").select("app_id", "clicks", "conversions", "cvr")


def conversion_baseline(clicks: DataFrame, catalog: DataFrame, split_at=SPLIT_AT) -> DataFrame:
    """Score later clicks with their app's earlier conversion rate.

    The log is read, deduplicated and joined once: one keyed aggregate
    gives every app its training clicks and conversions and its validation
    clicks and conversions (partial aggregation before the shuffle, so a
    hot app costs one row per partition).  The log loss is a sum over apps,
    sum_a [k_a ln p_a + (n_a - k_a) ln(1 - p_a)] over the validation counts
    (n_a, k_a), so everything after that aggregate runs on one row per app,
    materialized in the shared checkpoint folder.  Clicks without a time
    belong to neither side; a null or unseen app takes the global rate.
    """
    joined = labelled_clicks(clicks, catalog).select("app_id", "label", "click_time")
    is_train = F.col("click_time") < F.lit(split_at)
    is_valid = F.col("click_time") >= F.lit(split_at)
    label = F.col("label").cast("long")
    per_app = cut_lineage(joined.groupBy("app_id").agg(
        F.count_if(is_train).alias("train_n"), F.sum(F.when(is_train, label)).alias("train_k"),
        F.count_if(is_valid).alias("valid_n"), F.sum(F.when(is_valid, label)).alias("valid_k")))
    totals = per_app.agg(F.sum("train_n").alias("n"), F.sum("train_k").alias("k")).first()
    train_clicks = int(totals["n"] or 0)
    if train_clicks == 0:
        raise ValueError("no training clicks before the split")
    global_rate = float(totals["k"]) / train_clicks
    own = F.when(F.col("app_id").isNotNull() & (F.col("train_n") > 0), F.col("train_k") / F.col("train_n"))
    p = clip(F.coalesce(own, F.lit(global_rate)), LOG_LOSS_EPS, 1.0 - LOG_LOSS_EPS)
    k = F.coalesce(F.col("valid_k"), F.lit(0)).cast("double")
    n = F.col("valid_n").cast("double")
    result = per_app.agg(F.sum("valid_n").alias("valid_clicks"),
                         F.sum(k * F.log(p) + (n - k) * F.log(F.lit(1.0) - p)).alias("_ll"))
    return result.select(
        F.lit(train_clicks).cast("bigint").alias("train_clicks"),
        F.col("valid_clicks").cast("bigint").alias("valid_clicks"),
        F.lit(global_rate).cast("double").alias("global_rate"),
        F.when(F.coalesce(F.col("valid_clicks"), F.lit(0)) == 0,
               F.raise_error(F.lit("no validation clicks after the split")))
         .otherwise(-F.col("_ll") / F.col("valid_clicks")).cast("double").alias("log_loss"))


def app_conversion_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Validation log loss of the per-app historical conversion rate."""
    clicks, catalog = _inputs(spark, base)
    return conversion_baseline(clicks, catalog)


def approx_distinct_users(joined: DataFrame, key: str = "app_id", user: str = "user_id",
                          rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct users per key by HyperLogLog++, exact for small keys.

    The sketch aggregate combines per partition, so a key holding a third of
    all clicks sends one sketch per partition.  Keys whose estimate is below
    ``exact_below`` are recounted exactly from their own rows only (grouped
    by key and user, which again combines before the shuffle).
    """
    approx = joined.groupBy(key).agg(F.approx_count_distinct(user, rsd).alias("_approx"))
    approx = cut_lineage(approx)
    small = approx.filter(F.col("_approx") < exact_below).select(F.col(key).alias("_k"))
    small_rows = joined.join(broadcast_if_small(small), joined[key].eqNullSafe(F.col("_k")), "left_semi")
    exact = (small_rows.groupBy(key, user).agg(F.count(F.lit(1)).alias("_c"))
             .groupBy(key).agg(F.count(F.lit(1)).alias("_exact")))
    out = approx.join(exact.withColumnRenamed(key, "_k2"), approx[key].eqNullSafe(F.col("_k2")), "left")
    return out.select(F.col(key), F.coalesce("_exact", "_approx").cast("bigint").alias("approx_users"))


def approx_app_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct clicking users per app (every record counts)."""
    clicks, catalog = _inputs(spark, base)
    joined = clicks.select("creative_id", "user_id").join(
        broadcast_if_small(catalog.select("creative_id", "app_id")), "creative_id", "inner")
    return approx_distinct_users(joined).select("app_id", "approx_users")


def ingest_clicks(clicks: DataFrame, catalog: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean click table and the quarantine; return their paths.

    A record is bad when its creative is unknown, its label is not null, 0
    or 1, or it converted before it was clicked.  Good records keep one row
    per click_id (latest log_time, then the remaining columns), gain app_id,
    click_date and a late flag, and are written partitioned by click_date.
    Both outputs are overwritten as a whole through Spark's job commit, so
    a rerun or a restart after a stop leaves exactly one copy of each click.
    """
    cat = broadcast_if_small(catalog.select("creative_id", "app_id", F.lit(True).alias("_known")))
    tagged = clicks.join(cat, "creative_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), F.lit("unknown_creative"))
         .when(F.col("label").isNotNull() & ~F.col("label").isin(0, 1), F.lit("bad_label"))
         .when(F.col("conversion_time") < F.col("click_time"), F.lit("conversion_before_click")))
    quarantine_path = os.path.join(out_dir, "quarantine")
    clean_path = os.path.join(out_dir, "clean")
    (tagged.filter(F.col("reason").isNotNull())
     .select(*clicks.columns, "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    good = tagged.filter(F.col("reason").isNull()).select(*clicks.columns, "app_id")
    clean = latest_clicks(good).select(
        "click_id", "click_time", "log_time", "creative_id", "app_id", "user_id", "position_id",
        "connection_type", "telecom_operator", "label", "conversion_time",
        F.to_date("click_time").alias("click_date"),
        (F.col("log_time") > F.col("click_time") + F.expr("INTERVAL 1 HOUR")).alias("late"))
    # No repartition by day: a day is a thirtieth of the log and would land
    # in one task.  Each task sorts its rows by day and writes one file per day.
    (clean.sortWithinPartitions("click_date")
     .write.mode("overwrite").partitionBy("click_date").parquet(clean_path))
    return clean_path, quarantine_path


def click_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean, deduplicated clicks with their app, read back from the written table."""
    clicks, catalog = _inputs(spark, base)
    out_dir = job_path(spark, "click_log_ingest", data_version(spark, base))
    clean_path, _ = ingest_clicks(clicks, catalog, out_dir)
    return spark.read.parquet(clean_path).select(
        "click_id", "click_time", "log_time", "creative_id", "app_id", "user_id", "position_id",
        "connection_type", "telecom_operator", "label", "conversion_time",
        F.col("click_date").cast("date").alias("click_date"), "late")


# Categorical inputs of the click model; the hour of the click is derived.
CLICK_FEATURES = ("creative_id", "ad_id", "campaign_id", "advertiser_id", "app_id", "app_platform",
                  "position_id", "connection_type", "telecom_operator", "click_hour")


def hash_width(features: DataFrame, slots: int = 8) -> int:
    """A power of two with at least ``slots`` places for each distinct category, so that few categories meet."""
    distinct = features.agg(*(F.approx_count_distinct(f"{c}_cat") for c in CLICK_FEATURES)).first()
    return 1 << max(slots * sum(distinct) - 1, 1).bit_length()


def fit_click_model(train: DataFrame, reg: float = 1e-4, max_iter: int = 50):
    """Logistic regression over hashed one-hot categorical features.

    Each feature value (null included, as its own category) is hashed into
    one sparse vector, whose width follows the number of categories; MLlib
    fits with distributed L-BFGS, one pass over the data per iteration.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher

    features = click_features(train)
    hasher = FeatureHasher(inputCols=[f"{c}_cat" for c in CLICK_FEATURES], outputCol="features",
                           numFeatures=hash_width(features))
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=reg,
                            elasticNetParam=0.0, maxIter=max_iter, standardization=False)
    return Pipeline(stages=[hasher, lr]).fit(features)


def click_features(df: DataFrame) -> DataFrame:
    """Categorical feature columns as strings, null as the token ``null``."""
    with_hour = df.withColumn("click_hour", F.hour("click_time"))
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(f"{c}_cat") for c in CLICK_FEATURES]
    return with_hour.select("*", *cats).withColumn("label_d", F.col("label").cast("double"))


def conversion_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Per validation click: its label and the model's conversion probability.

    The fitted model and the validation log loss are saved under the
    job's folder in the shared checkpoint location.
    """
    from pyspark.ml.functions import vector_to_array

    clicks, catalog = _inputs(spark, base)
    joined = labelled_clicks(clicks, catalog)
    is_train = F.col("click_time") < F.lit(SPLIT_AT)
    model = fit_click_model(joined.filter(is_train))
    out_dir = job_path(spark, "conversion_logistic_regression", data_version(spark, base))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    scored = (model.transform(click_features(joined.filter(~is_train)))
              .select("click_id", "label",
                      F.get(vector_to_array("probability"), 1).alias("p_convert")))
    report = scored.agg(F.count(F.lit(1)).alias("n"),
                        F.avg(log_loss_expr(F.col("label"), F.col("p_convert"))).alias("log_loss"))
    report.write.mode("overwrite").json(os.path.join(out_dir, "validation_log_loss"))
    return scored
