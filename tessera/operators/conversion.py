"""Conversion-rate building blocks over a click log and an ad dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import enrich
from tessera.operators.ordering import latest_per_key

CLICK_KEY = "click_id"


def latest_clicks(clicks: DataFrame) -> DataFrame:
    """One record per click_id: the largest log_time, then the greatest of
    the remaining columns in table order, nulls lowest.

    Retransmitted copies collapse, and a click re-sent with its conversion
    replaces the earlier record.
    """
    return latest_per_key(clicks, [CLICK_KEY], ["log_time"])


def labelled_clicks(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicated clicks with a known label, joined to their ad.

    Clicks whose creative is not in the catalog drop out.
    """
    latest = latest_clicks(clicks).filter(F.col("label").isNotNull())
    return enrich(latest, catalog, "creative_id", "inner")


def fit_rates(df: DataFrame, key: str = "app_id", label: str = "label") -> DataFrame:
    """Per ``key``: clicks, conversions and the unsmoothed rate.

    Nulls in ``key`` form one group.  Partial aggregation runs before the
    shuffle, so a hot key costs one small row per partition.
    """
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_if(F.col(label) == 1).alias("conversions"))
            .withColumn("cvr", F.col("conversions") / F.col("clicks")))


def apply_rates(df: DataFrame, rates: DataFrame, key: str, fallback: Column,
                out: str = "p") -> DataFrame:
    """Attach each row's key rate, or ``fallback`` for a null or unseen key.

    ``rates`` is an aggregate with one row per key.  No hint is given:
    adaptive execution measures the materialized rates and switches to a
    broadcast join when they are small, and keeps the shuffle join otherwise.
    """
    r = rates.filter(F.col(key).isNotNull()).select(key, F.col("cvr").alias("_rate"))
    return (df.join(r, key, "left")
            .withColumn(out, F.coalesce(F.col("_rate"), fallback))
            .drop("_rate"))
