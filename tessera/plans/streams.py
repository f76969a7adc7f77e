"""Streaming jobs: live app conversion rates, rating upserts and title labelling.

Each job runs its stream over everything available (``availableNow``) with
a checkpoint under the job's folder, so rerunning resumes where the last
run stopped; the returned DataFrame is the job's current result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.classify import char_bag_path, fit_char_bag
from tessera.plans.text import dataset_path
from tessera.session import job_path
from tessera.streaming.clicks import run_app_rates_stream
from tessera.streaming.ratings import run_rating_upserts
from tessera.streaming.titles import run_title_stream

# The current table the rating stream converges to, stated in SQL.
RATING_STREAM_UPSERT_SQL = """
SELECT user_id, movie, rating, rated_at, line_no FROM movie_ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie ORDER BY rated_at DESC NULLS LAST, line_no DESC) = 1
"""


def click_stream_app_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per-app clicks, conversions and rate after streaming the whole click log."""
    return run_app_rates_stream(spark, base, job_path(spark, "click_stream_app_rates", base.rstrip("/"), "streaming aggregate"))


def rating_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The current ratings table after streaming every rating record."""
    return run_rating_upserts(spark, base, job_path(spark, "rating_stream_upsert", base.rstrip("/")))


def title_stream_classification(spark: SparkSession, base: str) -> DataFrame:
    """Predicted label and probability of every accepted title, scored as it streams in."""
    _, model, _ = fit_char_bag(spark, base)
    params_dir = os.path.join(char_bag_path(spark, base), "params")
    return run_title_stream(spark, base, dataset_path(spark, base), params_dir, model,
                            job_path(spark, "title_stream_classification", base.rstrip("/")))
