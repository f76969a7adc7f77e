"""Readers for the input tables, with declared schemas.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  Reading with
a declared schema keeps a job's types stable when a file's writer changes,
and the scans stay lazy so Catalyst pushes filters and column pruning into
them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import is_folder

# Declared schemas of the input tables.
SCHEMAS: dict[str, T.StructType] = {
    "ad_clicks": T.StructType([
        T.StructField("click_id", T.LongType()),
        T.StructField("click_time", T.TimestampType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("creative_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("position_id", T.LongType()),
        T.StructField("connection_type", T.IntegerType()),
        T.StructField("telecom_operator", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("conversion_time", T.TimestampType()),
    ]),
    "ad_catalog": T.StructType([
        T.StructField("creative_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("app_platform", T.IntegerType()),
    ]),
    "movie_ratings": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("movie", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "playlist_lines": T.StructType([
        T.StructField("playlist_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "news_titles": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
    ]),
    "corpus_sentences": T.StructType([
        T.StructField("sent_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "cloze_passages": T.StructType([
        T.StructField("passage_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "cloze_options": T.StructType([
        T.StructField("passage_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "cloze_keys": T.StructType([
        T.StructField("passage_id", T.LongType()),
        T.StructField("answers", T.StringType()),
    ]),
    "digit_images": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A table stored as a folder is streamed file by file as files arrive; a
    table stored as one file is picked out of ``base`` by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
