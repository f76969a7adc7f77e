"""Readers and writers for the plain-text files the jobs were first run on.

The jobs take the Parquet tables of ``tessera.sources.tables``; these
functions turn the older text layouts into frames of the same columns, so a
team whose data is still in delimited files can feed the same jobs:

* headed CSV tables and headerless rating lines (``user item rating
  [timestamp]`` split by comma, tab or ``::``), alone or as predefined
  train/test fold pairs;
* id/name lists (``id,name`` with exactly two fields, or ``|``-separated
  records whose first two fields are kept);
* label<TAB>text files, playlist lines, one-sentence-per-line corpora and
  the three cloze files (passage, option lines, answer letters);
* CSV and TSV output.

Every reader is a lazy Spark scan; line numbers come from the file order
(file name, then offset in the file), computed without collecting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import global_positions

# Field names a ratings line format may use, and the column each becomes.
RATING_FIELDS = {"user": "user_id", "item": "movie", "rating": "rating", "timestamp": "rated_at"}


def read_csv_table(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """A headed delimited table; types from ``schema`` or inferred."""
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)``: text lines numbered 1.. in file-name, then file order.

    A file's splits sit in scan partitions in offset order, so the pair
    (file, partition) is a bucket that never decreases along the line order
    and ``global_positions`` numbers the lines without one-task sorting.
    """
    raw = spark.read.text(path).select(F.col("_metadata.file_path").alias("_file"),
                                       F.monotonically_increasing_id().alias("_at"), "value")
    bucket = F.struct(F.col("_file"), F.shiftright(F.col("_at"), 33))
    return (global_positions(raw, [F.col("_file"), F.col("_at")], bucket, "line_no")
            .select((F.col("line_no") + 1).cast("long").alias("line_no"), "value"))


def read_ratings(spark: SparkSession, path: str, line_format: str = "user item rating",
                 sep: str = ",") -> DataFrame:
    """Headerless rating lines as ``(user_id, movie, rating[, rated_at])``.

    ``line_format`` names the fields in file order from ``user``, ``item``,
    ``rating`` and ``timestamp`` (seconds since the epoch); ``sep`` may be
    more than one character (``::``).  Lines with a missing or non-numeric
    rating are dropped, like a reader that cannot parse them.
    """
    fields = line_format.split()
    unknown = set(fields) - set(RATING_FIELDS)
    if unknown:
        raise ValueError(f"unknown rating fields: {sorted(unknown)}")
    schema = ", ".join(f"_{f} string" for f in fields)
    raw = spark.read.option("sep", sep).option("header", False).schema(schema).csv(path)
    cols = [F.trim(F.col("_user")).alias("user_id"), F.trim(F.col("_item")).alias("movie"),
            F.col("_rating").try_cast("double").alias("rating")]
    if "timestamp" in fields:
        cols.append(F.timestamp_seconds(F.col("_timestamp").try_cast("long")).alias("rated_at"))
    return raw.select(*cols).filter(F.col("rating").isNotNull())


def as_ratings(df: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """``(user_id, movie, rating)`` from any frame holding those three columns."""
    return df.select(F.col(user).cast("string").alias("user_id"), F.col(item).cast("string").alias("movie"),
                     F.col(rating).cast("double").alias("rating"))


def read_folds(spark: SparkSession, pairs: Sequence[tuple[str, str]], line_format: str = "user item rating",
               sep: str = ",") -> DataFrame:
    """Predefined folds: every (train file, test file) pair as rows tagged ``fold`` and ``role``."""
    parts = []
    for fold, (train, test) in enumerate(pairs):
        for role, path in (("train", train), ("test", test)):
            parts.append(read_ratings(spark, path, line_format, sep)
                         .withColumn("fold", F.lit(fold)).withColumn("role", F.lit(role)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_names(spark: SparkSession, path: str, sep: str = ",", encoding: str = "utf-8",
               exact: bool = True) -> DataFrame:
    """``(id, name)`` from an id/name list.

    With ``exact``, a line is kept only when it splits into exactly two
    fields after trimming (so names holding the separator are skipped);
    otherwise the first two fields of every line are kept.
    """
    # The CSV source serves as a line reader here because it decodes other
    # charsets; NUL never occurs in these files, so each line is one field.
    raw = (spark.read.option("sep", "\u0000").option("header", False).option("encoding", encoding)
           .option("quote", "").schema("value string").csv(path))
    parts = F.split(F.trim(F.col("value")), re.escape(sep))
    rows = raw.select(parts.alias("_p")).filter(F.col("_p").isNotNull())
    rows = rows.filter(F.size("_p") == 2) if exact else rows.filter(F.size("_p") >= 2)
    return rows.select(F.col("_p")[0].alias("id"), F.col("_p")[1].alias("name"))


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, label, title)`` from headerless label<TAB>text lines; missing fields become ``''``."""
    lines = _numbered_lines(spark, path)
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select("line_no", F.coalesce(parts[0], F.lit("")).alias("label"),
                        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"))


def read_playlists(spark: SparkSession, path: str) -> DataFrame:
    """``(playlist_id, line)`` from a playlist file, one playlist per line, numbered in file order.

    ``tessera.plans.songs.parse_playlists`` splits the lines into songs and rejects.
    """
    return _numbered_lines(spark, path).select(F.col("line_no").alias("playlist_id"), F.col("value").alias("line"))


def read_corpus(spark: SparkSession, path: str, split: str = "train") -> DataFrame:
    """``(sent_id, split, text)``: one sentence per line, numbered in file order."""
    return _numbered_lines(spark, path).select(F.col("line_no").alias("sent_id"), F.lit(split).alias("split"),
                                               F.col("value").alias("text"))


def read_cloze(spark: SparkSession, passage: str, options: str, answers: str,
               passage_id: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three cloze files as ``(passages, options, keys)`` tables for one passage.

    The passage file is read whole; the option file keeps one line per
    blank (``line_no`` from 1); the answer file's first line holds one
    letter per blank.
    """
    pid = F.lit(passage_id).cast("long").alias("passage_id")
    passages = spark.read.text(passage, wholetext=True).select(pid, F.col("value").alias("text"))
    opts = _numbered_lines(spark, options).select(pid, F.col("line_no").cast("int"), F.col("value").alias("line"))
    first = _numbered_lines(spark, answers).filter(F.col("line_no") == 1)
    keys = first.select(pid, F.trim(F.col("value")).alias("answers"))
    return passages, opts, keys


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as delimited text part files under ``path`` (CSV by default, TSV with ``sep='\\t'``)."""
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)
