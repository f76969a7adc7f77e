"""ARPA text files for n-gram models.

The file is written by Spark as ordered part files: the header lines, then
one section per order, then the end marker.  The parts, concatenated in
name order, form the ARPA file, so a large model is written by many tasks.
Values are written with Spark's shortest round-trip decimal form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_arpa(model, path: str) -> None:
    """Write ``model`` (an ``NgramModel``) as ARPA text under ``path``."""
    t = model.table
    order = model.order
    spark = t.sparkSession
    counts = t.groupBy("n").agg(F.count(F.lit(1)).alias("c"))
    header = counts.select(F.lit(0).alias("_sec"), F.col("n").alias("_sub"), F.lit("").alias("_k"),
                           F.format_string("ngram %d=%d", F.col("n"), F.col("c")).alias("value"))
    fixed = spark.createDataFrame(
        [(0, -1, "", "\\data\\")]
        + [(n, -1, "", f"\\{n}-grams:") for n in range(1, order + 1)]
        + [(n, 10**9, "", "") for n in range(0, order + 1)]
        + [(order + 1, 0, "", "\\end\\")],
        "_sec int, _sub int, _k string, value string")
    bo = F.when(F.col("n") < order, F.concat(F.lit("\t"), F.col("log10_backoff").cast("string"))).otherwise(F.lit(""))
    body = t.select(F.col("n").alias("_sec"), F.lit(0).alias("_sub"), F.col("ngram").alias("_k"),
                    F.concat(F.col("log10_p").cast("string"), F.lit("\t"), F.col("ngram"), bo).alias("value"))
    lines = header.unionByName(fixed).unionByName(body)
    lines.orderBy("_sec", "_sub", "_k").select("value").write.mode("overwrite").text(path)


def read_arpa(spark: SparkSession, path: str) -> DataFrame:
    """``(n, ngram, log10_p, log10_backoff)`` from an ARPA file or folder of parts.

    An entry's order is its n-gram's token count; a missing backoff is null.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t")
    entries = lines.filter(F.col("value").contains("\t")).select(
        F.element_at(parts, 2).alias("ngram"),
        F.element_at(parts, 1).cast("double").alias("log10_p"),
        F.when(F.size(parts) >= 3, F.element_at(parts, 3)).cast("double").alias("log10_backoff"))
    return entries.select((F.size(F.split("ngram", " "))).cast("int").alias("n"), "ngram", "log10_p", "log10_backoff")
