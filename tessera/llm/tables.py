"""Reading the text tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base``, which any Spark file system may hold."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder name under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/tessera/{job}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this block when the query ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder in shared storage that goes, with what was written to it, when the block ends."""
    folder = new_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, in ``folder`` if one is given, and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = f"{folder}/{job}" if folder else new_folder(spark, job)
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text modulo ``divisor``: a repeatable split of the rows."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor
