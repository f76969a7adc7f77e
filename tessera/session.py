"""Session settings and shared storage locations.

Jobs that write (ingested tables, model checkpoints, exported files) place
their output under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  A session without a shared folder is an
error on a cluster; a local one, where all tasks run on this machine, gets a new
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a session for these jobs should carry.  Adaptive execution
# re-plans joins and coalesces partitions at runtime; skew-join splitting
# guards against the hot creatives, users and titles in the data.  Stream
# state (one entry per click or rating key) lives in RocksDB on executor
# disk rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "tessera",
                  driver_memory: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="tessera-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable output folder for ``job`` under the shared checkpoint folder.

    The same job with the same parts always maps to the same folder, so a
    rerun overwrites its own output instead of adding a second copy.
    """
    tag = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:12] if parts else "default"
    return os.path.join(checkpoint_root(spark), "tessera", job, tag)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder in shared storage that goes, with what was written to it, when the block ends."""
    folder = f"{checkpoint_root(spark)}/tessera/{job}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        system, where = _file_system(spark, folder)
        system.delete(where, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system that Spark reads, is a folder."""
    system, where = _file_system(spark, path)
    return bool(system.exists(where) and system.getFileStatus(where).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to the table folder ``path``; failures to look are errors."""
    system, where = _file_system(spark, path)
    return bool(system.exists(where)) and any(
        f.getPath().getName()[0] not in "._" for f in system.listStatus(where))


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a job has written the whole table folder ``path``."""
    system, where = _file_system(spark, os.path.join(path, "_SUCCESS"))
    return bool(system.exists(where))


def data_version(spark: SparkSession, base: str) -> str:
    """The folder of tables and the size and time of each, so that new data gets new job output."""
    system, where = _file_system(spark, base)
    tables = []
    for f in system.listStatus(where):
        size = system.getContentSummary(f.getPath())
        tables.append(f"{f.getPath()} {size.getLength()} {size.getFileCount()} {f.getModificationTime()}")
    return "\n".join([str(where), *sorted(tables)])


# Raised when fits come to mean something else, so that no job goes on from what older code saved.
FIT_VERSION = 4


def fit_path(spark: SparkSession, job: str, base: str, **settings) -> str:
    """The folder of a fitted model, named by the tables, the settings and the version of the code.

    A rerun finds the fit of its own settings and can go on from it; the
    number of passes is no setting, as a fit is saved after each.
    """
    return job_path(spark, job, data_version(spark, base), f"{FIT_VERSION} {sorted(settings.items())}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Iterative fits call this every round so plans stay small and a lost
    executor recomputes from the last round, not from the first scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
