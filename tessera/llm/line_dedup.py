"""Remove lines that many documents share.

Lines are compared by a key: the line without ASCII white space at its ends
and with A-Z lower-cased.  A key of at least ``min_chars`` code points found in
at least ``min_docs`` documents stays only in the document with the largest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tables


def line_keys(text: str, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Position and hashed key of each line that is long enough to compare."""
    for position, line in enumerate(text.encode().lower().split(b"\n")):
        line = line.strip(b"\t\n\x0b\x0c\r ")
        if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
            yield position, hashlib.blake2b(line, digest_size=16).digest()


def _long_lines(min_chars: int):
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.binary()]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, digest, position, key)
                    for doc_id, digest, text in zip(*(c.to_pylist() for c in batch.columns)) if text
                    for position, key in line_keys(text, min_chars)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "digest", "position", "key"])

    return explode


def _without(text: pd.Series, positions: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, dropped in zip(text, positions):
        lines = (whole or "").split("\n")
        gone = set() if dropped is None else set(dropped)
        kept = whole if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        rows.append((kept, len(lines), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through, and columns
    named ``n_lines`` or ``n_dropped`` are replaced.  Null and empty texts count
    one empty line and stay as they are.  Rows that repeat a ``doc_id`` are one
    document when documents are counted; rows without an id are not counted and
    hold no last copy.
    """
    digest = F.unhex(F.md5("text"))
    lines = tables.store(
        docs.select(F.col("doc_id").cast("long"), digest.alias("digest"), "text")
        .mapInArrow(_long_lines(min_chars), "doc_id long, digest binary, position int, key binary"), "lines")
    shared = (lines.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
              .filter(F.col("docs") >= min_docs).select("key", "keeper"))
    # Rows of one id may differ in text, so positions belong to an id and a text.
    dropped = (lines.join(shared, "key").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("digest").alias("_digest"))
               .agg(F.collect_set("position").alias("_positions")))
    without = F.pandas_udf(_without, "text string, n_lines long, n_dropped long")
    whole = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"),
                        digest.alias("_digest"))
    cut = (whole.join(dropped, ["_id", "_digest"], "left")
           .select("_row", without("_row.text", "_positions").alias("_cut")))
    row = F.col("_row")
    for name in ("text", "n_lines", "n_dropped"):
        row = row.withField(name, F.col(f"_cut.{name}"))
    return cut.select(row.alias("_row")).select("_row.*")


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Lines kept and dropped for each document, with a digest of the text that stays."""
    docs = drop_shared_lines(tables.read(spark, base, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
