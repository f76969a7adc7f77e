"""Cleaning a document table for training: language, lines, near copies, benchmarks, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.bpe import encode_documents
from tessera.llm.decontaminate import remove_passages
from tessera.llm.language_id import identify
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.near_dedup import drop_near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language that the labelled documents have; ``lang`` stays as it was given."""
    found = identify(docs.select(F.struct("*").alias("row"), "text"), docs.select("doc_id", "text", "lang"))
    return found.filter("not rejected").select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that five or more of them share; ``n_chars`` counts what is left."""
    rows = drop_shared_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.char_length("text").cast("long"))
    return rows.select(F.when(F.col("n_dropped") > 0, row).otherwise(F.col("row")).alias("row")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 0.8 alike."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return remove_passages(docs, tables.read(spark, base, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers, and their number."""
    return encode_documents(docs, decoded=False).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = tables.read(spark, base, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, base), f"corpus-{name}")
    return docs
