"""Labelled news-title jobs: cleaning, dataset preparation and encoder inputs.

Titles are cleaned and split into characters, characters and labels are
indexed by first appearance, titles are encoded as 20 ids, and rows are
split into train, validation and test by a seeded hash.  The dataset is
written partitioned by split together with its two dictionaries, so every
model reads the same encoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import char_tokens, clean_title, space_tokens, strip_ascii_space
from tessera.operators.textprep import (build_vocabulary, encode_tokens, encoder_inputs, index_labels,
                                        split_counts)
from tessera.session import cut_lineage, data_version, fit_path, is_finished, job_path
from tessera.sources.tables import read_table

SEQ_LEN = 20

# ----------------------------------------------------------------------- SQL

_CLEAN_EXPR = r"""
array_to_string(regexp_extract_all(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    replace(title, '&amp;quot;', ''), '\x{200B}', '', 'g'), '[ \t\n\r\f\v]', '', 'g'), '[0-9]', '', 'g'),
    '[\x{3001}-\x{3004}\x{3008}-\x{3011}\x{3014}-\x{301F}\x{3030}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}\x{2013}\x{2014}\x{2018}-\x{201F}\x{2026}]', '', 'g'),
    '[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~]', '', 'g'),
  '(?s).'), ' ')
"""

TITLE_CLEAN_TOKENIZE_SQL = f"""
SELECT line_no, regexp_replace(label, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS label,
       {_CLEAN_EXPR} AS tokens
FROM news_titles WHERE title IS NOT NULL
"""

TEXT_DATASET_PREPARATION_SQL = f"""
WITH c AS ({TITLE_CLEAN_TOKENIZE_SQL}),
t AS (SELECT line_no, label, string_split(tokens, ' ') AS toks FROM c),
ex AS (SELECT line_no, toks[i] AS token, i AS pos FROM t, LATERAL generate_series(1, len(toks)) g(i)),
firsts AS (SELECT token, line_no, pos FROM ex
           WHERE token NOT IN ('PAD','UNK','CLS','SEP','unused1','unused2','unused3','unused4','unused5')
           QUALIFY row_number() OVER (PARTITION BY token ORDER BY line_no, pos) = 1),
vocab AS (SELECT token, (row_number() OVER (ORDER BY line_no, pos, token) + 8)::INTEGER AS id FROM firsts
          UNION ALL SELECT * FROM (VALUES ('PAD', 0), ('UNK', 1), ('CLS', 2), ('SEP', 3), ('unused1', 4),
                                          ('unused2', 5), ('unused3', 6), ('unused4', 7), ('unused5', 8)) v(token, id)),
labels AS (SELECT label, (row_number() OVER (ORDER BY f, label) - 1)::INTEGER AS label_id
           FROM (SELECT label, min(line_no) AS f FROM c GROUP BY label)),
enc AS (SELECT ex.line_no, list(coalesce(vocab.id, 1) ORDER BY ex.pos) AS ids
        FROM ex LEFT JOIN vocab USING (token) WHERE ex.pos <= {SEQ_LEN} GROUP BY ex.line_no),
n AS (SELECT count(*) AS n FROM c),
ord AS (SELECT line_no, row_number() OVER (ORDER BY ('0x' || substr(md5('10000:' || line_no), 1, 15))::BIGINT, line_no) - 1 AS p
        FROM c)
SELECT c.line_no, list_resize(enc.ids, {SEQ_LEN}, 0)::INTEGER[] AS ids, labels.label_id,
       CASE WHEN ord.p >= (SELECT n FROM n) - (SELECT n FROM n) // 10 THEN 'test'
            WHEN ord.p >= (SELECT n FROM n) - 2 * ((SELECT n FROM n) // 10) THEN 'valid' ELSE 'train' END AS split
FROM c JOIN enc USING (line_no) JOIN labels USING (label) JOIN ord USING (line_no)
"""

TEXT_DATASET_PROFILE_SQL = f"""
WITH d AS ({TEXT_DATASET_PREPARATION_SQL}),
c AS ({TITLE_CLEAN_TOKENIZE_SQL}),
v AS (SELECT count(DISTINCT tok) AS k FROM (
        SELECT unnest(string_split(tokens, ' ')) AS tok FROM c
        UNION ALL SELECT unnest(['PAD','UNK','CLS','SEP','unused1','unused2','unused3','unused4','unused5'])))
SELECT s.split, coalesce(cnt.rows, 0)::BIGINT AS rows, (SELECT k FROM v)::BIGINT AS vocab_size,
       (SELECT count(DISTINCT label) FROM c)::BIGINT AS n_labels
FROM (VALUES ('train'), ('valid'), ('test')) s(split)
LEFT JOIN (SELECT split, count(*) AS rows FROM d GROUP BY split) cnt USING (split)
"""

TRANSFORMER_INPUTS_SQL = f"""
WITH d AS ({TEXT_DATASET_PREPARATION_SQL}),
x AS (SELECT line_no, [2] || ids[1:{SEQ_LEN - 1}] AS input_ids, label_id, split FROM d)
SELECT line_no, input_ids::INTEGER[] AS input_ids,
       list_transform(generate_series(1, {SEQ_LEN}),
                      lambda i: CASE WHEN list_position(input_ids, 0) IS NULL OR i < list_position(input_ids, 0)
                                THEN 1 ELSE 0 END)::INTEGER[] AS mask,
       list_resize([]::INTEGER[], {SEQ_LEN}, 1)::INTEGER[] AS segments, label_id, split
FROM x
"""


# ---------------------------------------------------------------------- jobs

def clean_titles(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)``: accepted rows as ``(line_no, label, tokens)``."""
    rejects = titles.filter(F.col("title").isNull()).withColumn("reason", F.lit("missing title"))
    accepted = titles.filter(F.col("title").isNotNull()).select(
        "line_no", strip_ascii_space(F.col("label")).alias("label"),
        char_tokens(clean_title(F.col("title"))).alias("tokens"))
    return accepted, rejects


def title_clean_tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, character-tokenized titles; writes the rejects and a label<TAB>tokens file."""
    accepted, rejects = clean_titles(read_table(spark, base, "news_titles"))
    out = job_path(spark, "title_clean_tokenize", data_version(spark, base))
    rejects.write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    accepted.select(F.concat_ws("\t", "label", "tokens")).write.mode("overwrite").text(os.path.join(out, "text"))
    return accepted


class TextDataset:
    """Encoded rows with their vocabulary and label dictionaries."""

    def __init__(self, rows: DataFrame, vocab: DataFrame, labels: DataFrame):
        self.rows, self.vocab, self.labels = rows, vocab, labels

    def save(self, path: str) -> None:
        self.rows.write.mode("overwrite").partitionBy("split").parquet(os.path.join(path, "rows"))
        self.vocab.write.mode("overwrite").parquet(os.path.join(path, "vocab"))
        self.labels.write.mode("overwrite").parquet(os.path.join(path, "labels"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextDataset":
        rows = spark.read.parquet(os.path.join(path, "rows"))
        return cls(rows.select("line_no", "ids", "label_id", "split"),
                   spark.read.parquet(os.path.join(path, "vocab")),
                   spark.read.parquet(os.path.join(path, "labels")))


def prepare_dataset(accepted: DataFrame, n_valid: int | None = None, n_test: int | None = None,
                    length: int = SEQ_LEN) -> TextDataset:
    """Index, encode and split cleaned titles.

    The token lists feed the vocabulary, the label index, the encoding and
    the split, so they are stored once; so are the two dictionaries, which
    every encoded row is joined against.
    """
    toks = cut_lineage(accepted.select("line_no", "label", space_tokens(F.col("tokens")).alias("toks")))
    vocab = cut_lineage(build_vocabulary(toks, "toks", "line_no"))
    labels = cut_lineage(index_labels(toks, "label", "line_no"))
    enc = encode_tokens(toks, "line_no", "toks", vocab, length)
    rows = (toks.select("line_no", "label").join(enc, "line_no")
            .join(labels.withColumnRenamed("id", "label_id"), "label"))
    rows = split_counts(rows, "line_no", n_valid, n_test).select("line_no", "ids", "label_id", "split")
    return TextDataset(rows, vocab, labels)


def dataset_path(spark: SparkSession, base: str) -> str:
    return fit_path(spark, "text_dataset", base)


def build_text_dataset(spark: SparkSession, base: str) -> TextDataset:
    """The encoded title dataset as stored; it is prepared once for the same tables."""
    path = dataset_path(spark, base)
    if not is_finished(spark, os.path.join(path, "labels")):  # the last table that is written
        accepted, _ = clean_titles(read_table(spark, base, "news_titles"))
        prepare_dataset(accepted).save(path)
    return TextDataset.load(spark, path)


def text_dataset_preparation(spark: SparkSession, base: str) -> DataFrame:
    """Encoded titles with their split, as written with the dictionaries."""
    return build_text_dataset(spark, base).rows


def text_dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split, vocabulary size and label count of the stored dataset."""
    ds = build_text_dataset(spark, base)
    spark_splits = spark.createDataFrame([("train",), ("valid",), ("test",)], "split string")
    counts = ds.rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    vocab_size, n_labels = ds.vocab.count(), ds.labels.count()
    return (spark_splits.join(counts, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.lit(vocab_size).cast("bigint").alias("vocab_size"),
                    F.lit(n_labels).cast("bigint").alias("n_labels")))


def transformer_inputs(spark: SparkSession, base: str, mask_before_shift: bool = False) -> DataFrame:
    """CLS-prefixed ids, attention mask and segment ids of every encoded title."""
    rows = build_text_dataset(spark, base).rows
    input_ids, mask, segments = encoder_inputs(F.col("ids"), SEQ_LEN, mask_before_shift=mask_before_shift)
    return rows.select("line_no", input_ids.alias("input_ids"), mask.alias("mask"),
                       segments.alias("segments"), "label_id", "split")
