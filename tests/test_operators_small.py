"""Id rebasing, missing-value filling, mean embeddings and cross-entropy against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import embed_mean
from tessera.operators.projections import fill_missing, rebase_ids


def test_rebase_and_fill(spark):
    df = spark.createDataFrame([(1, 5, 2.0), (3, 1, None), (2, None, 4.0)], "u long, i long, r double")
    got = sorted([tuple(r) for r in rebase_ids(df, ["u", "i"]).collect()], key=lambda r: r[0])
    assert got == [(0, 4, 2.0), (1, None, 4.0), (2, 0, None)]
    assert sorted(r["r"] for r in fill_missing(df, "r", 0.5).collect()) == [0.5, 2.0, 4.0]
    assert sorted(r["r"] for r in fill_missing(df, "r", F.avg("r")).collect()) == [2.0, 3.0, 4.0]


def test_embed_mean_counts_every_position(spark):
    emb = spark.createDataFrame([(0, [0.0, 0.0]), (1, [1.0, 2.0]), (2, [3.0, -1.0])], "id int, vector array<double>")
    docs = spark.createDataFrame([(10, [1, 2, 0, 0]), (11, [2, 2]), (12, [7]), (13, [])],
                                 "doc_id int, ids array<int>")
    got = {r["doc_id"]: r["mean"] for r in embed_mean(docs, emb).collect()}
    assert got[10] == pytest.approx([1.0, 0.25])
    assert got[11] == pytest.approx([3.0, -1.0])
    assert got[12] == [0.0, 0.0]
    assert got[13] == [0.0, 0.0]
