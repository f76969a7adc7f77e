import time
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.numeric import unit
from tessera.plans import dense
from tests.oracle import duck_rows


def test_fits_recover_exact_polynomials(spark):
    xs = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 3.0]
    line = spark.createDataFrame([(x, 2.0 * x - 1.0) for x in xs], "x double, y double")
    r = dense.line_fit(line).first()
    assert (r["n"], r["w"], r["b"]) == (7, pytest.approx(2.0), pytest.approx(-1.0))
    assert r["mse"] == pytest.approx(0.0, abs=1e-18)
    cubic = spark.createDataFrame([(x, 0.5 * x ** 3 - x ** 2 + 4.0) for x in xs], "x double, y double")
    c = dense.cubic_fit(cubic).first()
    assert [c["b"], c["w1"], c["w2"], c["w3"]] == pytest.approx([4.0, 0.0, -1.0, 0.5], abs=1e-9)


def test_cubic_fit_needs_four_x_values(spark):
    pts = spark.createDataFrame([(0.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 3.0)], "x double, y double")
    with pytest.raises(ValueError):
        dense.fit_polynomial(pts, 3)


def test_softmax_beats_majority(spark, mid_dir):
    scored = dense.softmax_digit_classifier(spark, mid_dir).collect()
    _, labels = duck_rows("SELECT label FROM digit_images WHERE image_id % 7 <> 0", mid_dir)
    majority = Counter(l[0] for l in labels).most_common(1)[0][1] / len(labels)
    acc = np.mean([r["label"] == r["predicted"] for r in scored])
    assert acc > majority


def _recall(vectors, found, queries=200):
    """Share of the exact ten neighbours of evenly spaced songs that ``found`` has; each song must have ten."""
    names = np.array([r["song_id"] for r in vectors])
    x = np.array([r["vector"] for r in vectors], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = found.groupby("query_song_id")["song_id"].agg(set)
    assert len(got) == len(names) and (got.map(len) == 10).all()
    shares = []
    for i in range(0, len(names), max(1, len(names) // queries)):
        near = x @ x[i]
        near[i] = -np.inf
        shares.append(len(got[names[i]] & set(names[np.argsort(-near)[:10]])) / 10)
    return np.mean(shares)


def test_unit_vectors_take_time_in_proportion_to_their_length(spark):
    row = spark.range(1).select(F.array_repeat(F.lit(2.0), 40_000).alias("v")).select(unit(F.col("v")).alias("u"))
    start = time.monotonic()
    found = row.first()["u"]
    assert found == pytest.approx([1 / 200] * 40_000) and time.monotonic() - start < 20
    assert spark.sql("SELECT array(0f, 0f) AS v").select(unit(F.col("v"))).first()[0] == [0.0, 0.0]
