import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.conversion import apply_rates, fit_rates
from tessera.plans import conversion as conv
from tests.oracle import assert_same, duck_rows


def test_rates_and_fallback_small_case(spark):
    train = spark.createDataFrame([("a", 1), ("a", 0), ("b", 0), ("b", 0)], "app string, label int")
    rates = fit_rates(train, "app", "label")
    score = spark.createDataFrame([("a",), ("b",), ("c",)], "app string")
    got = {r["app"]: r["p"] for r in apply_rates(score, rates, "app", F.lit(0.25)).collect()}
    assert got == {"a": 0.5, "b": 0.0, "c": 0.25}


def test_app_conversion_rates_matches_sql(spark, mid_dir):
    assert_same(conv.app_conversion_rates(spark, mid_dir), conv.APP_CONVERSION_RATES_SQL, mid_dir)


def test_app_conversion_baseline_matches_sql(spark, mid_dir):
    assert_same(conv.app_conversion_baseline(spark, mid_dir), conv.APP_CONVERSION_BASELINE_SQL, mid_dir)


def test_rates_on_odd_rows(spark, odd_dir):
    assert_same(conv.app_conversion_rates(spark, odd_dir), conv.APP_CONVERSION_RATES_SQL, odd_dir)


def test_approx_distinct_users_within_error(spark, mid_dir):
    got = {r["app_id"]: r["approx_users"] for r in conv.approx_app_distinct_users(spark, mid_dir).collect()}
    _, exact = duck_rows("""SELECT a.app_id, count(DISTINCT c.user_id) FROM ad_clicks c
                            JOIN ad_catalog a USING (creative_id) GROUP BY a.app_id""", mid_dir)
    exact = dict(exact)
    assert set(got) == set(exact)
    within = 0
    for k, n in exact.items():
        err = abs(got[k] - n) / n
        assert err <= 0.10
        if n < 100:
            assert got[k] == n
        within += err <= 0.05
    assert within >= 0.95 * len(exact)


def test_click_log_ingest_is_idempotent(spark, small_dir):
    first = conv.click_log_ingest(spark, small_dir)
    rows1 = sorted(r["click_id"] for r in first.collect())
    assert len(rows1) == len(set(rows1))
    again = sorted(r["click_id"] for r in conv.click_log_ingest(spark, small_dir).collect())
    assert rows1 == again
    _, n = duck_rows("""SELECT count(DISTINCT click_id) FROM ad_clicks c JOIN ad_catalog a USING (creative_id)
                        WHERE (label IS NULL OR label IN (0, 1))
                          AND (conversion_time IS NULL OR conversion_time >= click_time)""", small_dir)
    assert len(rows1) == n[0][0]


def test_click_model_beats_the_mean(spark, mid_dir):
    rows = conv.conversion_logistic_regression(spark, mid_dir).select("label", "p_convert").toPandas()
    mean = rows["label"].mean()
    loss = -(rows["label"] * np.log(rows["p_convert"]) + (1 - rows["label"]) * np.log(1 - rows["p_convert"])).mean()
    assert loss < -(mean * np.log(mean) + (1 - mean) * np.log(1 - mean))
