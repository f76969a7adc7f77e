"""Dense models: polynomial curve fits and digit classifiers.

The curve fits are exact least squares over any ``(x, y)`` point table from
one aggregate pass (sums of powers of x), solved on the driver as a small
(degree + 1)-square system.  The softmax classifier is MLlib's multinomial
logistic regression over the digit images.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import data_version, job_path
from tessera.sources.tables import read_table

def fit_polynomial(points: DataFrame, degree: int) -> tuple[int, np.ndarray, float]:
    """Least-squares coefficients ``c[0] + c[1] x + ... + c[degree] x^degree``.

    One pass collects the sums of x^k (k up to 2 * degree) and x^k y; the
    normal equations are (degree+1) x (degree+1).  A second pass gives the
    mean squared residual.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.count_distinct("x").alias("distinct_x")]
    aggs += [F.sum(F.pow("x", k)).alias(f"sx{k}") for k in range(1, 2 * degree + 1)]
    aggs += [F.sum(F.pow("x", k) * F.col("y")).alias(f"sxy{k}") for k in range(0, degree + 1)]
    r = points.agg(*aggs).first()
    n = int(r["n"])
    if r["distinct_x"] < degree + 1:
        raise ValueError(f"x takes {r['distinct_x']} distinct values; a degree-{degree} fit is not unique")
    s = [float(n)] + [float(r[f"sx{k}"]) for k in range(1, 2 * degree + 1)]
    a = np.array([[s[i + j] for j in range(degree + 1)] for i in range(degree + 1)])
    rhs = np.array([float(r[f"sxy{k}"]) for k in range(degree + 1)])
    coef = np.linalg.solve(a, rhs)
    pred = sum(F.lit(float(c)) * F.pow("x", k) for k, c in enumerate(coef))
    mse = float(points.agg(F.avg(F.pow(F.col("y") - pred, 2))).first()[0])
    return n, coef, mse


def line_fit(points: DataFrame) -> DataFrame:
    """One row ``(n, w, b, mse)``: the least-squares line y = w x + b through ``(x, y)`` points."""
    n, c, mse = fit_polynomial(points, 1)
    return points.sparkSession.createDataFrame([(n, float(c[1]), float(c[0]), mse)],
                                               "n bigint, w double, b double, mse double")


def cubic_fit(points: DataFrame) -> DataFrame:
    """One row ``(n, b, w1, w2, w3, mse)``: the least-squares cubic through ``(x, y)`` points."""
    n, c, mse = fit_polynomial(points, 3)
    return points.sparkSession.createDataFrame([(n, *map(float, c), mse)],
                                               "n bigint, b double, w1 double, w2 double, w3 double, mse double")


# --------------------------------------------------------------- classifiers

def digit_split(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test images have image_id mod 7 = 0; the rest train."""
    test = F.col("image_id") % 7 == 0
    return images.filter(~test), images.filter(test)


def softmax_digit_classifier(spark: SparkSession, base: str, max_iter: int = 100) -> DataFrame:
    """Unregularized multinomial logistic regression on the pixels; test predictions.

    Test accuracy and mean cross-entropy are written beside the model.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    images = read_table(spark, base, "digit_images").select(
        "image_id", "label", array_to_vector("pixels").alias("features"))
    train, test = digit_split(images)
    lr = LogisticRegression(family="multinomial", regParam=0.0, maxIter=max_iter, tol=1e-6,
                            featuresCol="features", labelCol="label_d", standardization=False)
    model = lr.fit(train.withColumn("label_d", F.col("label").cast("double")))
    out = job_path(spark, "softmax_digit_classifier", data_version(spark, base))
    model.write().overwrite().save(os.path.join(out, "model"))
    probs = vector_to_array("probability")
    scored = model.transform(test).select(
        "image_id", "label", F.col("prediction").cast("int").alias("predicted"),
        F.array_max(probs).alias("probability"),
        F.element_at(probs, F.col("label") + 1).alias("_p_true"))
    report = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
                        F.avg(-F.log(F.greatest(F.col("_p_true"), F.lit(1e-15)))).alias("cross_entropy"))
    report.write.mode("overwrite").json(os.path.join(out, "test_metrics"))
    return scored.drop("_p_true")
