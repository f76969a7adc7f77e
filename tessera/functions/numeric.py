"""Numeric Column helpers: clipping, probabilities and arg max over arrays.

All are native expressions, so they stay inside whole-stage code generation
(array lambdas are interpreted, but run in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(col: Column, lo: float, hi: float) -> Column:
    """``col`` limited to [lo, hi]; null stays null (``greatest`` alone skips nulls)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def softmax(logits: Column) -> Column:
    """Softmax of an array of logits, shifted by its maximum for stability."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda z: F.exp(z - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(exps, lambda e: e / total)


def sigmoid(logits: Column) -> Column:
    """Element-wise logistic function of an array."""
    return F.transform(logits, lambda z: F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def probabilities(logits: Column, kind: str = "softmax") -> Column:
    if kind == "softmax":
        return softmax(logits)
    if kind == "sigmoid":
        return sigmoid(logits)
    raise ValueError(f"unknown kind {kind!r}")


def argmax(scores: Column) -> Column:
    """Zero-based index of the largest score; the first one wins on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_softmax_at(logits: Column, index: Column) -> Column:
    """log p[index] under the softmax of ``logits`` (log-sum-exp form)."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m)))
    return F.element_at(logits, index + 1) - lse


def multi_hot(ids: Column, size: int) -> Column:
    """0/1 vector of length ``size`` with ones at the given ids."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.array_contains(ids, i).cast("int"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def poly_features(x: Column, degree: int = 3) -> list[Column]:
    """``x, x^2, ..., x^degree``."""
    return [F.pow(x, F.lit(k)) for k in range(1, degree + 1)]


def unit(vector: Column) -> Column:
    """``vector`` scaled to length 1; one of zeros stays as it is.

    The length is handed to a lambda, which is run once for a vector: inside the
    lambda of the elements, Spark would work it out again for each of them.
    """
    length = F.greatest(F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, v: s + v.cast("double") * v)), F.lit(1e-300))
    return F.transform(F.array(length), lambda n: F.transform(vector, lambda v: v.cast("double") / n))[0]
