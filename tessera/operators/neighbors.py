"""Pairs with common ratings, their similarities, and the nearest neighbours.

Pairs of films that share a rater (or users that share a film) are added up
block by block (``tessera.operators.overlap``).  ``shared`` names the side
they have in common and ``member`` the side that is paired.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.overlap import AllPairs, Nearest, overlaps


def squared_difference(n, a, b, total):
    """1 / (1 + mean squared difference over shared keys)."""
    return 1.0 / (1.0 + total((a - b) ** 2) / n)


def shrunk_cosine(shrinkage: float = 100.0) -> Callable:
    """sum(a b) / sqrt(sum a^2 * sum b^2) * (n - 1) / (n - 1 + shrinkage), and 0 when the root is 0."""
    def like(n, a, b, total):
        root = np.sqrt(total(a * a) * total(b * b))
        return total(a * b) / np.where(root == 0, np.inf, root) * ((n - 1) / (n - 1 + shrinkage))
    return like


def mean_difference(n, a, b, total):
    """mean(a - b) over shared keys."""
    return total(a - b) / n


def _named(found: DataFrame, members: DataFrame, member: str) -> DataFrame:
    """``a`` and ``b`` by name."""
    for side in ("a", "b"):
        names = members.select(F.col("_m").alias(side), F.col(member).alias(f"_{side}"))
        found = found.join(broadcast_if_small(names), side)
    return found.select(F.col("_a").alias("a"), F.col("_b").alias("b"), "n", F.col("value").alias("sim"))


def pair_similarity(ratings: DataFrame, shared: str, member: str, value: str, like: Callable,
                    blocks: int | None = None) -> DataFrame:
    """``(a, b, n, sim)`` for all pairs a < b with n > 0 shared keys."""
    found, members, _ = overlaps(ratings, shared, member, value, like, AllPairs, once=True, blocks=blocks)
    return _named(found, members, member)


def co_counts(ratings: DataFrame, shared: str, member: str, out: str) -> DataFrame:
    """Pairs a < b with the number of shared keys."""
    ones = ratings.select(shared, member, F.lit(1.0).alias("_one"))
    return pair_similarity(ones, shared, member, "_one", lambda n, a, b, total: n).select("a", "b", F.col("n").alias(out))


def msd_similarity(ratings: DataFrame, shared: str, member: str, value: str = "rating") -> DataFrame:
    """``(a, b, n, sim)``: sim = 1 / (1 + mean squared difference over shared keys)."""
    return pair_similarity(ratings, shared, member, value, squared_difference)


def pearson_baseline_similarity(residuals: DataFrame, shared: str, member: str,
                                value: str = "resid", shrinkage: float = 100.0) -> DataFrame:
    """``(a, b, n, sim)``: the shrunk cosine of baseline residuals over shared keys."""
    return pair_similarity(residuals, shared, member, value, shrunk_cosine(shrinkage))


def top_neighbors(ratings: DataFrame, shared: str, member: str, value: str, like: Callable, k: int = 10,
                  blocks: int | None = None) -> DataFrame:
    """``(x, rank, y, sim)``: per x, the k largest sims (rounded to 9 places for ranking), ties by y."""
    found, members, _ = overlaps(ratings, shared, member, value, like, partial(Nearest, k=k), blocks=blocks)
    return _named(found, members, member).select(F.col("a").alias("x"), F.col("n").cast("int").alias("rank"), F.col("b").alias("y"), "sim")
