"""Rating predictors fitted on a train table and applied to test pairs.

Every predictor returns ``(user_id, movie, rating, est, impossible)`` for
the test rows, with ``est`` clipped to the rating scale.  Models are
DataFrames (biases, similarities, cluster means); only scalars such as the
global mean reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_hash
from tessera.functions.numeric import clip
from tessera.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from tessera.operators.neighbors import mean_difference, squared_difference
from tessera.operators.overlap import MeanLikeness, NearestMean, overlaps
from tessera.operators.ratings import ITEM, RATING, USER
from tessera.session import cut_lineage

SCALE = (1.0, 5.0)
OUT = [USER, ITEM, RATING, "est", "impossible"]


def _finish(df: DataFrame, est: Column, impossible: Column, scale=SCALE) -> DataFrame:
    return df.select(USER, ITEM, RATING, clip(est, *scale).cast("double").alias("est"),
                     impossible.cast("boolean").alias("impossible"))


def global_mean(train: DataFrame) -> float:
    return float(train.agg(F.avg(RATING)).first()[0])


def user_means(train: DataFrame) -> DataFrame:
    """Per user: train mean and population deviation."""
    return train.groupBy(USER).agg(F.avg(RATING).alias("mu_u"),
                                   F.stddev_pop(RATING).alias("sd_u"),
                                   F.count(F.lit(1)).alias("n_u"))


def item_means(train: DataFrame) -> DataFrame:
    return train.groupBy(ITEM).agg(F.avg(RATING).alias("mu_i"), F.count(F.lit(1)).alias("n_i"))


# ---------------------------------------------------------------- baselines

class Baselines:
    """mu + b_u + b_i, fitted by alternating regularized means."""

    def __init__(self, mu: float, users: DataFrame, items: DataFrame):
        self.mu, self.users, self.items = mu, users, items

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add b_u, b_i (null when unknown) and ``b_ui`` = mu + known biases."""
        out = pairs.join(self.users, USER, "left").join(self.items, ITEM, "left")
        return out.withColumn("b_ui", F.lit(self.mu) + F.coalesce("b_u", F.lit(0.0))
                              + F.coalesce("b_i", F.lit(0.0)))


def fit_baselines(train: DataFrame, reg_u: float = 15.0, reg_i: float = 10.0,
                  epochs: int = 10) -> Baselines:
    """Alternate, from zero: every b_i = sum(r - mu - b_u) / (reg_i + n_i),
    then every b_u = sum(r - mu - b_i) / (reg_u + n_u).

    The ratings are hashed by user into a fixed number of partitions once
    and kept on the executors (memory, spilling to disk; a lost block is
    recomputed from ``train``).  A fixed count keeps adaptive execution from
    coalescing them, so the layout stays known to the planner: the user step
    joins the item biases (broadcast when the film count allows) and sums
    per user inside those partitions, shuffling nothing, and the item step
    shuffles only the user biases (one row per user) to meet the ratings,
    then partial sums (one row per partition and film).  The user biases are
    cut from the lineage every epoch so the plan stays one epoch deep.
    """
    mu = global_mean(train)
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = train.select(USER, ITEM, RATING).repartition(parts, USER).persist(StorageLevel.MEMORY_AND_DISK)
    items_small = r.select(ITEM).distinct().count() <= BROADCAST_MAX_ROWS
    b_u = None
    b_i = None
    for _ in range(epochs):
        with_u = r.withColumn("b_u", F.lit(0.0)) if b_u is None else r.join(b_u, USER, "left")
        b_i = with_u.groupBy(ITEM).agg(
            (F.sum(F.col(RATING) - F.lit(mu) - F.coalesce("b_u", F.lit(0.0)))
             / (F.lit(reg_i) + F.count(F.lit(1)))).alias("b_i"))
        side = F.broadcast(b_i) if items_small else b_i
        b_u = cut_lineage(r.join(side, ITEM).groupBy(USER).agg(
            (F.sum(F.col(RATING) - F.lit(mu) - F.col("b_i"))
             / (F.lit(reg_u) + F.count(F.lit(1)))).alias("b_u")))
    b_i = cut_lineage(b_i)
    r.unpersist()
    return Baselines(mu, b_u, b_i)


def baseline_only(train: DataFrame, test: DataFrame, **kw) -> DataFrame:
    model = fit_baselines(train, **kw)
    return _finish(model.estimate(test), F.col("b_ui"), F.lit(False))


def cold_start(train: DataFrame, test: DataFrame) -> DataFrame:
    """Baseline estimates for test pairs with an unseen user or film."""
    model = fit_baselines(train)
    est = model.estimate(test).withColumn("known_user", F.col("b_u").isNotNull()) \
                              .withColumn("known_item", F.col("b_i").isNotNull())
    return (est.filter(~(F.col("known_user") & F.col("known_item")))
            .select(USER, ITEM, "known_user", "known_item", RATING,
                    clip(F.col("b_ui"), *SCALE).alias("est")))


def normal_predictor(train: DataFrame, test: DataFrame, seed: int = 0) -> DataFrame:
    """Independent Normal(mu, sigma) draws per test pair (Box-Muller on two hashes)."""
    stats = train.agg(F.avg(RATING).alias("m"), F.stddev_pop(RATING).alias("s")).first()
    u1 = (seeded_hash(f"{seed}:a", F.col(USER), F.col(ITEM)).cast("double") + 0.5) / F.lit(float(16 ** 15))
    u2 = seeded_hash(f"{seed}:b", F.col(USER), F.col(ITEM)).cast("double") / F.lit(float(16 ** 15))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return _finish(test, F.lit(float(stats["m"])) + F.lit(float(stats["s"])) * z, F.lit(False))


# ---------------------------------------------------------------- neighbours

def _asked_values(found: DataFrame, members: DataFrame, keys: DataFrame, out: str) -> DataFrame:
    """``(user, film, out)`` from the numbers of both, one row per test pair and so never broadcast: its size is estimated from packed blocks."""
    return (found.join(broadcast_if_small(members.withColumnRenamed("_m", "a")), "a")
            .join(broadcast_if_small(keys.withColumnRenamed("_s", "b")), "b").select(USER, ITEM, F.col("value").alias(out)).hint("merge"))


def _swap(df: DataFrame) -> DataFrame:
    """The same rows with the user and film columns exchanged."""
    rest = [c for c in df.columns if c not in (USER, ITEM)]
    return df.select(F.col(ITEM).alias(USER), F.col(USER).alias(ITEM), *rest)


def knn(train: DataFrame, test: DataFrame, kind: str = "basic", k: int = 40,
        baselines: Baselines | None = None, user_based: bool = True, like: Callable = squared_difference,
        value: str = RATING, blocks: int | None = None) -> DataFrame:
    """Neighbourhood predictions: basic, means, zscore or baseline.

    User-based by default: the neighbours of (u, i) are the k users most
    similar to u (above 0, rounded to 9 places, ties by id) among those who
    rated i.  With ``user_based=False`` the roles are exchanged: the
    neighbours are the k films most similar to i among those u rated, and
    means and deviations are per film.  Baselines keep their own user and
    film penalties.  ``like`` compares the ``value`` column of ``train``.
    """
    if not user_based:
        if kind == "baseline":
            b = baselines or fit_baselines(train)
            baselines = Baselines(b.mu, b.items.select(F.col(ITEM).alias(USER), F.col("b_i").alias("b_u")),
                                  b.users.select(F.col(USER).alias(ITEM), F.col("b_u").alias("b_i")))
        return _swap(knn(_swap(train), _swap(test), kind, k, baselines, True, like, value, blocks)).select(*OUT)
    mu = global_mean(train)
    users = user_means(train)
    items = train.select(ITEM).distinct().withColumn("_known_i", F.lit(True))
    # what a neighbour's rating adds is known per train row, so one number per test pair comes back
    if kind == "basic":
        terms = train.withColumn("_term", F.col(RATING))
    elif kind == "means":
        terms = train.join(users, USER).withColumn("_term", F.col(RATING) - F.col("mu_u"))
    elif kind == "zscore":
        sd_all = float(train.agg(F.stddev_pop(RATING)).first()[0])
        spread = F.when(F.col("sd_u") == 0, F.lit(sd_all)).otherwise(F.col("sd_u"))
        terms = train.join(users, USER).withColumn("_term", (F.col(RATING) - F.col("mu_u")) / spread)
    elif kind == "baseline":
        baselines = baselines or fit_baselines(train)
        terms = baselines.estimate(train).withColumn("_term", F.col(RATING) - F.col("b_ui"))
    else:
        raise ValueError(f"unknown kind {kind!r}")
    agg = _asked_values(*overlaps(cut_lineage(terms.select(USER, ITEM, value, F.col("_term").cast("double"))), ITEM, USER, value, like,
                                  partial(NearestMean, k=k), term="_term", asked=test, blocks=blocks), "_wavg")
    out = (test.join(agg, [USER, ITEM], "left")
           .join(users.select(USER, "mu_u", "sd_u"), USER, "left")
           .join(items, ITEM, "left"))
    known = F.col("mu_u").isNotNull() & F.col("_known_i").isNotNull()
    has = F.col("_wavg").isNotNull()
    if kind == "basic":
        est = F.when(known & has, F.col("_wavg")).otherwise(F.lit(mu))
        impossible = ~(known & has)
    elif kind == "means":
        est = F.when(~known, F.lit(mu)).when(has, F.col("mu_u") + F.col("_wavg")).otherwise(F.col("mu_u"))
        impossible = ~known
    elif kind == "zscore":
        sd_all = float(train.agg(F.stddev_pop(RATING)).first()[0])
        sd_u = F.when(F.col("sd_u") == 0, F.lit(sd_all)).otherwise(F.col("sd_u"))
        est = F.when(~known, F.lit(mu)).when(has, F.col("mu_u") + sd_u * F.col("_wavg")).otherwise(F.col("mu_u"))
        impossible = ~known
    else:
        out = baselines.estimate(out)
        est = F.when(known & has, F.col("b_ui") + F.col("_wavg")).otherwise(F.col("b_ui"))
        impossible = ~known
    return _finish(out, est, impossible)


# ---------------------------------------------------------------- slope one

def slope_one(train: DataFrame, test: DataFrame, blocks: int | None = None) -> DataFrame:
    """mu_u + mean over the user's co-rated films j of dev(i, j) = mean(r_i - r_j)."""
    mu = global_mean(train)
    per = _asked_values(*overlaps(train, USER, ITEM, RATING, mean_difference, MeanLikeness, asked=test, blocks=blocks), "_dev")
    users = user_means(train).select(USER, "mu_u")
    items = train.select(ITEM).distinct().withColumn("_known_i", F.lit(True))
    out = test.join(per, [USER, ITEM], "left").join(users, USER, "left").join(items, ITEM, "left")
    known = F.col("mu_u").isNotNull() & F.col("_known_i").isNotNull()
    est = F.when(~known, F.lit(mu)).otherwise(F.col("mu_u") + F.coalesce("_dev", F.lit(0.0)))
    return _finish(out, est, ~known)


# ---------------------------------------------------------- factorizations

def _single(train: DataFrame) -> DataFrame:
    return train.withColumn("model", F.lit(0))


def svd(train: DataFrame, test: DataFrame, rank: int = 100, epochs: int = 20, lr: float = 0.005,
        reg: float = 0.02, blocks: int | None = None) -> DataFrame:
    """Biased factorization ``mu + b_u + b_i + p_u . q_i`` by stratified SGD."""
    from tessera.operators.factorization import SgdConfig, fit_sgd
    model = fit_sgd(_single(train), {0: SgdConfig(lr, reg, epochs)}, rank, blocks)
    return model.predict(test.withColumn("model", F.lit(0))).select(*OUT)


def svdpp(train: DataFrame, test: DataFrame, rank: int = 20, epochs: int = 20, lr: float = 0.007,
          reg: float = 0.02, blocks: int | None = None) -> DataFrame:
    """SVD++: the user vector adds |N(u)|^-1/2 times the sum of y_j over rated films."""
    from tessera.operators.factorization import SgdConfig, fit_sgd
    model = fit_sgd(_single(train), {0: SgdConfig(lr, reg, epochs)}, rank, blocks, implicit=True)
    return model.predict(test.withColumn("model", F.lit(0))).select(*OUT)


def nmf(train: DataFrame, test: DataFrame, rank: int = 15, reg: float = 0.06, epochs: int = 50) -> DataFrame:
    """Non-negative ``p_u . q_i``; unknown ids fall back to the train mean."""
    from tessera.operators.factorization import fit_nmf
    mu = global_mean(train)
    uids, iids, als = fit_nmf(train, rank, reg, epochs)
    pairs = test.join(uids, USER, "left").join(iids, ITEM, "left")
    known = pairs.filter(F.col("_u").isNotNull() & F.col("_i").isNotNull())
    scored = als.transform(known).select(USER, ITEM, F.col("prediction").alias("_p"))
    out = test.join(scored, [USER, ITEM], "left").join(uids, USER, "left").join(iids, ITEM, "left")
    impossible = F.col("_u").isNull() | F.col("_i").isNull()
    est = F.when(impossible | F.isnan("_p"), F.lit(mu)).otherwise(F.col("_p"))
    return _finish(out, est, impossible)


def nmf_factors(train: DataFrame, rank: int = 15, reg: float = 0.06, epochs: int = 50) -> DataFrame:
    """User and film factor rows of the non-negative fit (for checking signs)."""
    from tessera.operators.factorization import fit_nmf
    _, _, als = fit_nmf(train, rank, reg, epochs)
    return als.userFactors.select(F.lit("u").alias("kind"), "id", "features").unionByName(
        als.itemFactors.select(F.lit("i").alias("kind"), "id", "features"))


# ------------------------------------------------------------ co-clustering

def co_clustering(train: DataFrame, test: DataFrame, n_user_clusters: int = 3, n_item_clusters: int = 3,
                  epochs: int = 20, seed: int = 0) -> DataFrame:
    """Co-clustering predictor (George and Merugu 2005).

    Users and films start in seeded hash clusters.  Each round the cluster,
    co-cluster, user and film means are aggregated (a handful of numbers
    per cluster, read on the driver), then every user and every film moves
    to the cluster with the least squared error over its ratings; the
    candidates are an explode of the few clusters, reduced with ``min_by``.
    """
    ku, ki = n_user_clusters, n_item_clusters
    r = cut_lineage(train.select(USER, ITEM, RATING))
    mu = global_mean(r)
    um = cut_lineage(r.groupBy(USER).agg(F.avg(RATING).alias("mu_u")))
    im = cut_lineage(r.groupBy(ITEM).agg(F.avg(RATING).alias("mu_i")))
    uc = um.select(USER, F.pmod(F.xxhash64(F.lit(seed), F.lit("u"), USER), F.lit(ku)).cast("int").alias("cu"))
    ic = im.select(ITEM, F.pmod(F.xxhash64(F.lit(seed), F.lit("i"), ITEM), F.lit(ki)).cast("int").alias("ci"))
    uc, ic = cut_lineage(uc), cut_lineage(ic)

    def means(by_user, uc):
        rows = by_user.join(uc, USER).groupBy("cu", "ci").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()
        s_uc, n_uc, s_ic, n_ic, co = {}, {}, {}, {}, {}
        for row in rows:
            s_uc[row["cu"]] = s_uc.get(row["cu"], 0.0) + row["s"]
            n_uc[row["cu"]] = n_uc.get(row["cu"], 0) + row["n"]
            s_ic[row["ci"]] = s_ic.get(row["ci"], 0.0) + row["s"]
            n_ic[row["ci"]] = n_ic.get(row["ci"], 0) + row["n"]
            co[(row["cu"], row["ci"])] = row["s"] / row["n"]
        avg_u = {c: (s_uc[c] / n_uc[c]) if n_uc.get(c) else mu for c in range(ku)}
        avg_i = {c: (s_ic[c] / n_ic[c]) if n_ic.get(c) else mu for c in range(ki)}
        avg_co = {(a, b): co.get((a, b), mu) for a in range(ku) for b in range(ki)}
        return avg_u, avg_i, avg_co

    def lookup(table: dict, *cols: Column) -> Column:
        expr = None
        for k, v in table.items():
            keys = k if isinstance(k, tuple) else (k,)
            cond = None
            for c, kv in zip(cols, keys):
                cond = (c == kv) if cond is None else cond & (c == kv)
            expr = F.when(cond, F.lit(float(v))) if expr is None else expr.when(cond, F.lit(float(v)))
        return expr.otherwise(F.lit(mu))

    # The user and film means never change, so the ratings meet them once; ``y`` is what these means leave.
    y = F.col(RATING) - F.col("mu_u") - F.col("mu_i")
    base = cut_lineage(r.join(um, USER).join(im, ITEM).select(USER, ITEM, RATING, y.alias("y")))
    # Kept by film and by user, so that the clusters come to the ratings.
    parts = int(r.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = {side: base.repartition(parts, side).persist(StorageLevel.MEMORY_AND_DISK) for side in (USER, ITEM)}

    def met(key: str, other: str, clusters: DataFrame, cluster: str) -> DataFrame:
        """Per user (or film) and cluster of the other side: the number of ratings, their sum and that of ``y``."""
        return cut_lineage(kept[other].join(clusters, other).groupBy(key, cluster).agg(
            F.count(F.lit(1)).alias("n"), F.sum(RATING).alias("s"), F.sum("y").alias("y")))

    def closest(sums: DataFrame, key: str, own: str, clusters: int) -> DataFrame:
        """The cluster with the least squared error: of (y - shift)^2, the sum of y^2 is the same for all clusters."""
        shift = lookup(avg_co, F.col("cu"), F.col("ci")) - lookup(avg_u, F.col("cu")) - lookup(avg_i, F.col("ci"))
        tried = sums.select("*", F.explode(F.sequence(F.lit(0), F.lit(clusters - 1))).alias(own)).withColumn("k", shift)
        error = tried.groupBy(key, own).agg(F.sum(F.col("k") * (F.col("n") * F.col("k") - 2 * F.col("y"))).alias("e"))
        return cut_lineage(error.groupBy(key).agg(F.min_by(own, F.struct("e", own)).alias(own)))

    by_user = met(USER, ITEM, ic, "ci")
    for _ in range(epochs):
        avg_u, avg_i, avg_co = means(by_user, uc)
        by_item = met(ITEM, USER, uc, "cu")
        uc, ic = closest(by_user, USER, "cu", ku), closest(by_item, ITEM, "ci", ki)
        by_user = met(USER, ITEM, ic, "ci")
    avg_u, avg_i, avg_co = means(by_user, uc)
    for ratings in kept.values():
        ratings.unpersist()
    out = (test.join(um, USER, "left").join(im, ITEM, "left")
           .join(uc, USER, "left").join(ic, ITEM, "left"))
    both = (lookup(avg_co, F.col("cu"), F.col("ci")) + F.col("mu_u") - lookup(avg_u, F.col("cu"))
            + F.col("mu_i") - lookup(avg_i, F.col("ci")))
    ku_known, ki_known = F.col("mu_u").isNotNull(), F.col("mu_i").isNotNull()
    est = (F.when(ku_known & ki_known, both).when(ku_known, F.col("mu_u"))
           .when(ki_known, F.col("mu_i")).otherwise(F.lit(mu)))
    return _finish(out, est, ~(ku_known & ki_known))


PREDICTORS = {
    "normal_predictor": normal_predictor,
    "baseline_only": baseline_only,
    "knn_basic": lambda tr, te: knn(tr, te, "basic"),
    "knn_means": lambda tr, te: knn(tr, te, "means"),
    "knn_zscore": lambda tr, te: knn(tr, te, "zscore"),
    "knn_baseline": lambda tr, te: knn(tr, te, "baseline"),
    "svd": svd,
    "svdpp": svdpp,
    "nmf": nmf,
    "slope_one": slope_one,
    "co_clustering": co_clustering,
}
