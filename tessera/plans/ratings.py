"""Rating jobs over the crawled film ratings.

The cleaned ratings R keep stars 1 to 5 and one rating per (user, film):
the latest by rated_at (null earliest), then by line_no.  Splits, folds and
batches follow one reproducible order, the seeded MD5 of each pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import recommenders as rec
from tessera.operators.neighbors import (co_counts, msd_similarity, pearson_baseline_similarity,
                                         shrunk_cosine, squared_difference, top_neighbors)
from tessera.operators.ordering import assign_batches, dense_ids, first_per_key, global_positions, quantile_bucket
from tessera.operators.ratings import (ITEM, RATING, USER, clean_ratings, holdout_split, kfold,
                                       positioned, rating_stats, sample_batches)
from tessera.session import cut_lineage, data_version, job_path
from tessera.sources.tables import read_table

# ------------------------------------------------------------------ SQL

CLEAN_RATINGS_SQL = """
SELECT user_id, movie, rating FROM movie_ratings WHERE rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, movie ORDER BY rated_at DESC NULLS LAST, line_no DESC) = 1
"""

POSITIONED_RATINGS_SQL = f"""
SELECT user_id, movie, rating,
       row_number() OVER (ORDER BY h, user_id, movie) - 1 AS pos, count(*) OVER () AS n
FROM (SELECT *, ('0x' || substr(md5('42:' || user_id || chr(9) || movie), 1, 15))::BIGINT AS h
      FROM ({CLEAN_RATINGS_SQL}))
"""

RATING_HOLDOUT_SPLIT_SQL = f"""
SELECT user_id, movie, rating, CASE WHEN pos < ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split
FROM ({POSITIONED_RATINGS_SQL})
"""


def _fold_sql(k: int) -> str:
    return f"""
SELECT user_id, movie, rating,
       CAST(CASE WHEN pos < (n // {k} + 1) * (n % {k}) THEN pos // (n // {k} + 1)
            ELSE n % {k} + (pos - (n // {k} + 1) * (n % {k})) // greatest(n // {k}, 1) END AS INTEGER) AS fold
FROM ({POSITIONED_RATINGS_SQL})
"""


RATING_KFOLD_ASSIGNMENT_SQL = _fold_sql(5)

SEQUENTIAL_BATCHES_SQL = f"""
SELECT user_id, movie, rating, (pos // 1000)::BIGINT AS batch FROM ({POSITIONED_RATINGS_SQL})
"""

MINIBATCH_SAMPLING_SQL = f"""
WITH p AS ({POSITIONED_RATINGS_SQL}),
s AS (SELECT (i // 1000)::INTEGER AS batch, (i % 1000)::INTEGER AS slot FROM range(10000) t(i))
SELECT s.batch, s.slot, p.user_id, p.movie, p.rating
FROM s JOIN p ON p.pos = ('0x' || substr(md5('42:' || s.batch || ':' || s.slot), 1, 15))::BIGINT
                         % (SELECT max(n) FROM p)
"""

RATING_STATISTICS_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL})
SELECT 'global' AS scope, NULL::VARCHAR AS id, count(*)::BIGINT AS n, avg(rating) AS mean,
       coalesce(stddev_pop(rating), 0) AS std_pop FROM r
UNION ALL SELECT 'user', user_id, count(*), avg(rating), coalesce(stddev_pop(rating), 0) FROM r GROUP BY user_id
UNION ALL SELECT 'movie', movie, count(*), avg(rating), coalesce(stddev_pop(rating), 0) FROM r GROUP BY movie
"""

ITEM_CO_RATINGS_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL})
SELECT x.movie AS a, y.movie AS b, count(*)::BIGINT AS n_users
FROM r x JOIN r y ON x.user_id = y.user_id AND x.movie < y.movie GROUP BY 1, 2
"""

USER_CO_RATINGS_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL})
SELECT x.user_id AS a, y.user_id AS b, count(*)::BIGINT AS n_items
FROM r x JOIN r y ON x.movie = y.movie AND x.user_id < y.user_id GROUP BY 1, 2
"""

ITEM_SIMILARITY_MSD_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL})
SELECT x.movie AS a, y.movie AS b, count(*)::BIGINT AS n,
       1.0 / (1.0 + avg((x.rating - y.rating) * (x.rating - y.rating))) AS sim
FROM r x JOIN r y ON x.user_id = y.user_id AND x.movie < y.movie GROUP BY 1, 2
"""

USER_SIMILARITY_MSD_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL})
SELECT x.user_id AS a, y.user_id AS b, count(*)::BIGINT AS n,
       1.0 / (1.0 + avg((x.rating - y.rating) * (x.rating - y.rating))) AS sim
FROM r x JOIN r y ON x.movie = y.movie AND x.user_id < y.user_id GROUP BY 1, 2
"""

USER_NEIGHBORS_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}),
s AS (SELECT x.user_id AS a, y.user_id AS b,
             1.0 / (1.0 + avg((x.rating - y.rating) * (x.rating - y.rating))) AS sim
      FROM r x JOIN r y ON x.movie = y.movie AND x.user_id < y.user_id GROUP BY 1, 2),
both_ AS (SELECT a AS u, b AS v, sim FROM s UNION ALL SELECT b, a, sim FROM s),
names AS (SELECT user_id, user_name FROM movie_ratings
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1),
ranked AS (SELECT u, v, sim, row_number() OVER (PARTITION BY u ORDER BY round(sim, 9) DESC, v) AS rank
           FROM both_)
SELECT u AS user_id, rank::INTEGER AS rank, v AS neighbor_id, names.user_name AS neighbor_name, sim
FROM ranked LEFT JOIN names ON names.user_id = ranked.v WHERE rank <= 10
"""


def baselines_sql(train_sql: str, epochs: int = 10, reg_u: float = 15, reg_i: float = 10, prefix: str = "") -> str:
    """CTEs ``tr``, ``mu``, ``bi``, ``bu`` for the alternating baseline fit, unrolled.

    ``prefix`` is put before every CTE name, so several fits can share one query.
    """
    p = prefix
    parts = [f"{p}tr AS ({train_sql})", f"{p}mu AS (SELECT avg(rating) AS m FROM {p}tr)",
             f"{p}bu0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS b_u FROM {p}tr)"]
    for e in range(1, epochs + 1):
        parts.append(f"""{p}bi{e} AS (SELECT t.movie, sum(t.rating - (SELECT m FROM {p}mu) - u.b_u) / ({reg_i} + count(*)) AS b_i
                 FROM {p}tr t JOIN {p}bu{e-1} u USING (user_id) GROUP BY t.movie)""")
        parts.append(f"""{p}bu{e} AS (SELECT t.user_id, sum(t.rating - (SELECT m FROM {p}mu) - i.b_i) / ({reg_u} + count(*)) AS b_u
                 FROM {p}tr t JOIN {p}bi{e} i USING (movie) GROUP BY t.user_id)""")
    parts.append(f"{p}bi AS (SELECT * FROM {p}bi{epochs})")
    parts.append(f"{p}bu AS (SELECT * FROM {p}bu{epochs})")
    return ",\n".join(parts)


_SPLIT_CTE = f"sp AS ({RATING_HOLDOUT_SPLIT_SQL})"

BASELINE_ONLY_RATINGS_SQL = f"""
WITH {_SPLIT_CTE}, {baselines_sql("SELECT user_id, movie, rating FROM sp WHERE split = 'train'")}
SELECT t.user_id, t.movie, t.rating,
       least(greatest((SELECT m FROM mu) + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0), 1), 5) AS est,
       false AS impossible
FROM sp t LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie) WHERE t.split = 'test'
"""

COLD_START_PREDICTIONS_SQL = f"""
WITH {_SPLIT_CTE}, {baselines_sql("SELECT user_id, movie, rating FROM sp WHERE split = 'train'")}
SELECT t.user_id, t.movie, bu.b_u IS NOT NULL AS known_user, bi.b_i IS NOT NULL AS known_item, t.rating,
       least(greatest((SELECT m FROM mu) + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0), 1), 5) AS est
FROM sp t LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie)
WHERE t.split = 'test' AND (bu.b_u IS NULL OR bi.b_i IS NULL)
"""

ITEM_SIMILARITY_PEARSON_BASELINE_SQL = f"""
WITH {baselines_sql(CLEAN_RATINGS_SQL)},
d AS (SELECT tr.user_id, tr.movie, tr.rating - (SELECT m FROM mu) - bu.b_u - bi.b_i AS d
      FROM tr JOIN bu USING (user_id) JOIN bi USING (movie)),
p AS (SELECT x.movie AS a, y.movie AS b, count(*) AS n, sum(x.d * y.d) AS num,
             sum(x.d * x.d) AS sa, sum(y.d * y.d) AS sb
      FROM d x JOIN d y ON x.user_id = y.user_id AND x.movie < y.movie GROUP BY 1, 2)
SELECT a, b, n::BIGINT AS n,
       CASE WHEN sqrt(sa * sb) = 0 THEN 0.0 ELSE num / sqrt(sa * sb) * (n - 1) / (n - 1 + 100.0) END AS sim
FROM p
"""

MOVIE_NEIGHBORS_SQL = f"""
WITH s AS ({ITEM_SIMILARITY_PEARSON_BASELINE_SQL}),
both_ AS (SELECT a AS m, b AS o, sim FROM s UNION ALL SELECT b, a, sim FROM s),
ranked AS (SELECT m, o, sim, row_number() OVER (PARTITION BY m ORDER BY round(sim, 9) DESC, o) AS rank FROM both_)
SELECT m AS movie, rank::INTEGER AS rank, o AS neighbor, sim FROM ranked WHERE rank <= 10
"""

_KNN_PREFIX = f"""
WITH {_SPLIT_CTE},
tr AS (SELECT user_id, movie, rating FROM sp WHERE split = 'train'),
te AS (SELECT user_id, movie, rating FROM sp WHERE split = 'test'),
sim AS (SELECT x.user_id AS a, y.user_id AS b,
               1.0 / (1.0 + avg((x.rating - y.rating) * (x.rating - y.rating))) AS sim
        FROM tr x JOIN tr y ON x.movie = y.movie AND x.user_id < y.user_id GROUP BY 1, 2),
sb AS (SELECT a AS u, b AS v, sim FROM sim UNION ALL SELECT b, a, sim FROM sim),
um AS (SELECT user_id, avg(rating) AS mu_u, stddev_pop(rating) AS sd_u FROM tr GROUP BY user_id),
gm AS (SELECT avg(rating) AS m, stddev_pop(rating) AS s FROM tr),
cand AS (SELECT te.user_id, te.movie, tr.user_id AS v, tr.rating AS r_v, sb.sim
         FROM te JOIN tr ON tr.movie = te.movie JOIN sb ON sb.u = te.user_id AND sb.v = tr.user_id
         WHERE sb.sim > 0
         QUALIFY row_number() OVER (PARTITION BY te.user_id, te.movie ORDER BY round(sb.sim, 9) DESC, tr.user_id) <= 40),
known AS (SELECT te.*, um.mu_u, um.sd_u, um.user_id IS NOT NULL AND te.movie IN (SELECT movie FROM tr) AS k
          FROM te LEFT JOIN um USING (user_id))
"""

KNN_BASIC_RATINGS_SQL = _KNN_PREFIX + """
, agg AS (SELECT user_id, movie, sum(sim * r_v) / sum(sim) AS w FROM cand GROUP BY 1, 2)
SELECT k.user_id, k.movie, k.rating,
       least(greatest(CASE WHEN k.k AND agg.w IS NOT NULL THEN agg.w ELSE (SELECT m FROM gm) END, 1), 5) AS est,
       NOT (k.k AND agg.w IS NOT NULL) AS impossible
FROM known k LEFT JOIN agg USING (user_id, movie)
"""

KNN_MEANS_RATINGS_SQL = _KNN_PREFIX + """
, agg AS (SELECT c.user_id, c.movie, sum(c.sim * (c.r_v - um.mu_u)) / sum(c.sim) AS w
          FROM cand c JOIN um ON um.user_id = c.v GROUP BY 1, 2)
SELECT k.user_id, k.movie, k.rating,
       least(greatest(CASE WHEN NOT k.k THEN (SELECT m FROM gm) WHEN agg.w IS NOT NULL THEN k.mu_u + agg.w
                           ELSE k.mu_u END, 1), 5) AS est,
       NOT k.k AS impossible
FROM known k LEFT JOIN agg USING (user_id, movie)
"""

KNN_ZSCORE_RATINGS_SQL = _KNN_PREFIX + """
, agg AS (SELECT c.user_id, c.movie,
                 sum(c.sim * (c.r_v - um.mu_u) / CASE WHEN um.sd_u = 0 THEN (SELECT s FROM gm) ELSE um.sd_u END)
                 / sum(c.sim) AS w
          FROM cand c JOIN um ON um.user_id = c.v GROUP BY 1, 2)
SELECT k.user_id, k.movie, k.rating,
       least(greatest(CASE WHEN NOT k.k THEN (SELECT m FROM gm)
                           WHEN agg.w IS NOT NULL THEN k.mu_u
                                + CASE WHEN k.sd_u = 0 THEN (SELECT s FROM gm) ELSE k.sd_u END * agg.w
                           ELSE k.mu_u END, 1), 5) AS est,
       NOT k.k AS impossible
FROM known k LEFT JOIN agg USING (user_id, movie)
"""

KNN_BASELINE_RATINGS_SQL = f"""
WITH {_SPLIT_CTE},
{baselines_sql("SELECT user_id, movie, rating FROM sp WHERE split = 'train'")},
te AS (SELECT user_id, movie, rating FROM sp WHERE split = 'test'),
sim AS (SELECT x.user_id AS a, y.user_id AS b,
               1.0 / (1.0 + avg((x.rating - y.rating) * (x.rating - y.rating))) AS sim
        FROM tr x JOIN tr y ON x.movie = y.movie AND x.user_id < y.user_id GROUP BY 1, 2),
sb AS (SELECT a AS u, b AS v, sim FROM sim UNION ALL SELECT b, a, sim FROM sim),
cand AS (SELECT te.user_id, te.movie, tr.user_id AS v, tr.rating AS r_v, sb.sim
         FROM te JOIN tr ON tr.movie = te.movie JOIN sb ON sb.u = te.user_id AND sb.v = tr.user_id
         WHERE sb.sim > 0
         QUALIFY row_number() OVER (PARTITION BY te.user_id, te.movie ORDER BY round(sb.sim, 9) DESC, tr.user_id) <= 40),
agg AS (SELECT c.user_id, c.movie,
               sum(c.sim * (c.r_v - ((SELECT m FROM mu) + coalesce(bv.b_u, 0) + coalesce(bi.b_i, 0)))) / sum(c.sim) AS w
        FROM cand c LEFT JOIN bu bv ON bv.user_id = c.v LEFT JOIN bi ON bi.movie = c.movie GROUP BY 1, 2)
SELECT te.user_id, te.movie, te.rating,
       least(greatest((SELECT m FROM mu) + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0)
                      + CASE WHEN bu.b_u IS NOT NULL AND bi.b_i IS NOT NULL THEN coalesce(agg.w, 0) ELSE 0 END,
                      1), 5) AS est,
       NOT (bu.b_u IS NOT NULL AND bi.b_i IS NOT NULL) AS impossible
FROM te LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie) LEFT JOIN agg USING (user_id, movie)
"""

ITEM_KNN_BASELINE_RATINGS_SQL = f"""
WITH {_SPLIT_CTE},
{baselines_sql("SELECT user_id, movie, rating FROM sp WHERE split = 'train'")},
te AS (SELECT user_id, movie, rating FROM sp WHERE split = 'test'),
d AS (SELECT tr.user_id, tr.movie, tr.rating - (SELECT m FROM mu) - bu.b_u - bi.b_i AS d
      FROM tr JOIN bu USING (user_id) JOIN bi USING (movie)),
p AS (SELECT x.movie AS a, y.movie AS b, count(*) AS n, sum(x.d * y.d) AS num,
             sum(x.d * x.d) AS sa, sum(y.d * y.d) AS sb
      FROM d x JOIN d y ON x.user_id = y.user_id AND x.movie < y.movie GROUP BY 1, 2),
sim AS (SELECT a, b,
               CASE WHEN sqrt(sa * sb) = 0 THEN 0.0 ELSE num / sqrt(sa * sb) * (n - 1) / (n - 1 + 100.0) END AS sim
        FROM p),
sb AS (SELECT a AS i, b AS j, sim FROM sim UNION ALL SELECT b, a, sim FROM sim),
cand AS (SELECT te.user_id, te.movie, tr.movie AS j, tr.rating AS r_uj, sb.sim
         FROM te JOIN tr ON tr.user_id = te.user_id JOIN sb ON sb.i = te.movie AND sb.j = tr.movie
         WHERE sb.sim > 0
         QUALIFY row_number() OVER (PARTITION BY te.user_id, te.movie ORDER BY round(sb.sim, 9) DESC, tr.movie) <= 40),
agg AS (SELECT c.user_id, c.movie,
               sum(c.sim * (c.r_uj - ((SELECT m FROM mu) + coalesce(bu.b_u, 0) + coalesce(bj.b_i, 0)))) / sum(c.sim) AS w
        FROM cand c LEFT JOIN bu USING (user_id) LEFT JOIN bi bj ON bj.movie = c.j GROUP BY 1, 2)
SELECT te.user_id, te.movie, te.rating,
       least(greatest((SELECT m FROM mu) + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0)
                      + CASE WHEN bu.b_u IS NOT NULL AND bi.b_i IS NOT NULL THEN coalesce(agg.w, 0) ELSE 0 END,
                      1), 5) AS est,
       NOT (bu.b_u IS NOT NULL AND bi.b_i IS NOT NULL) AS impossible
FROM te LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie) LEFT JOIN agg USING (user_id, movie)
"""

SLOPE_ONE_RATINGS_SQL = f"""
WITH {_SPLIT_CTE},
tr AS (SELECT user_id, movie, rating FROM sp WHERE split = 'train'),
te AS (SELECT user_id, movie, rating FROM sp WHERE split = 'test'),
dev AS (SELECT x.movie AS i, y.movie AS j, avg(x.rating - y.rating) AS dev
        FROM tr x JOIN tr y ON x.user_id = y.user_id AND x.movie <> y.movie GROUP BY 1, 2),
um AS (SELECT user_id, avg(rating) AS mu_u FROM tr GROUP BY user_id),
per AS (SELECT te.user_id, te.movie, avg(dev.dev) AS d
        FROM te JOIN tr ON tr.user_id = te.user_id JOIN dev ON dev.i = te.movie AND dev.j = tr.movie GROUP BY 1, 2)
SELECT te.user_id, te.movie, te.rating,
       least(greatest(CASE WHEN um.mu_u IS NULL OR te.movie NOT IN (SELECT movie FROM tr)
                           THEN (SELECT avg(rating) FROM tr) ELSE um.mu_u + coalesce(per.d, 0) END, 1), 5) AS est,
       um.mu_u IS NULL OR te.movie NOT IN (SELECT movie FROM tr) AS impossible
FROM te LEFT JOIN um USING (user_id) LEFT JOIN per USING (user_id, movie)
"""

RATINGS_NORMALIZE_SQL = """
WITH firsts AS (SELECT movie, min(line_no) AS f FROM movie_ratings GROUP BY movie),
ids AS (SELECT movie, row_number() OVER (ORDER BY f, movie)::BIGINT AS movie_id FROM firsts)
SELECT line_no, user_id, user_name, movie, rating, movie_id FROM movie_ratings JOIN ids USING (movie)
"""

USER_NAME_LOOKUP_SQL = """
WITH u AS (SELECT user_id, rtrim(user_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS user_name,
                  line_no
           FROM movie_ratings QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1),
ok AS (SELECT * FROM u WHERE NOT contains(user_id, ',') AND NOT contains(user_name, ','))
SELECT user_name, arg_max(user_id, line_no) AS user_id, count(*)::BIGINT AS n_users FROM ok GROUP BY user_name
"""


# ------------------------------------------------------------------ jobs

def ratings(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned ratings R."""
    return clean_ratings(read_table(spark, base, "movie_ratings"))


def _split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the 75/25 holdout, materialized once."""
    sp = cut_lineage(holdout_split(ratings(spark, base)).select(USER, ITEM, RATING, "split"))
    return (sp.filter(F.col("split") == "train").select(USER, ITEM, RATING),
            sp.filter(F.col("split") == "test").select(USER, ITEM, RATING))


def rating_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Exact 75/25 train/test holdout of R in seeded hash order."""
    return holdout_split(ratings(spark, base)).select(USER, ITEM, RATING, "split")


def rating_kfold_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Five shuffled folds of R whose sizes differ by at most one."""
    return kfold(ratings(spark, base), 5).select(USER, ITEM, RATING, "fold")


def minibatch_sampling(spark: SparkSession, base: str, size: int = 1000, batches: int = 10) -> DataFrame:
    """Reproducible uniform mini-batches of R, drawn with replacement."""
    p = cut_lineage(positioned(ratings(spark, base)))
    return sample_batches(p, size, batches)


def sequential_batches(spark: SparkSession, base: str, size: int = 1000) -> DataFrame:
    """Consecutive batches of R in hash order for one epoch."""
    return assign_batches(positioned(ratings(spark, base)), "pos", size).select(USER, ITEM, RATING, "batch")


def rating_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and population deviation globally, per user and per film."""
    return rating_stats(ratings(spark, base)).select("scope", "id", "n", "mean", "std_pop")


def item_co_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Film pairs with a common rater, and how many."""
    return co_counts(cut_lineage(ratings(spark, base)), USER, ITEM, "n_users")


def user_co_ratings(spark: SparkSession, base: str) -> DataFrame:
    """User pairs with a common film, and how many."""
    return co_counts(cut_lineage(ratings(spark, base)), ITEM, USER, "n_items")


def item_similarity_msd(spark: SparkSession, base: str) -> DataFrame:
    """Mean-squared-difference similarity of film pairs sharing raters."""
    return msd_similarity(cut_lineage(ratings(spark, base)), USER, ITEM)


def user_similarity_msd(spark: SparkSession, base: str) -> DataFrame:
    """Mean-squared-difference similarity of user pairs sharing films."""
    return msd_similarity(cut_lineage(ratings(spark, base)), ITEM, USER)


def user_names(raw: DataFrame) -> DataFrame:
    """Per user_id, the user_name on its smallest line_no."""
    return first_per_key(raw.select(USER, "line_no", "user_name"), [USER], ["line_no"]) \
        .select(USER, "user_name", "line_no")


def user_neighbors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each user's ten most similar users with display names."""
    raw = read_table(spark, base, "movie_ratings")
    top = top_neighbors(cut_lineage(clean_ratings(raw)), ITEM, USER, RATING, squared_difference, k)
    names = user_names(raw).select(F.col(USER).alias("y"), F.col("user_name").alias("neighbor_name"))
    return (top.join(names, "y", "left")
            .select(F.col("x").alias(USER), F.col("rank").cast("int"), F.col("y").alias("neighbor_id"),
                    "neighbor_name", "sim"))


def baseline_residuals(r: DataFrame, model: rec.Baselines | None = None) -> DataFrame:
    """The ratings with ``resid``, what the baselines leave over."""
    model = model or rec.fit_baselines(r)
    return cut_lineage(model.estimate(r).select(USER, ITEM, RATING, (F.col(RATING) - F.col("b_ui")).alias("resid")))


def item_similarity_pearson_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Shrunk Pearson-baseline similarity of film pairs sharing raters."""
    return pearson_baseline_similarity(baseline_residuals(cut_lineage(ratings(spark, base))), USER, ITEM, "resid", 100.0)


def movie_neighbors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each film's ten most similar films by shrunk Pearson-baseline similarity."""
    resid = baseline_residuals(cut_lineage(ratings(spark, base)))
    return top_neighbors(resid, USER, ITEM, "resid", shrunk_cosine(100.0), k).select(
        F.col("x").alias(ITEM), "rank", F.col("y").alias("neighbor"), "sim")


def baseline_only_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Held-out estimates mu + b_u + b_i."""
    train, test = _split(spark, base)
    return rec.baseline_only(train, test)


def cold_start_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Baseline estimates for held-out pairs with an unseen user or film."""
    train, test = _split(spark, base)
    return rec.cold_start(train, test)


def normal_predictor_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Held-out estimates drawn from a normal fitted to the train ratings."""
    train, test = _split(spark, base)
    return rec.normal_predictor(train, test)


def _knn(kind: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        train, test = _split(spark, base)
        return rec.knn(train, test, kind)
    run.__name__ = f"knn_{kind}_ratings"
    return run


knn_basic_ratings = _knn("basic")
knn_basic_ratings.__doc__ = "Similarity-weighted mean rating of the 40 most similar raters of the film."
knn_means_ratings = _knn("means")
knn_means_ratings.__doc__ = "User mean plus the weighted mean offset of similar raters."
knn_zscore_ratings = _knn("zscore")
knn_zscore_ratings.__doc__ = "User mean and spread applied to similar raters' standardized ratings."
knn_baseline_ratings = _knn("baseline")
knn_baseline_ratings.__doc__ = "Baseline estimate plus the weighted baseline residuals of similar raters."


def item_knn_baseline_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Held-out estimates b_ui plus the similarity-weighted baseline residuals of the 40 films most
    like the target, by shrunk Pearson-baseline similarity, among those the user rated.

    One baseline fit on the train rows serves both the residuals behind the
    similarity and the estimates.
    """
    train, test = _split(spark, base)
    model = rec.fit_baselines(train)
    return rec.knn(baseline_residuals(train, model), test, "baseline", baselines=model, user_based=False,
                   like=shrunk_cosine(100.0), value="resid")


def slope_one_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Slope One: the user's mean plus mean rating differences to co-rated films."""
    train, test = _split(spark, base)
    return rec.slope_one(train, test)


def top_unrated(r: DataFrame, model, n: int = 10) -> DataFrame:
    """Per user, the n unrated films with the largest baseline estimate, rounded to 9 places; ties go by title.

    For one user the estimate is mu + b_u + b_i, so the order over films is
    the order of b_i.  Films are numbered once by b_i (descending); a user
    with d rated films finds its answer among the first d + n of them and
    those behind that rounding may lift to the same estimate.  The candidate
    rows therefore number little more than |R| + n * users rather than
    users * films.
    """
    items = model.items.withColumn("_key", -F.col("b_i"))
    bucket = quantile_bucket(items, "_key", 64)
    ranked = cut_lineage(global_positions(items, [F.col("_key"), F.col(ITEM)], bucket, "_pos").select(ITEM, "b_i", "_pos"))
    # Equal rounded estimates come from b_i at most 1e-9 apart, so from the same cell or the two below it.
    cell = F.floor(F.col("b_i") * 1e9)
    cells = ranked.groupBy(cell.alias("_cell")).agg(F.min("b_i").alias("_low"), F.max("_pos").alias("_last"))
    behind = ranked.select("_pos", "b_i", F.explode(F.array(cell, cell - 1, cell - 2)).alias("_cell")).join(cells, "_cell")
    ends = behind.groupBy("_pos").agg(F.max(F.when(F.col("_low") < F.col("b_i"), F.col("_last")).otherwise(F.col("_pos"))).alias("_end"))
    deg = r.groupBy(USER).agg((F.count(F.lit(1)) + n - 1).alias("_pos")).join(ends, "_pos", "left")
    reach = deg.select(USER, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_end", "_pos"))).alias("_pos"))
    cand = (reach.join(ranked, "_pos")
            .join(r.select(USER, ITEM), [USER, ITEM], "left_anti")
            .join(model.users, USER)
            .withColumn("est", F.lit(model.mu) + F.col("b_u") + F.col("b_i")))
    w = Window.partitionBy(USER).orderBy(F.round("est", 9).desc(), F.col(ITEM).asc())
    return (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(USER, F.col("rank").cast("int"), ITEM, "est"))


def user_top_n_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """For every user, the ten unrated films with the highest baseline estimate."""
    r = cut_lineage(ratings(spark, base))
    return top_unrated(r, rec.fit_baselines(r))


def ratings_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Dense film ids by first appearance; writes the headed table, triples and name tables."""
    raw = read_table(spark, base, "movie_ratings")
    ids = dense_ids(raw, ITEM, "line_no", start=1, id_col="movie_id")
    table = raw.join(ids, ITEM).select("line_no", USER, "user_name", ITEM, RATING, "movie_id")
    out = job_path(spark, "ratings_normalize", data_version(spark, base))
    table = cut_lineage(table)
    table.write.mode("overwrite").option("header", True).csv(os.path.join(out, "ratings"))
    table.select(USER, "movie_id", RATING).write.mode("overwrite").option("header", False) \
        .csv(os.path.join(out, "triples"))
    user_names(raw).select(USER, "user_name").write.mode("overwrite").option("header", True) \
        .csv(os.path.join(out, "user_names"))
    ids.select("movie_id", ITEM).write.mode("overwrite").option("header", True) \
        .csv(os.path.join(out, "movie_names"))
    return table


def user_name_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Display name to user id (the last user carrying it); names with commas are rejected."""
    raw = read_table(spark, base, "movie_ratings")
    users = user_names(raw).withColumn("user_name", F.regexp_replace("user_name", r"[ \t\n\r\x0b\f]+$", ""))
    bad = F.col(USER).contains(",") | F.col("user_name").contains(",")
    out = job_path(spark, "user_name_lookup", data_version(spark, base))
    users.filter(bad).write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    return (users.filter(~bad).groupBy("user_name")
            .agg(F.max_by(USER, "line_no").alias(USER), F.count(F.lit(1)).alias("n_users")))
