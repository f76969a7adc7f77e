"""Rating tables: cleaning, reproducible orders, splits, folds and batches.

The order of the cleaned ratings is the seeded MD5 hash of each
(user, film) pair, so a split is the same on any cluster size and can be
recomputed by any engine.  Positions in that order are computed without a
single-partition sort (see ``tessera.operators.ordering``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_hash
from tessera.operators.ordering import ROW_BUCKET_BITS, global_positions, hash_bucket, latest_per_key

USER, ITEM, RATING = "user_id", "movie", "rating"
SPLIT_SEED = 42


def clean_ratings(raw: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """One rating per (user_id, movie) on the star scale.

    Ratings outside [lo, hi] (0 means rated without stars) and lost ones are
    dropped; a re-rating keeps the latest rated_at (null earliest), then the
    largest line_no.
    """
    kept = raw.filter((F.col(RATING) >= lo) & (F.col(RATING) <= hi))
    latest = latest_per_key(kept.select(USER, ITEM, RATING, "rated_at", "line_no"),
                            [USER, ITEM], ["rated_at", "line_no"])
    return latest.select(USER, ITEM, RATING)


def pair_hash(seed: int = SPLIT_SEED) -> Column:
    """md5_60 of ``'<seed>:' + user_id + TAB + movie``."""
    return seeded_hash(seed, F.col(USER), F.col(ITEM), sep="\t")


def positioned(ratings: DataFrame, seed: int = SPLIT_SEED, bits: int = ROW_BUCKET_BITS) -> DataFrame:
    """Add ``pos`` (0-based, hash then user then film order) and ``n`` (row count)."""
    h = ratings.withColumn("_h", pair_hash(seed))
    out = global_positions(h, [F.col("_h"), F.col(USER), F.col(ITEM)], hash_bucket("_h", bits),
                           "pos", total="n")
    return out.drop("_h")


def holdout_split(ratings: DataFrame, test_fraction: float = 0.25, seed: int = SPLIT_SEED) -> DataFrame:
    """``split`` = 'test' for the first ceil(test_fraction * n) positions, else 'train'."""
    p = positioned(ratings, seed)
    cut = F.ceil(F.lit(test_fraction) * F.col("n"))
    return p.withColumn("split", F.when(F.col("pos") < cut, "test").otherwise("train"))


def head_split(ratings: DataFrame, train_fraction: float = 0.9, seed: int = SPLIT_SEED) -> DataFrame:
    """``split`` = 'train' for the first floor(train_fraction * n) positions, else 'test'."""
    p = positioned(ratings, seed)
    cut = F.floor(F.lit(train_fraction) * F.col("n"))
    return p.withColumn("split", F.when(F.col("pos") < cut, "train").otherwise("test"))


def fold_of(pos: Column, n: Column, k: int) -> Column:
    """Fold of a position when n rows are cut into k blocks, the first n mod k one larger."""
    q = F.floor(n / F.lit(k))
    m = n - q * F.lit(k)
    boundary = (q + 1) * m
    return F.when(pos < boundary, F.floor(pos / (q + 1))) \
            .otherwise(m + F.floor((pos - boundary) / F.greatest(q, F.lit(1)))).cast("int")


def kfold(ratings: DataFrame, k: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1: consecutive blocks of the hash order, sizes differing by at most one."""
    p = positioned(ratings, seed)
    return p.withColumn("fold", fold_of(F.col("pos"), F.col("n"), k))


def sample_batches(positioned_ratings: DataFrame, size: int = 1000, batches: int = 10,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Uniform draws with replacement: slot (b, s) takes position md5_60('seed:b:s') mod n.

    The slots are generated by ``spark.range`` and joined to the ratings on
    position, so neither side passes through the driver (only the row count
    does).
    """
    spark = positioned_ratings.sparkSession
    n = positioned_ratings.select("n").first()["n"]
    slots = (spark.range(batches * size)
             .select((F.col("id") / F.lit(size)).cast("int").alias("batch"),
                     (F.col("id") % F.lit(size)).cast("int").alias("slot")))
    h = seeded_hash(seed, F.concat_ws(":", F.col("batch").cast("string"), F.col("slot").cast("string")))
    slots = slots.withColumn("pos", F.pmod(h, F.lit(n)))
    return slots.join(positioned_ratings.drop("n"), "pos").select("batch", "slot", USER, ITEM, RATING)


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Count, mean and population deviation: globally, per user and per film."""
    def agg(df):
        return df.agg(F.count(F.lit(1)).alias("n"), F.avg(RATING).alias("mean"),
                      F.coalesce(F.stddev_pop(RATING), F.lit(0.0)).alias("std_pop"))
    glob = agg(ratings).select(F.lit("global").alias("scope"), F.lit(None).cast("string").alias("id"), "*")
    users = agg(ratings.groupBy(F.col(USER).alias("id"))).select(F.lit("user").alias("scope"), "*")
    items = agg(ratings.groupBy(F.col(ITEM).alias("id"))).select(F.lit("movie").alias("scope"), "*")
    return glob.unionByName(users).unionByName(items)
