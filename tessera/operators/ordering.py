"""Order-dependent operators without a single-partition sort.

A global position (0, 1, 2, ... in a total order) is computed in three
distributed steps: every row gets a bucket that is monotone in the sort
order, rows are numbered within their bucket by a window partitioned on the
bucket, and each bucket's offset is the running total of the bucket sizes.
The offsets table has one row per bucket, a bound chosen by the caller, so
it is broadcast safely.  No step gathers the data into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import HASH_BITS

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Buckets for positions over whole tables: 2^16, so the broadcast offsets
# table never exceeds 65,536 rows, while a 10^12-row table still sorts only
# about 15 million rows per bucket.
ROW_BUCKET_BITS = 16


def hash_bucket(h: ColumnLike, bits: int = 10) -> Column:
    """Monotone bucket of a uniform 60-bit hash: its top ``bits`` bits."""
    return F.shiftright(_col(h), HASH_BITS - bits)


def quantile_bucket(df: DataFrame, col: str, n_buckets: int = 256,
                    rel_error: float = 0.001) -> Column:
    """Monotone bucket of a numeric column from approximate quantile cuts.

    The cut points (at most ``n_buckets - 1`` numbers) are the only values
    brought to the driver.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(c for c in df.approxQuantile(col, probs, rel_error) if c is not None))
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c <= F.col(col).cast("double")))


def global_positions(df: DataFrame, order_by: Sequence[ColumnLike], bucket: Column,
                     name: str = "pos", total: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    ``bucket`` must never decrease along ``order_by``.  Ties in ``order_by``
    are numbered in an arbitrary order, so callers pass a total order.  With
    ``total`` set, that column carries the row count of ``df``.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(whole).alias("_total"))
    within = Window.partitionBy("_bucket").orderBy(*[_col(c) for c in order_by])
    numbered = b.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
            .withColumn(total or "_total", F.col("_total").cast("bigint"))
            .drop("_bucket", "_rn", "_offset", *([] if total else ["_total"])))


def dense_ids(df: DataFrame, col: str, order_by: str | Sequence[str], start: int = 1,
              id_col: str | None = None, n_buckets: int = 256) -> DataFrame:
    """Number the distinct values of ``col`` by first appearance.

    Returns ``(col, id_col)`` with ids ``start, start+1, ...`` in the order of
    each value's smallest ``order_by`` (one column, or several compared in
    turn; the first must be numeric).  Join it back to label rows.
    """
    id_col = id_col or f"{col}_id"
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    firsts = (df.groupBy(col).agg(F.min(F.struct(*[F.col(k) for k in keys])).alias("_first"))
              .select(col, *[F.col(f"_first.{k}").alias(f"_f{i}") for i, k in enumerate(keys)]))
    bucket = quantile_bucket(firsts, "_f0", n_buckets)
    ranked = global_positions(firsts, [F.col(f"_f{i}") for i in range(len(keys))] + [F.col(col)], bucket, "_pos")
    return ranked.select(col, (F.col("_pos") + start).cast("bigint").alias(id_col))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, nulls lowest.

    Expressed as ``max(struct(order..., rest...))`` so the choice is a plain
    aggregate with map-side combining; a hot key is reduced before the
    shuffle.  Columns not in ``order`` break remaining ties in table order.
    """
    key = list(key)
    order_cols = [_col(c) for c in order]
    order_names = [c if isinstance(c, str) else None for c in order]
    rest = [c for c in df.columns if c not in key and c not in order_names]
    packed = F.struct(*[oc.alias(f"_o{i}") for i, oc in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    keep = [c for c in df.columns if c not in key]
    out = [F.col(k) for k in key]
    for c in keep:
        if c in order_names:
            out.append(F.col(f"_best._o{order_names.index(c)}").alias(c))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return best.select(*out).select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """One row per ``key``: the least by ``order``, nulls lowest."""
    key = list(key)
    order_cols = [_col(c) for c in order]
    order_names = [c if isinstance(c, str) else None for c in order]
    rest = [c for c in df.columns if c not in key and c not in order_names]
    packed = F.struct(*[oc.alias(f"_o{i}") for i, oc in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*key).agg(F.min(packed).alias("_best"))
    out = [F.col(k) for k in key]
    for c in df.columns:
        if c in key:
            continue
        if c in order_names:
            out.append(F.col(f"_best._o{order_names.index(c)}").alias(c))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return best.select(*out).select(*df.columns)


def assign_batches(df: DataFrame, pos_col: str, size: int, name: str = "batch") -> DataFrame:
    """Consecutive batches of ``size`` rows by position; size <= 0 is one batch."""
    if size <= 0:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    return df.withColumn(name, F.floor(F.col(pos_col) / F.lit(size)).cast("bigint"))
