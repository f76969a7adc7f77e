"""Row-wise projections: id rebasing and filling missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebase_ids(df: DataFrame, cols: Sequence[str], offset: int = -1, cast: str = "int") -> DataFrame:
    """Shift integer id columns by ``offset`` (one-based to zero-based by default) and cast them."""
    return df.withColumns({c: (F.col(c).cast("bigint") + F.lit(offset)).cast(cast) for c in cols})


def fill_missing(df: DataFrame, col: str, value) -> DataFrame:
    """Replace nulls in ``col`` by a constant, or by a scalar aggregate over ``df``.

    ``value`` may be a plain value or an aggregate Column such as
    ``F.avg("rate")``; the aggregate runs as one distributed job and only
    its scalar result comes back to the driver.
    """
    if isinstance(value, Column):
        value = df.agg(value).first()[0]
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))
