"""Repeatable pseudo-random numbers from keys.

Random choices (splits, folds, draws, shuffles) are a hash of a seed and a
row key rather than ``rand()``: the value does not depend on partitioning or
task retries, and another engine can reproduce it.  The hash is the first
15 hex digits of the MD5 of the UTF-8 text, read as a 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPAN = float(16 ** 15)


def md5_60(text: Column) -> Column:
    """First 15 hex digits of md5(text) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash(seed, *parts: Column, sep: str = "\t") -> Column:
    """md5_60 of ``'<seed>:' + parts joined by sep``."""
    if len(parts) == 1:
        body = parts[0].cast("string")
    else:
        body = F.concat_ws(sep, *[p.cast("string") for p in parts])
    return md5_60(F.concat(F.lit(f"{seed}:"), body))


def unit_uniform(h: Column) -> Column:
    """Map a 60-bit hash to [0, 1)."""
    return h.cast("double") / F.lit(HASH_SPAN)
