"""Text Column helpers: cleaning, tokenizing and id padding.

All are built-in string and array expressions that run in the JVM.  Java's
``\\s`` and ``\\d`` classes are ASCII-only, which is the intended behaviour:
full-width digits and other Unicode spaces survive cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = "[ \\t\\n\\r\\f\\x0B]"

# Code points treated as CJK punctuation by ``clean_title``.
CJK_PUNCTUATION = ("\\x{3001}-\\x{3004}\\x{3008}-\\x{3011}\\x{3014}-\\x{301F}\\x{3030}"
                   "\\x{FF01}-\\x{FF0F}\\x{FF1A}-\\x{FF20}\\x{FF3B}-\\x{FF40}\\x{FF5B}-\\x{FF65}"
                   "\\x{2013}\\x{2014}\\x{2018}-\\x{201F}\\x{2026}")

# ASCII punctuation except the backslash.
ASCII_PUNCTUATION = "!\"#$%&'()*+,\\-./:;<=>?@\\[\\]^_`{|}~"


def strip_ascii_space(col: Column) -> Column:
    """Remove ASCII white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def whitespace_tokens(col: Column) -> Column:
    """Split on runs of ASCII white space, ignoring both ends; '' gives []."""
    parts = F.split(strip_ascii_space(col), f"{ASCII_SPACE}+")
    return F.filter(parts, lambda t: t != "")


def space_tokens(col: Column) -> Column:
    """Split on single spaces; '' gives ['']."""
    return F.split(col, " ")


def clean_title(col: Column) -> Column:
    """Delete, in order: '&amp;quot;', U+200B, ASCII white space, ASCII digits,
    CJK punctuation and ASCII punctuation except the backslash."""
    out = F.replace(col, F.lit("&amp;quot;"), F.lit(""))
    out = F.regexp_replace(out, "\\x{200B}", "")
    out = F.regexp_replace(out, ASCII_SPACE, "")
    out = F.regexp_replace(out, "[0-9]", "")
    out = F.regexp_replace(out, f"[{CJK_PUNCTUATION}]", "")
    out = F.regexp_replace(out, f"[{ASCII_PUNCTUATION}]", "")
    return out


def char_tokens(col: Column) -> Column:
    """The code points of ``col`` joined by single spaces (emoji stay whole)."""
    return F.array_join(F.regexp_extract_all(col, F.lit("(?s)."), 0), " ")


def word_tokens(col: Column) -> Column:
    """Lower-cased runs of letters, digits, apostrophes and hyphens, and every
    other non-space character on its own."""
    return F.regexp_extract_all(F.lower(col), F.lit("[\\p{L}\\p{Nd}'\\-]+|[^\\s\\p{L}\\p{Nd}'\\-]"), 0)


def pad_ids(ids: Column, length: int = 20, value: int = 0) -> Column:
    """Truncate or pad an id array at the end to ``length``."""
    return F.slice(F.concat(ids, F.array_repeat(F.lit(value), length)), 1, length)
