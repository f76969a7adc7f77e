"""Compare a Spark result with the same query written in SQL for DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ad_clicks", "ad_catalog", "movie_ratings", "playlist_lines", "news_titles",
          "corpus_sentences", "cloze_passages", "cloze_options", "cloze_keys", "digit_images"]


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, sql: str, base: str, rel: float = 1e-6):
    """Rows of ``df`` equal the rows of ``sql`` as multisets, floats to a tolerance."""
    cols, expected = duck_rows(sql, base)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
