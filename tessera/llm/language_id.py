"""Language of a text by the nearest centroid.

A text is a vector of hashed one- to three-letter sequences, weighted by TF-IDF
and scaled to length one.  The sampled texts of each language are clustered into
a few centroids, as a language has several kinds of text.  A new text gets the
language of the centroid with the largest cosine, and is rejected when even that
one is too far away.  Cosines grow with the length of a text, so the limit does
too: it is what labelled texts hardly ever reach with the other languages, as if
their own were unknown, unless texts in their own language fall below that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.words import blocks

WIDTH_BITS, LONGEST = 12, 3
CENTROIDS, ITERATIONS = 4, 10
# Texts per language, and languages, that the centroids are fitted on.
SAMPLE, LANGUAGES = 500, 1000
# Texts per language that limits are measured on, and texts of like length behind each limit.
MEASURED, LIKE_LENGTH = 100, 50
SLICE = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def sequence_counts(text: str) -> np.ndarray:
    """Counts of hashed letter sequences; other characters stand for one space."""
    counts = np.zeros(1 << WIDTH_BITS, np.int64)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        symbols = np.r_[0, np.where(letter, codes, 0)[kept], 0].astype(np.uint32)
        if not letter.any():
            continue
        runs = np.zeros(len(symbols), np.uint32)
        for n in range(1, LONGEST + 1):
            runs = (runs[:len(symbols) - n + 1] + symbols[n - 1:] + np.uint32(n)) * np.uint32(2654435761)
            runs ^= runs >> np.uint32(15)
            counts += np.bincount((runs * np.uint32(2246822519)) >> np.uint32(32 - WIDTH_BITS), minlength=len(counts))
    return counts


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one."""
    rows = np.log1p(counts) * rarity
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, count: int = CENTROIDS) -> np.ndarray:
    """Centroids of length one by k-means on cosine, started from texts far from each other."""
    start, near = [0], rows @ rows[0]
    while len(start) < min(count, len(rows)):
        start.append(int(near.argmin()))
        near = np.maximum(near, rows @ rows[start[-1]])
    centres = rows[start]
    for _ in range(ITERATIONS):
        own = (rows @ centres.T).argmax(1)
        sums = np.stack([rows[own == i].sum(0) for i in range(len(centres))])
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-12), centres)
    return centres


def _frequencies(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"texts": [len(group)], "found": [(np.stack(group["counts"]) > 0).sum(0)]})


def least_cosines(length: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and the least cosine at each, from texts' cosines to their own and to the nearest other language.

    No limit is so high that it rejects more than a hundredth of the texts it comes from.
    """
    order = np.argsort(length, kind="stable")
    found = []
    for part in np.array_split(order, min(20, max(1, len(order) // LIKE_LENGTH))) if len(order) else []:
        low, high = np.quantile(own[part], 0.01), np.quantile(other[part], 0.99)
        found.append((np.median(length[part]), min(low, high)))
    return tuple(np.array(found or [(1, 0)], float).T)


def least_cosine(length: int, limits: tuple[np.ndarray, np.ndarray]) -> float:
    """The limit for a text of ``length`` sequences; below the shortest known length it falls with the root."""
    lengths, cosines = limits
    return float(np.interp(np.log(length), np.log(lengths), cosines) * min(1, length / lengths[0]) ** 0.5)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray, np.ndarray, tuple]:
    """Languages and vectors of all centroids, the inverse document frequencies and the least cosines.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null are left
    out.  At most ``sample`` texts of each of the ``LANGUAGES`` most frequent
    languages are used, the same ones in each run.
    """
    rows = labelled.dropna(subset=["doc_id", "text", "lang"])
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "lang").limit(LANGUAGES)
    order = F.xxhash64(F.col("doc_id").cast("long"))
    # A hash keeps about one and a half times the sample before the rows are ranked.
    share = F.pmod(order, F.lit(1 << 20)) / (1 << 20)
    near = rows.join(F.broadcast(sizes), "lang").filter(share * F.col("_n") < 1.5 * sample + 50)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "text"))

    def count(text: pa.Array) -> pa.Array:
        return pa.array([sequence_counts(t) for t in text.to_pylist()], pa.list_(pa.int64()))

    known = tables.store(near.withColumn("_rank", rank).filter(F.col("_rank") <= sample)
                         .select("lang", "_rank", F.arrow_udf(count, "array<long>")("text").alias("counts")), "languages")
    parts = known.groupBy("lang").applyInPandas(_frequencies, "texts long, found array<long>").toPandas()
    if not len(parts):
        return [], np.zeros((0, 1 << WIDTH_BITS)), np.ones(1 << WIDTH_BITS), least_cosines(*np.zeros((3, 0)))
    rarity = np.log((1 + parts["texts"].sum()) / (1 + np.stack(parts["found"]).sum(0))) + 1

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        rows = weighted(np.stack(group["counts"]), rarity)
        found, trial = cluster(rows), cluster(rows[group["_rank"] % 2 == 1])
        return pd.DataFrame({"lang": group["lang"].iloc[0], "trial": [False] * len(found) + [True] * len(trial),
                             "centre": [*found, *trial]})

    found = known.groupBy("lang").applyInPandas(centres, "lang string, trial boolean, centre array<double>").toPandas()
    found = found.sort_values("lang", kind="stable")
    final, trial = found[~found["trial"]], found[found["trial"]]
    shared = labelled.sparkSession.sparkContext.broadcast((trial["lang"].to_numpy(), np.stack(trial["centre"])))

    def measure(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, vectors = shared.value
        for group in groups:
            if len(group):
                counts = np.stack(group["counts"])
                cosine = weighted(counts, rarity) @ vectors.T
                same = group["lang"].to_numpy()[:, None] == names
                yield pd.DataFrame({"length": counts.sum(1), "own": np.where(same, cosine, 0).max(1),
                                    "other": np.where(same, 0, cosine).max(1)})

    # The trial centroids come from every other text, and the texts between are measured.
    measured = (known.filter((F.col("_rank") % 2 == 0) & (F.col("_rank") <= 2 * MEASURED))
                .mapInPandas(measure, "length long, own double, other double").filter("length > 0").toPandas())
    limits = least_cosines(*(measured[name].to_numpy() for name in ("length", "own", "other")))
    return final["lang"].tolist(), np.stack(final["centre"]), rarity, limits


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine) and ``rejected`` to ``docs``, from its ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0 and rejected, as
    are all texts if nothing was learned.  A rejected text with letters still
    names the nearest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled))

    def nearest(text: pa.Array) -> pa.Array:
        names, centres, rarity, limits = shared.value
        found = []
        for lo, hi in blocks(text, 1 << 20):
            for counts in (sequence_counts(t or "") for t in text[lo:hi].to_pylist()):
                if not names or not counts.any():
                    found.append((UNKNOWN, 0.0, True))
                    continue
                cosine = (weighted(counts[None], rarity) @ centres.T)[0]
                score = float(min(1, max(0, cosine.max())))
                found.append((names[int(cosine.argmax())], score, score < least_cosine(counts.sum(), limits)))
        return pa.array([{"lang": a, "score": b, "rejected": c} for a, b, c in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    best = F.arrow_udf(nearest, "lang string, score double, rejected boolean")("text")
    row = F.col("_row")
    for name, value in (("lang_pred", F.col("_best.lang")), ("score", F.col("_best.score")),
                        ("rejected", F.col("_best.rejected"))):
        row = row.withField(name, value)
    return (docs.select(F.struct("*").alias("_row"), "text").select("_row", best.alias("_best"))
            .select(row.alias("_row")).select("_row.*"))


def language_id(spark: SparkSession, base: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them."""
    docs = tables.read(spark, base, "documents")
    held_out = F.coalesce(tables.remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    found = identify(docs.select("doc_id", "text"), docs.select("doc_id", "text", "lang").filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
