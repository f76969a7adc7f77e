"""Toxicity scores from two Kneser-Ney models over characters.

One model is trained on toxic texts and one on ordinary texts.  Both fall back
on the same continuation counts, so an expression that is rare in either class
hardly moves the score.  A text's score is the mean over its characters of the
difference of the two log-likelihoods, mapped to 0..1 by a logistic curve around
the value that best parts labelled texts which neither model has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.words import blocks

ORDER, BITS = 4, 15
DISCOUNT = 0.5
ERRORS = 3
# Labelled texts per class that the models and the curve are fitted on.
SAMPLE = 10_000
SLICE = 1 << 20


def grams(text: str) -> np.ndarray:
    """Codes of all runs of ``ORDER`` characters; what is no letter is a space, and spaces do not repeat."""
    found = []
    for at in range(0, len(text), SLICE):
        part = text[max(0, at - ORDER):at + SLICE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        letter = (codes >= 97) & (codes <= 122) | (codes >= 192)
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        symbols = np.where(letter, 1 + codes % (2**BITS - 1), 0)[kept]
        symbols = np.r_[np.zeros(ORDER - 1, np.int64), symbols]
        out = np.zeros(len(symbols) - ORDER + 1, np.int64)
        for j in range(ORDER):
            out = out << BITS | symbols[j:j + len(out)]
        found.append(out if not at else out[ORDER:])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, place, *(np.bincount(place, v, len(distinct)) for v in values)


def shared_probability(codes: np.ndarray, order: int) -> np.ndarray:
    """Kneser-Ney probability of the last symbol of each distinct code, from how many symbols precede each run."""
    if order == 0:
        return np.full(len(codes), 2.0**-BITS)
    shorter, place, preceding = _sums(codes & ((1 << BITS * order) - 1), np.ones(len(codes)))
    _, context, total, follow = _sums(shorter >> BITS, preceding, np.ones(len(shorter)))
    lower = shared_probability(shorter, order - 1)
    found = (preceding - DISCOUNT + DISCOUNT * follow[context] * lower) / total[context]
    return found[place]


@dataclass
class Ratios:
    """Log ratios of the two models for the runs seen in training, by code."""

    runs: np.ndarray
    ratio: np.ndarray

    def mean(self, codes: np.ndarray) -> float:
        """The mean log ratio over a text; a new run has what both models share, a ratio of zero."""
        if not len(codes):
            return 0.0
        at = np.minimum(np.searchsorted(self.runs, codes), len(self.runs) - 1)
        return float(self.ratio[at[self.runs[at] == codes]].sum()) / len(codes)


def fit_ratios(codes: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> Ratios:
    """Both models from the counts of each distinct run in toxic and in ordinary texts.

    Only the part of a ratio beyond ``ERRORS`` standard errors of its counts
    stays, so that chance differences do not add up over a long text.
    """
    order = np.argsort(codes)
    codes, counts = codes[order], (toxic[order].astype(float), ordinary[order].astype(float))
    _, place, total, follow = _sums(codes >> BITS, sum(counts), np.ones(len(codes)))
    lower = shared_probability(codes, ORDER - 1)
    shared = (sum(counts) - DISCOUNT + DISCOUNT * follow[place] * lower) / total[place]
    logs = []
    for count in counts:
        left = np.maximum(count - DISCOUNT, 0)
        _, place, total, kept = _sums(codes >> BITS, count, left)
        total = np.maximum(total, 1)
        logs.append(np.log((left + (total - kept)[place] * shared) / total[place]))
    ratio = logs[0] - logs[1]
    error = np.sqrt(1 / (counts[0] + 0.5) + 1 / (counts[1] + 0.5))
    return Ratios(codes, np.sign(ratio) * np.maximum(np.abs(ratio) - ERRORS * error, 0))


def least_errors(ratio: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The positive ratio that parts toxic from ordinary texts with the least weight of errors."""
    order = np.argsort(ratio)
    ratio, signed = ratio[order], np.where(toxic[order] == 1, weight[order], -weight[order])
    # Errors when the texts up to each place are called ordinary, less a constant.
    errors = np.r_[0, np.cumsum(signed)]
    cuts = np.r_[0, (ratio[1:] + ratio[:-1]) / 2, ratio[-1:] * 1.01]
    usable = cuts > 0
    return float(cuts[usable][errors[usable].argmin()]) if usable.any() else 0.01


def _count_runs(batches):
    for batch in batches:
        text, toxic = batch.column(0), batch.column(1).to_numpy()
        for lo, hi in blocks(text):
            found = [grams(t or "") for t in text[lo:hi].to_pylist()]
            for kind in (0, 1):
                own = [g for g, k in zip(found, toxic[lo:hi]) if k == kind]
                codes, counts = np.unique(np.concatenate([*own, np.zeros(0, np.int64)]), return_counts=True)
                zeros = np.zeros_like(counts)
                yield pa.RecordBatch.from_pydict({"code": codes, "toxic": counts if kind else zeros,
                                                  "ordinary": zeros if kind else counts})


def _mean_ratio(shared):
    def mean(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.mean(grams(t or "")) for lo, hi in blocks(text) for t in text[lo:hi].to_pylist()],
                        pa.float64())

    return F.arrow_udf(mean, "double")


def toxicity_score(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> Column:
    """A column function result: the toxicity of ``text``, from 0 to 1.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1) for some rows of ``docs``;
    a null label or id is left out, and an id with both labels is toxic.  At most
    ``sample`` rows of each class are used, the same ones in each run.  With
    labels of one class only, every text gets that class; without any, 0.
    """
    spark = docs.sparkSession
    labels = (labelled.filter("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("_id"))
              .agg(F.max("toxic").cast("long").alias("toxic")).filter("_id is not null"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return F.lit(float(max(sizes, default=0)))
    picked = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("_id")).limit(sample) for k in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))  # two times ``sample`` rows at most
    known = tables.store(docs.select(F.col("doc_id").cast("long").alias("_id"), "text").join(chosen, "_id"), "labelled")
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "_id"), F.lit(4)) == 0
    counts = (known.filter(~for_curve).select("text", "toxic")
              .mapInArrow(_count_runs, "code long, toxic long, ordinary long")
              .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))).toArrow()
    if not len(counts):
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(fit_ratios(*(counts[c].to_numpy() for c in ("code", "toxic", "ordinary"))))
    ratio = _mean_ratio(shared)("text")
    # Each class weighs what it has among all labels.
    weight = F.when(F.col("toxic") == 1, sizes[1] / min(sizes[1], sample)).otherwise(sizes[0] / min(sizes[0], sample))
    held = known.filter(for_curve).select(ratio.alias("ratio"), "toxic", weight.alias("weight")).toArrow()
    middle = least_errors(*(held[c].to_numpy() for c in ("ratio", "toxic", "weight")))
    return 1 / (1 + F.exp((middle - ratio) * (4 / middle)))


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs = tables.read(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(tables.remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    score = toxicity_score(docs, tables.read(spark, base, "labels").select("doc_id", "toxic").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
