"""Find and remove benchmark passages in training documents.

Every run of ``WINDOW`` words of a benchmark item is a window; a shorter item
is one window.  The windows are broadcast as sorted hashes in sets of bounded
size; each document is scanned once per set, and a hash hit counts only when
all its words match.  A document word inside any matching window is hit.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.words import ALPHANUMERIC, Words, blocks, hash_words, windows

WINDOW = 13
# Benchmark text that one broadcast set of windows may cover, in bytes.
SET_BYTES = 32 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
HITS_DDL = "n_words long, spans array<long>, items array<string>"


class WindowSet:
    """The windows of some benchmark items, by length, ready for lookups."""

    def __init__(self, items: list[tuple[str | None, str]]):
        found: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        words = hash_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        for (name, _), a, b in zip(items, words.first, words.first[1:]):
            own = words.hashes[a:b].tolist()
            n = min(len(own), WINDOW)
            for i in range(len(own) - n + 1 if n else 0):
                found[n][tuple(own[i:i + n])].update([] if name is None else [name])
        self.lengths = {}
        for n, by_words in found.items():
            exact = np.array(list(by_words), np.uint64).reshape(-1, n)
            hashes, _ = windows(Words(exact.ravel(), np.arange(0, exact.size + 1, n)), n)
            order = np.argsort(hashes)
            owners = list(by_words.values())
            low = np.zeros(1 << 16, bool)
            low[hashes & np.uint64(0xFFFF)] = True
            self.lengths[n] = low, hashes[order], exact[order], [sorted(owners[i]) for i in order]

    def search(self, words: Words):
        """Yield the first word, the length and the items of each window in ``words``."""
        for n, (low, hashes, exact, owners) in self.lengths.items():
            seen, at = windows(words, n)
            near = np.flatnonzero(low[seen & np.uint64(0xFFFF)])
            seen, at = seen[near], at[near]
            begin, end = np.searchsorted(hashes, seen), np.searchsorted(hashes, seen, "right")
            while len(at):  # equal hashes of different windows are tried in turn
                left = begin < end
                begin, end, at = begin[left], end[left], at[left]
                same = (words.hashes[at[:, None] + np.arange(n)] == exact[begin]).all(1)
                yield n, at[same], begin[same], owners
                begin = begin + 1


def merge(spans: np.ndarray) -> np.ndarray:
    """Join overlapping and touching [begin, end) pairs."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.c_[spans[new, 0], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(spans) - 1]]]


def _scan(known):
    """A function of the text and earlier hits that adds the hits of one set of windows."""

    def add(text: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for lo, hi in blocks(text):
            words = hash_words(text[lo:hi], ALPHANUMERIC)
            spans, items = defaultdict(list), defaultdict(set)
            for i, row in enumerate(before[lo:hi].to_pylist()):
                if row and row["spans"]:
                    spans[i].append(np.array(row["spans"]).reshape(-1, 2))
                    items[i].update(row["items"])
            for n, at, window, owners in known.value.search(words):
                rows_hit, starts = np.unique(np.searchsorted(words.first, at, "right") - 1, return_index=True)
                for i, own in zip(rows_hit.tolist(), np.split(np.c_[at, window], starts[1:])):
                    begin = own[:, 0] - words.first[i]
                    spans[i].append(np.c_[begin, begin + n])
                    items[i].update(x for w in np.unique(own[:, 1]).tolist() for x in owners[w])
            for i, count in enumerate(np.diff(words.first).tolist()):
                hit = merge(np.concatenate(spans[i])).ravel().tolist() if i in spans else []
                rows.append({"n_words": count, "spans": hit, "items": sorted(items[i]) if i in items else []})
        return pa.array(rows, HITS)

    return F.arrow_udf(add, HITS_DDL)


def find_passages(docs: DataFrame, benchmark: DataFrame, set_bytes: int = SET_BYTES) -> DataFrame:
    """Add ``hits`` to ``docs``: the word count, hit word spans and items of each text.

    ``spans`` lists begin and end of each run of hit words, in turn; ``items``
    lists the matching ``item_id`` values as strings, sorted.  ``benchmark`` may
    be of any size: it is cut into sets of about ``set_bytes``, and each further
    set is one more pass over the documents.  Null texts and texts without words
    have no hits; items without words are left out, and those without an id are hit
    but add no name to ``items``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna(subset=["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // set_bytes + 1
    marked = docs.withColumn("hits", F.lit(None).cast(f"struct<{HITS_DDL.replace(' ', ':').replace(',:', ',')}>"))
    for i in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()
        known = spark.sparkContext.broadcast(WindowSet([tuple(x) for x in own]))
        marked = marked.withColumn("hits", _scan(known)("text", "hits"))
        if i + 1 < passes:
            marked = tables.store(marked, "passages")
    return marked


def hit_words() -> Column:
    """Number of hit words in ``hits``."""
    spans = F.col("hits.spans")
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def contaminated() -> Column:
    """True where at least a twentieth of the words is hit."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("hits.n_words"))


def cut_spans(text: str | None, spans: list[int]) -> str | None:
    """``text`` without the words in ``spans`` and what stands between them."""
    if not spans:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for begin, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at:places[begin][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True) -> DataFrame:
    """``docs`` without benchmark text, in the same columns.

    Contaminated documents are dropped; with ``whole_documents=False`` every
    document stays and loses its hit words with what stands between them.
    """
    text_only = docs.select(F.struct("*").alias("_row"), F.col("text"))
    marked = find_passages(text_only, benchmark)
    if whole_documents:
        return marked.filter(~contaminated()).select("_row.*")
    clean = F.udf(cut_spans, "string", useArrow=False)("text", "hits.spans")
    return marked.select(F.col("_row").withField("text", clean).alias("_row")).select("_row.*")


def benchmark_decontamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark words and items found in each document, and whether it is contaminated."""
    docs = tables.read(spark, base, "documents").select("doc_id", "text")
    marked = find_passages(docs, tables.read(spark, base, "benchmark"))
    return marked.select("doc_id", F.col("hits.n_words").alias("n_words"), hit_words().alias("n_hit"),
                         F.size("hits.items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
                         contaminated().alias("contaminated"))
