"""Spelling variants: words of a corpus that differ by one letter, grouped under their frequent form.

Near words are found in a trie that is a table of edges.  A state is a word, a
position in it and a node, after the one edit was made.  All states walk the
trie together: each round joins them with the edges and moves them on by one
letter.  A state that has used up its word at a node that ends a word names a
neighbour.  The trie holds each word in both reading directions, and edits are
made in the second half only, so no walk starts at the root that all words share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.words import blocks, hash_runs, mix, powers, runs, utf8

BLOCK_BYTES = 6 << 20
LEAST_LETTERS, LEAST_COUNT = 5, 3
# Words from this length on, of which running text has hardly any, are compared by what is left without each letter.
LONG = 48

_byte = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
_LETTER = (_LOWER >= 97) & (_LOWER <= 122)
_LATIN = 0xC3  # the first of the two bytes of U+00C0 to U+00FF, and of no other character


def letter_runs(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each longest run of Latin letters begins and ends in the bytes of some texts."""
    inside = _LETTER[data] | (data == _LATIN)
    inside[1:] |= data[:-1] == _LATIN
    return runs(inside, first)


def _counter(least_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(0)
            for lo, hi in blocks(text, BLOCK_BYTES):
                data, first = utf8(text[lo:hi])
                data = _LOWER[data]
                begins, ends = letter_runs(data, first)
                long_enough = ends - begins >= least_letters
                begins, ends = begins[long_enough], ends[long_enough]
                _, at, times = np.unique(hash_runs(data, begins, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b].decode() for a, b in zip(begins[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(times)], ["word", "n"])

    return count


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and occurrences ``n`` of the words of all whole texts that are long and frequent enough.

    A word is a longest run of Latin letters (A-Z, a-z, U+00C0 to U+00FF); A-Z
    count as a-z.  ``docs`` has ``text``; a null text has no words, and repeated rows count.
    """
    counts = docs.select("text").mapInArrow(_counter(least_letters), "word string, n long")
    return counts.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _letter(key: str, position: Column | str) -> Column:
    """The letter at a position from 0, or an empty text after the last one."""
    return F.substring(key, F.col(position) + 1 if isinstance(position, str) else position + 1, F.lit(1))


def _edges(keys: DataFrame) -> DataFrame:
    """``child``, its ``node`` and all letters that may follow the child, for each edge of the trie of ``keys``."""
    ends = F.explode(F.sequence(F.lit(1), F.char_length("key"))).alias("end")
    steps = keys.select("key", ends).select(F.substring("key", F.lit(1), F.col("end")).alias("child"), _letter("key", "end").alias("letter"))
    return (steps.groupBy("child").agg(F.array_join(F.collect_set("letter"), "").alias("next"))
            .withColumn("node", F.expr("left(child, char_length(child) - 1)")))


def _walk(words: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``near`` for all pairs of short words one edit apart, some of them more than once."""
    size = F.char_length("word")
    keys = words.select(F.explode(F.array(F.concat(F.lit("<"), "word"), F.concat(F.lit(">"), F.reverse("word")))).alias("key"))
    edges = tables.store(_edges(keys), "edges", folder)
    # The half that stays is rounded up in one direction and down in the other.
    half = F.expr("1 + (char_length(key) - 1 + if(key like '>%', 1, 0)) div 2")
    starts = keys.select("key", F.explode(F.sequence(half, F.char_length("key"))).alias("at")).withColumn("node", F.expr("left(key, at)"))
    own, branch = _letter("key", "at"), F.expr("right(child, 1)")
    after = _letter("key", F.col("at") + 1)

    def state(position: Column, node: str, holds: Column) -> Column:
        return F.when(holds, F.struct(position.cast("int").alias("at"), F.col(node).alias("node")))

    # A letter equal to the one beside it is taken out or put in at the last of such places only.
    edits = F.array(
        state(F.col("at") + 1, "node", (branch == own) & (own != after)),
        state(F.col("at") + 1, "child", (branch != own) & (own != "") & F.contains("next", after)),
        state(F.col("at"), "child", (branch != own) & F.contains("next", own)))
    states = starts.join(edges, "node").select("key", F.explode(edits).alias("s")).filter("s is not null").select("key", "s.*")
    finished, step = [], 0
    while True:
        states = tables.store(states, f"states-{step}", folder)
        finished.append(states.filter(F.col("at") >= F.char_length("key")).select("key", "node"))
        going = states.filter(F.col("at") < F.char_length("key"))
        if going.isEmpty():
            break
        going = going.select("key", F.col("at") + 1, F.concat("node", _letter("key", "at")).alias("child")).toDF("key", "at", "child")
        states = (going.join(edges.select("child", "next"), "child").filter(F.contains("next", _letter("key", "at")))
                  .select("key", "at", F.col("child").alias("node")))
        step += 1
    ends = finished[0]
    for more in finished[1:]:
        ends = ends.union(more)
    ends = ends.join(keys.select(F.col("key").alias("node")), "node", "left_semi")

    def word(key: str) -> Column:
        rest = F.expr(f"substring({key}, 2)")
        return F.when(F.col(key).startswith(">"), F.reverse(rest)).otherwise(rest)

    return ends.select(word("key").alias("word"), word("node").alias("near"))


def _without_each_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each word (``cut`` -1), and of what is left of it without each of its letters."""
    for batch in batches:
        for number, word in zip(*(c.to_pylist() for c in batch.columns)):
            codes = mix(np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))
            power = powers(0x9E3779B97F4A7C15, len(codes))
            ahead = np.r_[np.uint64(0), np.cumsum(codes * power, dtype=np.uint64)]
            moved = np.r_[np.uint64(0), np.cumsum(codes[1:] * power[:-1], dtype=np.uint64)]
            rests = np.r_[ahead[-1], ahead[:-1] + moved[-1] - moved]
            yield pa.RecordBatch.from_pydict({"id": np.full(len(rests), number), "rest": rests.view(np.int64),
                                              "cut": np.arange(-1, len(codes))})


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of long words one edit apart, by equal rests.

    Words that are equal but for one place share the rest without it; there are
    no more of them than letters.
    """
    numbered = words.select(F.xxhash64("word").alias("id"), "word")
    rests = numbered.mapInArrow(_without_each_letter, "id long, rest long, cut long")
    other = rests.toDF("near_id", "rest", "near_cut")
    edit = (F.col("cut") == F.col("near_cut")) | (F.least("cut", "near_cut") < 0)
    pairs = rests.join(other, "rest").filter(edit & (F.col("id") != F.col("near_id"))).select("id", "near_id").distinct()
    pairs = pairs.join(numbered, "id").join(numbered.toDF("near_id", "near"), "near_id")
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_words(words: DataFrame, long: int = LONG) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of ``words`` that differ by one letter put in, taken out or replaced.

    ``words`` has distinct, non-null values of ``word``.  Words of ``long`` letters
    or more are not walked through the trie but found by what is left without
    each of their letters.
    """
    spark, size = words.sparkSession, F.char_length("word")
    with tables.scratch(spark, "trie") as folder:
        pairs = _walk(words.filter(size <= long).select("word"), folder).union(_long_pairs(words.filter(size >= long)))
        return tables.store(pairs.distinct(), "near-words")


def spelling_groups(words: DataFrame, long: int = LONG) -> DataFrame:
    """Each word with its more frequent spelling.

    ``words`` has ``word`` and ``n``.  ``form`` is the most frequent near word, the
    first in code-point order among equals, if it is at least twice as frequent as
    the word, else null; ``root`` is where forms lead in the end, the word itself
    if it has none.  ``n_near`` counts the near words and ``form_n`` is the count of the form.
    ``long`` is as in ``near_words``.
    """
    near = near_words(words, long).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.col1") >= 2 * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("to"))
    found = tables.store(found.select("word", "n", "n_near", "to.*"), "spelling")
    # Counts double with each form, so chains are short; every round doubles the part that is known.
    ways = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = tables.store(ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                      F.col("further").isNotNull().alias("moved")), "forms")
        if ways.filter("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return found.join(ways.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of all texts, with the spelling that each one is a variant of."""
    return spelling_groups(tables.store(count_words(docs), "words")).select("word", "form", "root", "n", "n_near", "form_n")
