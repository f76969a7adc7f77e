"""A Katz backoff model over word pairs, trained and evaluated as keyed tables.

A text is its words and one end mark, which also stands before the first word.
A pair's probability is its Good-Turing discounted share after its first word;
what the discounts leave goes to other words by their own probability, times a
weight that makes all words add up to one.

The log-probability of a text is a sum over its words and pairs: each word adds
its own log-probability and its backoff weight, and each known pair adds what
takes it from there to the pair's probability.  So the model is one table of
keys and values, cut into buckets by key, with a file for each.  Counts stay in
arrays of a bucket from the texts to that file, and only what is known of single
words is joined to them.  Tasks look up the most frequent keys in a broadcast
table of fixed size and send the rest to the keys' buckets, where no key is
frequent enough to make a bucket large.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.files import create, open_file
from tessera.llm.words import NOT_SPACE, blocks, hash_words, mix

END = np.uint64(1)
# Counts up to this one are discounted.
DISCOUNTED = 5
# Keys that are sent to all tasks, at most.
FREQUENT = 1_000_000
BUCKET_BYTES = 10 << 20
BLOCK_BYTES = 8 << 20
# Counting takes more memory for each byte of text than scoring does.
COUNT_BYTES = 3 << 20


def tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words with the end marks, keys of the pairs they end, and the row of each."""
    words = hash_words(text, NOT_SPACE)
    found = np.insert(words.hashes, words.first[1:], END)
    rows = np.repeat(np.arange(len(text)), np.diff(words.first) + 1)
    before = np.r_[END, found[:-1]][:len(found)]
    return found, mix(before * np.uint64(0x9E3779B97F4A7C15) + found), rows


# Numbers that only tasks read travel as bytes, which Spark passes on as they are.
PACKED = {"firsts": "<i8", "first_runs": "<i4", "seconds": "<i8", "second_at": "<i4", "block_times": "<i4", "times": "<i8",
          "docs": "<i8", "doc_at": "<i4", "keys": "<i8", "names": "<i8", "places": "<i4", "n_tokens": "<i8", "sums": "<f8"}


def _packed(name: str, values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.astype(PACKED[name], copy=False).tobytes() for v in values], pa.binary())


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(values, return_inverse=True)
    return distinct.view(np.int64), place.astype(np.int32)


def _distinct(text: pa.Array) -> tuple[np.ndarray, ...]:
    """Key, first word, second word and count of each distinct word and pair; a word is a pair after 0."""
    found, pairs, _ = tokens(text)
    keys, at, pair_times = np.unique(pairs, return_index=True, return_counts=True)
    del pairs
    words, times = np.unique(found, return_counts=True)
    first = np.r_[np.zeros_like(words), np.where(at > 0, found[at - 1], END)]
    return np.r_[words, keys], first, np.r_[words, found[at]], np.r_[times, pair_times].astype(np.int32)


def _count(buckets: int):
    """Counts of words and pairs in each block of texts, a row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(0)
            for lo, hi in blocks(text, COUNT_BYTES):
                key, first, second, times = _distinct(text[lo:hi])
                bucket = key.view(np.int64) % buckets
                del key
                order = np.lexsort((first, bucket))
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    a, a_runs = np.unique(first[part], return_counts=True)
                    b, b_at = _coded(second[part])
                    row = {"firsts": a, "first_runs": a_runs, "seconds": b, "second_at": b_at, "block_times": times[part]}
                    yield pa.RecordBatch.from_pydict({"bucket": bucket[part[:1]], **{n: _packed(n, [x]) for n, x in row.items()}})

    return count


def _level(times: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale, 16 levels for each doubling."""
    return np.floor(np.log2(times) * 16).astype(np.int64)


BLOCK_COUNTS = "bucket long, firsts binary, first_runs binary, seconds binary, second_at binary, block_times binary"
COUNTS = ("bucket long, words array<long>, word_times array<long>, first array<long>, second array<long>, "
          "small array<long>, levels array<long>, first_runs binary, second_at binary, times binary")


def _add_up(table: pa.Table) -> pa.Table:
    """The counts of a bucket in one row: its words, and its pairs in the order of their first words.

    ``small`` is how many words and how many pairs have each small count, ``levels`` how many of both each level of counts.
    """
    parts = [row for batch in table.to_batches() for row in _rows(batch)]
    firsts, seconds = (np.unique(np.concatenate([row[name] for row in parts]).view(np.uint64)) for name in ("firsts", "seconds"))
    # A pair is the places of its words among the bucket's, in one number.
    ends = np.cumsum([0, *(len(row["block_times"]) for row in parts)])
    pairs, times = np.empty(ends[-1], np.int64), np.empty(ends[-1], np.int32)
    for row, start, end in zip(parts, ends, ends[1:]):
        pairs[start:end] = np.repeat(np.searchsorted(firsts, row["firsts"].view(np.uint64)) << 32, row["first_runs"])
        pairs[start:end] |= np.searchsorted(seconds, row["seconds"].view(np.uint64))[row["second_at"]]
        times[start:end] = row["block_times"]
    del parts
    order = np.argsort(pairs)
    pairs, times = pairs[order], times[order]
    del order
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    pairs, times = pairs[new], np.add.reduceat(times, new, dtype=np.int64)
    word = int(np.searchsorted(pairs, np.searchsorted(firsts, np.uint64(1)) << 32))  # a word is a pair after 0
    small = [np.bincount(np.minimum(t, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2] for t in (times[:word], times[word:])]
    first, second = pairs[word:] >> 32, pairs & 0xFFFFFFFF
    a_runs = np.bincount(first, minlength=len(firsts))
    used = np.bincount(second[word:], minlength=len(seconds)) > 0
    b_at = (np.cumsum(used) - 1)[second[word:]]
    row = {"words": seconds[second[:word]].view(np.int64), "word_times": times[:word], "first": firsts[a_runs > 0].view(np.int64),
           "second": seconds[used].view(np.int64), "small": np.concatenate(small), "levels": np.bincount(_level(times))}
    a_runs = a_runs[a_runs > 0]
    rest = {"first_runs": a_runs, "second_at": b_at, "times": times[word:]}
    return pa.table({"bucket": table["bucket"][:1], **{name: [value] for name, value in row.items()},
                     **{name: _packed(name, [value]) for name, value in rest.items()}})


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for i in range(len(batch)):
        yield {name: np.frombuffer(column[i].as_buffer(), PACKED[name]) if name in PACKED else column[i].values.to_numpy()
               for name, column in zip(batch.schema.names, batch.columns) if name in PACKED or pa.types.is_list(column.type)}


def good_turing(with_count: dict[int, int]) -> list[float]:
    """Factors for the counts 1 to ``DISCOUNTED``, from how many items have each count; 1 where these are too few."""
    n = [with_count.get(r, 0) for r in range(DISCOUNTED + 2)]
    if not n[1]:
        return [1.0] * DISCOUNTED
    rest = (DISCOUNTED + 1) * n[-1] / n[1]
    found = [((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest) if n[r] and rest < 1 else 1.0
             for r in range(1, DISCOUNTED + 1)]
    return [x if 0 < x <= 1 else 1.0 for x in found]


def _discounted(times: Column, factors: list[float]) -> Column:
    small = F.element_at(F.array(*map(F.lit, factors)), F.least(times, F.lit(DISCOUNTED)).cast("int"))
    return times * F.when(times <= DISCOUNTED, small).otherwise(1.0)


def _discounted_pairs(row: dict[str, np.ndarray], factors: list[float]) -> np.ndarray:
    return row["times"] * np.r_[0.0, factors, 1.0][np.minimum(row["times"], DISCOUNTED + 1)]


def _of(words: np.ndarray, table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Columns of ``table`` for each of ``words``, all of which it has."""
    known = table["key"].to_numpy()
    order = np.argsort(known)
    at = order[np.searchsorted(known, words, sorter=order)]
    return [table[c].to_numpy()[at] for c in columns]


def _after(factors: list[float]):
    def sums(counts: pa.Table, words: pa.Table) -> pa.Table:
        """For each first word of a bucket's pairs: their discounted count, and the probability of their second words alone."""
        row = next(_rows(counts.to_batches()[0]))
        (alone,), place = _of(row["second"], words, "p"), np.repeat(np.arange(len(row["first"])), row["first_runs"])
        return pa.table({"key": row["first"], "seen": np.bincount(place, _discounted_pairs(row, factors), len(row["first"])),
                         "covered": np.bincount(place, alone[row["second_at"]], len(row["first"]))})

    return sums


MODEL = "bucket long, uri string, top_key array<long>, top_value array<double>, top_times array<long>"


def _write_bucket(folder: str, factors: list[float], least: int):
    def write(counts: pa.Table, words: pa.Table) -> pa.Table:
        """Write the keys of a bucket with their values to a file; those with counts of a level from ``least`` on are also returned."""
        row = next(_rows(counts.to_batches()[0]))
        own, = _of(row["words"], words, "value")
        (alone,), (share,) = _of(row["second"], words, "p"), _of(row["first"], words, "share")
        first = np.repeat(row["first"], row["first_runs"]).view(np.uint64)
        pairs = mix(first * np.uint64(0x9E3779B97F4A7C15) + row["second"][row["second_at"]].view(np.uint64)).view(np.int64)
        value = np.log10(_discounted_pairs(row, factors)) + np.repeat(share, row["first_runs"]) - np.log10(alone)[row["second_at"]]
        key, value = np.r_[row["words"], pairs], np.r_[own, value]
        times = np.r_[row["word_times"], np.zeros(len(pairs), np.int64)]
        top = _level(np.r_[row["word_times"], row["times"]]) >= least
        order = np.argsort(key)
        # A retried task writes a file of its own; the stored list names those that count.
        uri = f"{folder}/{uuid.uuid4().hex}.parquet"
        with create(uri) as out:
            pq.write_table(pa.table({"key": key[order], "value": value[order].astype(np.float32), "times": times[order]}), out,
                           use_dictionary=["times"], column_encoding={"key": "DELTA_BINARY_PACKED", "value": "PLAIN"})
        return pa.table({"bucket": counts["bucket"], "uri": [uri], "top_key": [key[top]], "top_value": [value[top]], "top_times": [times[top]]})

    return write


class Model:
    """Keys with their values in a file per bucket, the most frequent ones at hand, and the totals that scoring needs."""

    def __init__(self, texts: DataFrame, buckets: int, folder: str):
        self.buckets = buckets
        with tables.scratch(texts.sparkSession, "counts") as counts:
            self.files = self._train(texts, buckets, counts, folder)
        top = self.files.select(F.explode(F.arrays_zip("top_key", "top_value", "top_times")).alias("x")).select("x.*").toArrow()
        self.frequent = _indexed(*(top[i].to_numpy() for i in range(3)))

    def _train(self, texts: DataFrame, buckets: int, scratch: str, folder: str) -> DataFrame:
        counted = (texts.select("text").mapInArrow(_count(buckets), BLOCK_COUNTS)
                   .groupBy("bucket").applyInArrow(_add_up, COUNTS))
        counts = tables.store(counted, "counts", scratch)

        def sums(name: str) -> dict[int, int]:
            """The sum over all buckets at each place of a short array."""
            return dict(counts.select(F.posexplode(name)).groupBy("pos").agg(F.sum("col")).toPandas().itertuples(index=False, name=None))

        small, levels = sums("small"), sums("levels")
        of_words, of_pairs = (good_turing({r: small.get(at + r - 1, 0) for r in range(1, DISCOUNTED + 2)}) for at in (0, DISCOUNTED + 1))
        # The lowest level of counts at which no more than FREQUENT keys lie at or above it.
        kept, least = 0, max(levels, default=-1) + 1
        while least and kept + levels[least - 1] <= FREQUENT:
            least -= 1
            kept += levels[least]
        words = counts.select(F.explode(F.arrays_zip("words", "word_times")).alias("x")).select(F.col("x.words").alias("key"), F.col("x.word_times").alias("times"))
        total, self.distinct = words.agg(F.sum("times"), F.count(F.lit(1))).first()
        self.total = total or 0
        mass = words.agg(F.sum(_discounted(F.col("times"), of_words))).first()[0] or 1.0
        # The share of new words is that of words seen once, as one more word.
        self.unseen = max(small.get(0, 0), 1) / (self.total + 1)
        words = words.withColumn("p", _discounted(F.col("times"), of_words) / mass * (1 - self.unseen))

        def with_words(names: list[str], known: DataFrame) -> DataFrame:
            """What is known of each word that a bucket's arrays name."""
            return counts.select(F.col("bucket").alias("of"), F.explode(F.array_distinct(F.concat(*names))).alias("key")).join(known, "key").groupBy("of")

        grouped = counts.groupBy("bucket")
        after = (grouped.cogroup(with_words(["second"], words.select("key", "p"))).applyInArrow(_after(of_pairs), "key long, seen double, covered double")
                 .groupBy("key").agg(F.sum("seen").alias("seen"), F.sum("covered").alias("covered")))
        # At least one count in all after a word goes to backoff.
        most = F.col("times") * F.col("times") / (F.col("times") + 1)
        words = words.join(after, "key", "left").withColumn("scale", F.least(F.lit(1.0), most / F.col("seen")))
        weight = F.coalesce((1 - F.col("scale") * F.col("seen") / F.col("times")) / (1 - F.col("covered")), F.lit(1.0))
        words = tables.store(words.select("key", "p", F.log10(F.col("p") * weight).alias("value"),
                                          F.log10(F.col("scale") / F.col("times") / weight).alias("share")), "words", scratch)
        return tables.store(grouped.cogroup(with_words(["words", "first", "second"], words))
                            .applyInArrow(_write_bucket(folder, of_pairs, least), MODEL), "model", folder)


def _indexed(key: np.ndarray, value: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same in the order of the keys, and the place of the first key with each prefix.

    Keys are evenly spread hashes and there are more prefixes than keys, so few keys share a prefix.
    """
    order = np.argsort(key, kind="stable")
    key, bits = key[order], len(key).bit_length() + 1
    first = np.searchsorted(key >> (64 - bits), np.arange(-(1 << bits - 1), 1 << bits - 1))
    return key, value[order], times[order], np.minimum(first, len(key) - 1).astype(np.int32)


def _find(keys: np.ndarray, known: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int32), np.zeros(len(keys), bool)
    at = first[(keys >> (65 - len(first).bit_length())) + len(first) // 2]
    behind = np.flatnonzero(known[at] < keys)
    while len(behind):
        behind = behind[at[behind] < len(known) - 1]
        at[behind] += 1
        behind = behind[known[at[behind]] < keys[behind]]
    return at, known[at] == keys


def _look_up(keys: np.ndarray, rows: np.ndarray, count: int, table: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the sums of values, of known words and of their logarithms; and which keys were found."""
    known, value, times, first = table
    at, hit = _find(keys, known, first)
    at, rows = at[hit], rows[hit]
    word = times[at] > 0
    sums = [np.bincount(rows, value[at], count), np.bincount(rows[word], minlength=count).astype(float),
            np.bincount(rows[word], np.log10(times[at[word]] + 0.1), count)]
    return np.stack(sums, 1), hit


OPEN = "bucket long, block long, docs binary, doc_at binary, keys binary, n_tokens binary, sums binary"


SUMS = ("value", "known", "logs", "n", "copies")


def _ask(shared, buckets: int):
    """The other keys of each block of texts by bucket; the sums over frequent keys go to any bucket."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            names, text = batch.column(0).to_numpy(), batch.column(1)
            for lo, hi in blocks(text, BLOCK_BYTES):
                found, pairs, rows = tokens(text[lo:hi])
                keys, rows, own = np.r_[found, pairs].view(np.int64), np.r_[rows, rows], names[lo:hi]
                sums, hit = _look_up(keys, rows, hi - lo, shared.value)
                none = np.zeros(0, np.int64)
                block += 1
                parts = [(block % buckets, own, none.astype(np.int32), none, np.bincount(rows, minlength=hi - lo) // 2, sums.ravel())]
                keys, rows = keys[~hit], rows[~hit]
                bucket = keys % buckets  # never negative, as in the model's table
                order = np.argsort(bucket, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                    docs, at = np.unique(rows[part], return_inverse=True)
                    parts.append((int(bucket[part[0]]), docs, at.astype(np.int32), keys[part], none, none.astype(float)))
                for part in parts:
                    yield pa.RecordBatch.from_pydict(
                        {"bucket": [part[0]], "block": [block],
                         **{n: _packed(n, [x]) for n, x in zip(("docs", "doc_at", "keys", "n_tokens", "sums"), part[1:])}})

    return ask


ANSWERS = "block long, names binary, n_tokens binary, places binary, sums binary"


def _answer(asked: pa.Table, files: pa.Table) -> pa.Table:
    """For each block, the sums of its texts over the keys of one bucket; texts are told by their place in the block."""
    table = _indexed(*(np.zeros(0, kind) for kind in (np.int64, np.float32, np.int64)))
    if len(files):
        with open_file(files["uri"][0].as_py()) as file:
            table = _indexed(*(c.to_numpy() for c in pq.read_table(file).columns))
    found = {name: [] for name in ("names", "n_tokens", "places", "sums")}
    for row in (r for batch in asked.to_batches() for r in _rows(batch)):
        if len(row["sums"]):
            names, docs, sums = row["docs"], np.arange(len(row["docs"])), row["sums"].reshape(-1, 3)
        else:
            sums, _ = _look_up(row["keys"], row["doc_at"], len(row["docs"]), table)
            some = sums.any(axis=1)
            names, docs, sums = row["docs"][:0], row["docs"][some], sums[some]
        for name, values in zip(found, (names, row["n_tokens"], docs, sums.T.ravel())):
            found[name].append(values)
    return pa.table({"block": asked["block"], **{name: _packed(name, values) for name, values in found.items()}})


def _of_block(answers: pa.Table) -> pa.Table:
    """The sums of each text of a block over all buckets."""
    rows = [r for batch in answers.to_batches() for r in _rows(batch)]
    own = next(r for r in rows if len(r["names"]))
    sums = np.zeros((3, len(own["names"])))
    for row in rows:
        sums[:, row["places"]] += row["sums"].reshape(3, -1)
    return pa.table({"doc": own["names"], **dict(zip(SUMS, (*sums, own["n_tokens"].astype(float), np.ones(len(own["names"])))))})


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model is trained on all texts of ``training``.  ``score`` is the log10
    probability of the whole text by the model; ``base_score`` is that by single
    words with a tenth added to each count.  A null text is an empty one, which
    has only the end mark.  ``docs`` has ``doc_id`` and ``text``; other columns
    pass through, and columns with the new names are replaced.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Equal rows have one name and equal sums, which are divided by their number.
    named = docs.select(F.struct("*").alias("_row"), F.xxhash64("doc_id", "text").alias("_doc"))
    with tables.scratch(spark, "katz") as folder:
        model = Model(training, size // BUCKET_BYTES + 1, folder)
        shared = spark.sparkContext.broadcast(model.frequent)
        asked = named.select("_doc", "_row.text").mapInArrow(_ask(shared, model.buckets), OPEN)
        sums = (asked.groupBy("bucket").cogroup(model.files.select("bucket", "uri").groupBy("bucket"))
                .applyInArrow(_answer, ANSWERS).groupBy("block")
                .applyInArrow(_of_block, ", ".join(["doc long", *(f"{name} double" for name in SUMS)]))
                .groupBy(F.col("doc").alias("_doc")).agg(*(F.sum(name).alias(name) for name in SUMS)))
        sums = tables.store(sums, "text-scores")
    each = {name: F.col(name) / F.col("copies") for name in SUMS}
    new = each["n"] - each["known"]
    scores = {"n_tokens": F.round(each["n"]).cast("long"), "n_known": F.round(each["known"]).cast("long"),
              "train_tokens": F.lit(model.total).cast("long"),
              "base_score": each["logs"] - new - each["n"] * float(np.log10(model.total + 0.1 * (model.distinct + 1))),
              "score": each["value"] + new * float(np.log10(model.unseen))}
    # Single fields, so that a text that nobody asks for does not go through the join.
    kept = [F.col("_row").getField(name).alias(name) for name in docs.columns if name.lower() not in scores]
    return named.join(sums, "_doc").select(*kept, *(value.alias(name) for name, value in scores.items()))


def lm_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of all documents by a model of nine tenths of them."""
    docs = tables.read(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(tables.remainder(F.col("doc_id"), 10) == 0, F.lit(False))
    scored = score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
