"""Near-duplicate documents by one-permutation MinHash.

Each distinct set of word shingles gets one signature from a single hash of its
shingles: the hash range is cut into bins, each bin keeps its least value, and
an empty bin takes the value of a bin that a hash of (bin, try) picks, until a
filled one is met.  Runs of bins form bands.  Sets that share a band value are a
bucket, and a bucket links its members to one centre only, so pairs grow with
the bucket, not with its square.  Further rounds pick other centres for members
that are still apart.

This joins most groups, but a member may be like others than the centres.  So
sets whose buckets still hold several groups are compared by their rarest
shingles: two sets that are alike enough share one of them, and where it stands
in either set bounds how many more they can share.  Every pair is confirmed on
the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.components import connected_components
from tessera.llm.words import NOT_SPACE, Words, blocks, hash_words, mix, windows

BANDS, BAND_BINS = 32, 4
# Rounds of centres within the buckets.
ROUNDS = 4
# Shingles are counted in this many slots (as a power of two) to tell rare ones from common ones.
SLOT_BITS = 18


def shingle_sets(text: pa.Array, n: int) -> Words:
    """The sorted distinct shingles of each row; a text of fewer than ``n`` words has one."""
    words = hash_words(text, NOT_SPACE)
    hashes, at = windows(words, n)
    rows = words.rows()[at]
    counts = np.diff(words.first)
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            own = words.hashes[words.first[short][:, None] + np.arange(size)]
            one, _ = windows(Words(own.ravel(), np.arange(0, own.size + 1, size)), size)
            hashes, rows = np.r_[hashes, one], np.r_[rows, short]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return Words(hashes[new], np.searchsorted(rows[new], np.arange(len(text) + 1)))


def signatures(sets: Words, bins: int = BANDS * BAND_BINS) -> np.ndarray:
    """One row of ``bins`` values per non-empty set; two sets agree in a bin as often as they are similar."""
    filled = np.flatnonzero(np.diff(sets.first))
    empty = np.uint64(2**64 - 1)
    least = np.full((len(sets.first) - 1, bins), empty)
    place = mix(sets.hashes)
    np.minimum.at(least.ravel(), sets.rows() * bins + (place % np.uint64(bins)).astype(np.int64), place)
    least = least[filled]
    out, tries = least.copy(), 0
    row, column = np.nonzero(out == empty)
    while len(row):
        tries += 1
        pick = (mix(column.astype(np.uint64) + np.uint64(tries << 20)) % np.uint64(bins)).astype(np.int64)
        out[row, column] = least[row, pick]
        still = out[row, column] == empty
        row, column = row[still], column[still]
    return out


def band_values(signature: np.ndarray) -> np.ndarray:
    """One hash per band of ``BAND_BINS`` bins, different between bands."""
    bins = signature.reshape(len(signature), -1, BAND_BINS)
    value = np.broadcast_to(np.arange(bins.shape[1], dtype=np.uint64), bins.shape[:2])
    for j in range(BAND_BINS):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + bins[:, :, j])
    return value.view(np.int64)


def _sketch(n: int):
    kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sketch(text: pa.Array) -> pa.Array:
        rows = []
        for lo, hi in blocks(text):
            sets = shingle_sets(text[lo:hi], n)
            bands = iter(band_values(signatures(sets)).tolist())
            for a, b in zip(sets.first, sets.first[1:]):
                own = sets.hashes[a:b]
                rows.append({"n": len(own), "digest": hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                             "bands": next(bands)} if len(own) else {"n": 0, "digest": None, "bands": None})
        return pa.array(rows, kind)

    return F.arrow_udf(sketch, "n long, digest binary, bands array<long>")


def _full_set(n: int):
    def full(text: pa.Array) -> pa.Array:
        parts = []
        for lo, hi in blocks(text):
            sets = shingle_sets(text[lo:hi], n)
            parts.append(pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(sets.hashes.view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return F.arrow_udf(full, "array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``similarity`` in a hundred."""
    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a")), "a"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("_a") + F.size("_b")).alias("total"))
            .filter(100 * F.col("shared") >= similarity * (F.col("total") - F.col("shared"))).select("a", "b"))


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        total += np.bincount(_slot(batch.column(0).flatten().to_numpy()), minlength=len(total))
    slot = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"slot": slot, "times": total[slot]})


def _rarest(shared, similarity: int):
    """The rarest shingles of each set, rarest first: so many that every set alike enough has one of them."""

    def rarest(shingles: pa.Array) -> pa.Array:
        hashes = shingles.flatten().to_numpy()
        sizes = pc.list_value_length(shingles).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.lexsort((hashes, shared.value[_slot(hashes)], np.repeat(np.arange(len(sizes)), sizes)))
        kept = np.minimum(sizes, sizes - (similarity * sizes + 99) // 100 + 1)
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)], pa.int32()),
                                        pa.array(hashes[order][place < np.repeat(kept, sizes)]))

    return F.arrow_udf(rarest, "array<long>")


def _pairs_apart(sets: DataFrame, similarity: int) -> DataFrame:
    """All pairs (a, b) of ``sets`` with different labels that may reach ``similarity``.

    Pairs within a label are never formed: of each pair, one set at least is
    outside the label that most sets with the shingle have.
    """
    spark = sets.sparkSession
    times = np.zeros(1 << SLOT_BITS, np.int64)
    slots = sets.select("shingles").mapInArrow(_slot_counts, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times"))
    slots = slots.toArrow()
    times[slots["slot"].to_numpy()] = slots["times"].to_numpy()
    rarest = _rarest(spark.sparkContext.broadcast(times), similarity)
    rare = tables.store(sets.select("id", "label", F.size("shingles").cast("long").alias("n"), rarest("shingles").alias("rarest")), "rarest")
    each = rare.select("id", "label", "n", F.posexplode("rarest").alias("place", "shingle"))
    mixed = (each.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("sets"))
             .groupBy("shingle").agg(F.max_by("label", "sets").alias("main"), F.count(F.lit(1)).alias("labels"))
             .filter("labels > 1").select("shingle", "main"))
    shared = tables.store(each.join(mixed, "shingle").select(
        "shingle", "id", "label", (F.col("n") - F.col("place")).alias("left"), "n", (F.col("label") != F.col("main")).alias("apart")), "shared")
    x, y = shared.filter("apart").alias("x"), shared.alias("y")
    # At the first shingle that two sets share, no more can follow than either has left.
    reach = (100 + similarity) * F.least("x.left", "y.left") >= similarity * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label")) & reach)
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked when their shingle sets are at least ``similarity``
    hundredths alike; ``component_id`` is the least id that links reach.  Texts
    without words, null ones included, have no shingles and no links.  Rows that
    repeat an id are one document as far as links go, and so share a component;
    a row without an id is kept and has no component.
    """
    text = F.col("text")
    sketched = tables.store(
        docs.select(F.col("doc_id").cast("long"), _sketch(shingle_words)(text).alias("s")).select("doc_id", "s.*"), "sketches")
    known = sketched.filter("doc_id is not null and n > 0")
    # One representative stands for all documents of the same set.
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    banded = classes.select("id", "n", F.explode("bands").alias("bucket"))
    busy = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select("bucket")
    members = tables.store(banded.join(busy, "bucket"), "buckets")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    same = known.select("doc_id", F.col("digest").alias("_digest"))
    sets = tables.store(rows.select(F.col("doc_id").alias("id"), _full_set(shingle_words)(text).alias("shingles")), "shingles")

    stars = tested = None
    labels = members.select("id").distinct().withColumn("label", F.col("id"))
    for turn in range(ROUNDS):
        here = members.join(labels, "id")
        order = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
        centre = here.groupBy("bucket").agg(
            F.min(F.struct(order.alias("o"), "id", "n", "label")).alias("c"),
            F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most").select("bucket", "c")
        pairs = (here.join(centre, "bucket").filter("label != c.label")
                 .filter(100 * F.least("n", "c.n") >= similarity * F.greatest("n", "c.n"))
                 .select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = tables.store(pairs, "pairs")
        if pairs.isEmpty():
            break
        tested = pairs if tested is None else tested.union(pairs)
        found = tables.store(_confirmed(pairs, sets, similarity), "links")
        stars = connected_components(found if stars is None else found.union(stars.select("id", "label")))
        labels = (members.select("id").distinct().join(stars, "id", "left")
                  .withColumn("label", F.coalesce("label", "id")))

    # The two members of a bucket of two have met in the first round.
    unsettled = (members.join(labels, "id").groupBy("bucket")
                 .agg(F.count(F.lit(1)).alias("size"), F.min("label").alias("least"), F.max("label").alias("most"))
                 .filter("size > 2 and least < most").select("bucket"))
    apart = members.join(unsettled, "bucket").select("id").distinct().join(labels, "id")
    pairs = _pairs_apart(tables.store(sets.join(apart, "id"), "apart"), similarity)
    if tested is not None:
        pairs = pairs.join(tested, ["a", "b"], "left_anti")
    found = tables.store(_confirmed(tables.store(pairs, "pairs"), sets, similarity), "links")
    if not found.isEmpty():
        stars = connected_components(found if stars is None else found.union(stars.select("id", "label")))

    # Equal sets, and rows that repeat an id, join what the representatives were linked to.
    own = same.join(classes.select(F.col("digest").alias("_digest"), "id"), "_digest").filter("doc_id != id")
    ties = own.select(F.col("id").alias("a"), F.col("doc_id").alias("b")).distinct()
    final = connected_components(ties if stars is None else ties.union(stars))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return (sketched.select("doc_id", F.col("n").alias("n_shingles"))
            .join(final.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, in the same columns."""
    groups = near_duplicates(docs, shingle_words, similarity)
    gone = groups.filter("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def minhash_near_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 0.8 alike."""
    return near_duplicates(tables.read(spark, base, "documents").select("doc_id", "text"), shingle_words=2)
