"""Packing tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut; full pieces are sequences of their own.
The other pieces are dealt into groups of bounded size, and each group is packed
by a grouping genetic algorithm: an offspring takes whole well-filled sequences
from one parent and keeps those of the other that share no piece with them;
pieces that are left go to the fullest sequence with room.  Several islands
evolve plans for a group in tasks of their own, and after each epoch the best
plan of every island also goes to the next one.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import tables
from tessera.llm.bpe import BYTE_NAMES
from tessera.llm.words import blocks

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
END_OF_DOCUMENT = 0
# How byte-level BPE files of this kind cut text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20

GROUP = 8192
ISLANDS, EPOCHS, GENERATIONS, PLANS = 3, 3, 8, 4


_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE file of the ``tokenizers`` library whose ids follow its merges, loaded once per process."""
    if path not in _ENCODINGS:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        byte = {chr(BYTE_NAMES.get(i, i)): i for i in range(256)}
        ranks = {bytes(byte[c] for c in name): i for name, i in file["model"]["vocab"].items() if name not in special}
        _ENCODINGS[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _ENCODINGS[path]


PIECES = "number long, doc_id long, piece int, start long, length int, ids binary, ids_crc32 long"


def _cut(tokenizer: str, end: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = encoding(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            names, text = batch.columns
            for lo, hi in blocks(text, BLOCK_BYTES):
                rows = []
                for name, x in zip(names[lo:hi].to_pylist(), text[lo:hi].to_pylist()):
                    ids = np.append(own.encode_to_numpy(x or "", allowed_special="all"), end).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        data = ids[a:b].tobytes()
                        rows.append((number, name, i, a, b - a, data, zlib.crc32(data)))
                        number += 1
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                                 [part.split()[0] for part in PIECES.split(", ")])

    return cut


def best_fit(sizes: list[int], items: list[int], plan: list[int], free: list[int], capacity: int) -> None:
    """Put each item into the fullest sequence with room for it, or into a new one.

    ``plan`` gets the sequence of each item; ``free`` is the room in each sequence.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    for place, room in enumerate(free):
        rooms[room].append(place)
    some = sum(1 << room for room in range(1, capacity + 1) if rooms[room])
    for item in items:
        size = sizes[item]
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
        else:
            room, place = capacity, len(free)
            free.append(capacity)
        plan[item] = place
        room -= size
        free[place] = room
        if room and not rooms[room]:
            some |= 1 << room
        rooms[room].append(place)


class Island:
    """Plans for one group of pieces, sorted by falling size; a plan is the sequence of each piece."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: int):
        self.sizes, self.capacity, self.rng = sizes, capacity, np.random.default_rng(seed)
        self.listed = sizes.tolist()

    def cost(self, plan: np.ndarray) -> tuple[int, float]:
        """Sequences in use, then how evenly the room in them is spread: one with much room is easier to empty."""
        room = self.capacity - np.bincount(plan, self.sizes)
        return len(room), -float((room * room).sum())

    def fitted(self, kept: np.ndarray) -> np.ndarray:
        """A whole plan from one that lacks some pieces, marked by -1."""
        _, plan = np.unique(kept, return_inverse=True)
        plan = plan - (kept < 0).any()
        free = (self.capacity - np.bincount(plan[kept >= 0], self.sizes[kept >= 0]).astype(np.int64)).tolist()
        whole = plan.tolist()
        best_fit(self.listed, np.flatnonzero(kept < 0).tolist(), whole, free, self.capacity)
        return np.array(whole, np.int32)

    def first(self) -> np.ndarray:
        """A random part of the pieces first, then the rest, each by falling size."""
        late = self.rng.random(len(self.sizes)) < self.rng.random() / 2
        plan = np.zeros(len(self.sizes), np.int32)
        whole, free = plan.tolist(), []
        best_fit(self.listed, np.argsort(late, kind="stable").tolist(), whole, free, self.capacity)
        return np.array(whole, np.int32)

    def offspring(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """``one`` with well-filled sequences of ``other`` put in, and without its emptiest sequences."""
        filled = np.bincount(other, self.sizes)
        well = (filled >= np.quantile(filled, 0.5)) & (self.rng.random(len(filled)) < 0.5)
        taken = well[other]
        filled = np.bincount(one, self.sizes)
        gone = (filled < np.quantile(filled, 0.1)) & (self.rng.random(len(filled)) < 0.5)
        gone[one[taken]] = True
        return self.fitted(np.where(taken, other + len(filled), np.where(gone[one], -1, one)))

    def evolve(self, plans: list[np.ndarray], generations: int) -> np.ndarray:
        """The best plan after some generations; each offspring replaces the worst plan if it is better."""
        plans = plans + [self.first() for _ in range(PLANS - len(plans))]
        costs = [self.cost(p) for p in plans]
        least = -(-int(self.sizes.sum()) // self.capacity)
        for _ in range(generations * PLANS):
            if min(costs)[0] == least:
                break
            one, other = self.rng.choice(len(plans), 2, replace=False)
            new = self.offspring(plans[one], plans[other])
            worst, cost = max(range(len(plans)), key=costs.__getitem__), self.cost(new)
            if cost < costs[worst] and cost not in costs:
                plans[worst], costs[worst] = new, cost
        return plans[min(range(len(plans)), key=costs.__getitem__)]


STATE = "group long, island int, sizes array<int>, plan array<int>, guest array<int>, sequences long, uneven double"


def _epoch(number: int, capacity: int, generations: int):
    def evolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (group, own) in enumerate(zip(batch["group"].to_pylist(), batch["island"].to_pylist())):
                sizes, *plans = (batch[name][i].values for name in ("sizes", "plan", "guest"))
                island = Island(sizes.to_numpy(), capacity, abs(group) * 10_000 + own * 100 + number)
                best = island.evolve([p.to_numpy() for p in plans if p is not None], generations)
                sequences, uneven = island.cost(best)
                yield pa.RecordBatch.from_pydict({"group": [group], "island": pa.array([own], pa.int32()), "sizes": [island.sizes], "plan": [best],
                                                  "guest": pa.nulls(1, pa.list_(pa.int32())), "sequences": [sequences], "uneven": [uneven]})

    return evolve


def pack_groups(pieces: DataFrame, capacity: int, group: int, folder: str, job: str) -> DataFrame:
    """``number``, ``length``, ``group`` and ``place``, its sequence in the group, for each of ``pieces``."""
    groups = pieces.count() // group + 1
    held = pieces.groupBy(F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("length", "number")), asc=False).alias("items"))
    held = tables.store(held, f"{job}-groups", folder)
    none = F.lit(None).cast("array<int>")
    state = held.select("group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                        F.col("items.length").alias("sizes"), none.alias("plan"), none.alias("guest"))
    ring, all_islands = Window.partitionBy("group").orderBy("island"), Window.partitionBy("group")
    for epoch in range(EPOCHS):
        state = tables.store(state.repartition("group", "island").mapInArrow(_epoch(epoch, capacity, GENERATIONS), STATE), f"{job}-{epoch}", folder)
        if epoch < EPOCHS - 1:
            guest = F.coalesce(F.lag("plan").over(ring), F.max_by("plan", "island").over(all_islands))
            state = state.withColumn("guest", guest)
    best = state.groupBy("group").agg(F.min_by("plan", F.struct("sequences", "uneven", "island")).alias("plan"))
    return (held.join(best, "group").select("group", F.explode(F.arrays_zip("items", "plan")).alias("x"))
            .select("x.items.number", "x.items.length", "group", F.col("x.plan").alias("place")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT,
                   group: int = GROUP) -> DataFrame:
    """Pieces of all documents with their place in packed sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document is its
    tokens and ``end``; a null text is an empty one.  One that is longer than a sequence
    is cut so that all pieces but the first are full.  Per piece: ``doc_id``; ``piece``
    from 0; ``start``, the tokens of the document before it; ``length``; its ``ids`` as
    little-endian unsigned 32-bit integers and their checksum ``ids_crc32``;
    ``sequence_id``; and ``offset``, its place there.  Repeated rows are packed each.

    Pieces are packed in groups of about ``group``.  Sequences that end up with much
    room are packed again with those of all other groups, as long as there are few.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = tables.store(rows.mapInArrow(_cut(path, end, capacity), PIECES), "pieces")
    with tables.scratch(spark, "packing") as folder:
        left, packed, level = pieces.filter(F.col("length") < capacity).select("number", "length"), [], 0
        while True:
            count = left.count()
            plan = pack_groups(left, capacity, group, folder, f"level-{level}")
            filled = F.sum("length").over(Window.partitionBy("group", "place"))
            plan = tables.store(plan.select("number", "length", F.lit(level).alias("level"), "group", "place", filled.alias("filled")), f"plan-{level}", folder)
            loose = plan.filter(F.col("filled") < capacity - capacity // 32)
            if count <= group or loose.count() > count // 2:
                packed.append(plan)
                break
            packed.append(plan.filter(F.col("filled") >= capacity - capacity // 32))
            left, level = loose.select("number", "length"), level + 1
        whole = packed[0]
        for more in packed[1:]:
            whole = whole.union(more)
        ahead = Window.partitionBy("level", "group", "place").orderBy("number")
        places = whole.select("number", (F.sum("length").over(ahead) - F.col("length")).alias("offset"),
                              (F.shiftleft(F.col("level").cast("long"), 58) + F.shiftleft("group", 20) + F.col("place")).alias("sequence_id"))
        places = tables.store(places, "places")
    return pieces.join(places, "number", "left").select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids", "ids_crc32",
        F.coalesce("sequence_id", -1 - F.col("number")).alias("sequence_id"), F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    packed = pack_documents(tables.read(spark, base, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
