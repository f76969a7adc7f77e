"""What members that share keys have in common: users by films, or films by users.

Members are cut into blocks in the order of their names.  A task holds one block
and meets the others one at a time, and it adds up some 100,000 shared keys at
once.  So neither the pairs under each key nor the pairs of members are shuffled:
what moves is the ratings, packed, once for each block.  A key or a member with
very many ratings is spread over the blocks it meets.

A likeness is a function ``like(n, a, b, total)`` of the number of shared keys of
each pair, both values under every shared key, and ``total``, which sums numbers
given for every shared key by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.ordering import global_positions
from tessera.session import cut_lineage

# Blocks hold at least BLOCK_ROWS ratings.  There are up to BLOCKS of them, and more only when each would pass BLOCK_MAX_ROWS.
BLOCK_ROWS, BLOCKS, BLOCK_MAX_ROWS = 5_000, 48, 1_000_000
# Shared keys added up at once.
STEP = 1 << 17

PACKED = ("block int, size int, shared binary, member binary, value binary, term binary, "
          "asked int, asked_shared binary, asked_member binary")


def name_ids(df: DataFrame, col: str, name: str) -> DataFrame:
    """``(col, name)``: the distinct non-null values numbered from 0 in their order."""
    ordered = df.select(col).filter(F.col(col).isNotNull()).distinct().sort(col)
    ordered = cut_lineage(ordered.withColumn("_at", F.monotonically_increasing_id()))
    placed = global_positions(ordered, ["_at"], F.shiftright("_at", 33), name)
    return cut_lineage(placed.select(col, F.col(name).cast("int").alias(name)))


def block_count(rows: int) -> int:
    return max(1, min(BLOCKS, rows // BLOCK_ROWS), rows // BLOCK_MAX_ROWS)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int, kind) -> np.ndarray:
    if not size:
        return np.empty(0, kind)
    return np.frombuffer(pa.decompress(packed, size * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _pack_block(table: pa.Table) -> pa.Table:
    """One row for a block: its ratings in the order of their keys, and the places asked for in that of their members."""
    shared, member, value, term = (table[c].to_numpy() for c in ("s", "m", "value", "term"))
    asked = table["asked"].to_numpy()
    order = np.lexsort((member, shared, asked))
    rows, places = order[:len(order) - asked.sum()], order[len(order) - asked.sum():]
    places = places[np.lexsort((shared[places], member[places]))]
    keys = np.diff(shared[rows], prepend=np.int32(0)).astype(np.int32)
    row = [table["block"][0].as_py(), len(rows), _pack(keys), _pack(member[rows]), _pack(value[rows]), _pack(term[rows]),
           len(places), _pack(shared[places]), _pack(member[places])]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4, pa.int32(), *[pa.binary()] * 2]
    return pa.table([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in PACKED.split(", ")])


class Block:
    """The ratings of ``width`` members from number ``base`` on, sorted by key; members count from the base."""

    def __init__(self, row: dict, width: int):
        size = row["size"]
        self.number, self.base, self.width = row["block"], row["block"] * width, width
        self.shared = np.cumsum(_unpack(row["shared"], size, np.int32), dtype=np.int32)
        self.member = _unpack(row["member"], size, np.int32) - self.base
        self.value, self.term = _unpack(row["value"], size, np.float64), _unpack(row["term"], size, np.float64)
        self.asked_shared = _unpack(row["asked_shared"], row["asked"], np.int32)
        self.asked_member = _unpack(row["asked_member"], row["asked"], np.int32) - self.base

    def by_member(self) -> Block:
        order = np.argsort(self.member, kind="stable")
        self.shared, self.member, self.value = self.shared[order], self.member[order], self.value[order]
        return self

    def places(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first row of each key, and how many rows it has."""
        first = np.searchsorted(self.shared, shared)
        return first, np.searchsorted(self.shared, shared, side="right") - first


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each range ``first`` to ``first + count`` written out: the range's index and the place."""
    which = np.repeat(np.arange(len(count)), count)
    return which, np.arange(len(which)) + np.repeat(first - (np.cumsum(count) - count), count)


class Pairs:
    """Pairs of a few members of one block with those of another: ``a``, ``b`` from the blocks' bases, ``n`` and ``like``."""

    def __init__(self, own: Block, other: Block, low: int, high: int, keys, a, b, like: Callable):
        cells = (high - low) * other.width
        self.dense = cells <= 4 * len(keys)
        if self.dense:
            n = np.bincount(keys, minlength=cells)
            found = np.flatnonzero(n)
            n = n[found]

            def total(values):
                return np.bincount(keys, weights=values, minlength=cells)[found]
        else:
            found, at, n = np.unique(keys, return_inverse=True, return_counts=True)

            def total(values):
                return np.bincount(at, weights=values, minlength=len(found))
        score = np.asarray(like(n, a, b, total), dtype=np.float64)
        first, second = found // other.width + low, found % other.width
        if own.number == other.number:
            apart = first != second
            found, first, second, n, score = found[apart], first[apart], second[apart], n[apart], score[apart]
        self.keys, self.a, self.b, self.n, self.score = found, first, second, n, score
        if self.dense:
            self.table = np.full(cells, np.nan)
            self.table[found] = score

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The likeness of each pair, not a number for pairs without a shared key."""
        if self.dense:
            return self.table[keys]
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.score[at], np.nan)


def _meet(own: Block, other: Block, like: Callable) -> Iterator[tuple]:
    """All pairs of two blocks, a few members at a time, with what the other block has for the places asked for."""
    first, count = other.places(own.shared)
    asked_first, asked_count = other.places(own.asked_shared)
    work = np.bincount(own.member, count, own.width) + np.bincount(own.asked_member, asked_count, own.width)
    done = np.cumsum(work)
    low = 0
    while low < own.width:
        high = max(low + 1, int(np.searchsorted(done, (done[low - 1] if low else 0) + STEP, side="right")))
        rows = slice(*np.searchsorted(own.member, (low, high)))
        which, at = _spread(first[rows], count[rows])
        if len(which):
            keys = ((own.member[rows].astype(np.int64) - low) * other.width)[which] + other.member[at]
            pairs = Pairs(own, other, low, high, keys, own.value[rows][which], other.value[at], like)
            start, stop = np.searchsorted(own.asked_member, (low, high))
            which, at = _spread(asked_first[start:stop], asked_count[start:stop])
            keys = ((own.asked_member[start:stop].astype(np.int64) - low) * other.width)[which] + other.member[at]
            yield pairs, which + start, at, pairs.find(keys)
        low = high


class Best:
    """For every place the k candidates with the largest score, rounded to 9 digits; ties go to the smaller number.

    Candidates of a place come in ascending blocks, so a later one must score more than the k-th so far.
    """

    def __init__(self, places: int, k: int):
        self.k, self.floor = k, np.full(places, -np.inf)
        self.score, self.number = np.full((places, k), -np.inf), np.full((places, k), -1, np.int32)
        self.term = np.zeros((places, k))

    def add(self, place, score, number, term) -> None:
        better = np.round(score, 9) > self.floor[place]
        if not better.any():
            return
        touched, row = np.unique(place[better], return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(touched)), self.k), row])
        score = np.concatenate([self.score[touched].ravel(), score[better]])
        number = np.concatenate([self.number[touched].ravel(), number[better]])
        term = np.concatenate([self.term[touched].ravel(), term[better]])
        order = np.lexsort((number, -np.round(score, 9), row))
        count = np.bincount(row)
        kept = order[np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count) < self.k].reshape(-1, self.k)
        self.score[touched], self.number[touched], self.term[touched] = score[kept], number[kept], term[kept]
        self.floor[touched] = np.round(score[kept[:, -1]], 9)


class AllPairs:
    """Every pair once, with a before b."""

    def __init__(self, own: Block):
        self.own = own

    def add(self, other: Block, pairs: Pairs, which, at, scores):
        keep = slice(None) if other.number > self.own.number else pairs.a < pairs.b
        yield pairs.a[keep] + self.own.base, pairs.b[keep] + other.base, pairs.n[keep], pairs.score[keep]

    def end(self):
        return ()


class Nearest:
    """The k members most like each member."""

    def __init__(self, own: Block, k: int):
        self.own, self.best = own, Best(own.width, k)

    def add(self, other: Block, pairs: Pairs, which, at, scores):
        self.best.add(pairs.a, pairs.score, pairs.b + other.base, pairs.score)
        return ()

    def end(self):
        a, rank = np.nonzero(self.best.number >= 0)
        yield a + self.own.base, self.best.number[a, rank], rank + 1, self.best.score[a, rank]


class NearestMean:
    """For each place asked for, the mean term of the k members most like its own that have its key, weighted by likeness above 0."""

    def __init__(self, own: Block, k: int):
        self.own, self.best = own, Best(len(own.asked_member), k)

    def add(self, other: Block, pairs: Pairs, which, at, scores):
        good = scores > 0
        at = at[good]
        self.best.add(which[good], scores[good], other.member[at] + other.base, other.term[at])
        return ()

    def end(self):
        used = self.best.number >= 0
        weight = np.where(used, self.best.score, 0.0)
        n = used.sum(axis=1)
        some = n > 0
        value = (weight * self.best.term).sum(axis=1)[some] / weight.sum(axis=1)[some]
        yield self.own.asked_member[some] + self.own.base, self.own.asked_shared[some], n[some], value


class MeanLikeness:
    """For each place asked for, the mean likeness of its member to those that have its key."""

    def __init__(self, own: Block):
        self.own, size = own, len(own.asked_member)
        self.total, self.n = np.zeros(size), np.zeros(size, np.int64)

    def add(self, other: Block, pairs: Pairs, which, at, scores):
        good = ~np.isnan(scores)
        self.total += np.bincount(which[good], scores[good], len(self.n))
        self.n += np.bincount(which[good], minlength=len(self.n))
        return ()

    def end(self):
        some = self.n > 0
        yield self.own.asked_member[some] + self.own.base, self.own.asked_shared[some], self.n[some], self.total[some] / self.n[some]


def _batch(columns) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["a", "b", "n", "value"])


def overlaps(ratings: DataFrame, shared: str, member: str, value: str, like: Callable, result: Callable, *, once: bool = False,
             term: str | None = None, asked: DataFrame | None = None, blocks: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(a, b, n, value)`` as ``result`` gives them, and the numbers of members (``_m``) and keys (``_s``).

    ``result(block)`` is made for each block and sees its pairs with every block,
    or with itself and later ones if ``once``.  ``asked`` holds ``(shared, member)``
    places, looked up among the ratings of their key; ``term`` is a further value to
    read there.
    """
    members, keys = name_ids(ratings, member, "_m"), name_ids(ratings, shared, "_s")
    rows = ratings.select(shared, member, F.col(value).cast("double").alias("value"),
                          F.col(term or value).cast("double").alias("term"), F.lit(0).alias("asked"))
    blocks = blocks or block_count(ratings.count())
    if asked is not None:
        none = F.lit(0.0)
        rows = rows.unionByName(asked.select(shared, member).distinct()
                                .select("*", none.alias("value"), none.alias("term"), F.lit(1).alias("asked")))
    total = members.count()
    width = max(1, -(-total // blocks))
    last = max(0, total - 1) // width
    coded = (rows.join(broadcast_if_small(members), member).join(broadcast_if_small(keys), shared)
             .select(F.floor(F.col("_m") / width).cast("int").alias("block"), F.col("_s").alias("s"), F.col("_m").alias("m"),
                     "value", "term", "asked"))
    packed = cut_lineage(coded.groupBy("block").applyInArrow(_pack_block, PACKED))

    # A block first comes as a task's own, with what it asks for, then all it meets come in turn.
    own = packed.select("*", F.col("block").alias("_to"), F.lit(-1).alias("_turn"))
    met = packed.withColumn("asked", F.lit(0)).withColumn("asked_shared", F.lit(b"")).withColumn("asked_member", F.lit(b"")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("block") if once else F.lit(last))).alias("_to"), F.col("block").alias("_turn"))

    def run(batches):
        held = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["_turn"] < 0:
                    if held is not None:
                        yield from map(_batch, held.end())
                    block = Block(row, width).by_member()
                    held = result(block)
                    continue
                other = Block(row, width)
                for step in _meet(block, other, like):
                    yield from map(_batch, held.add(other, *step))
        if held is not None:
            yield from map(_batch, held.end())

    found = (own.unionByName(met).repartitionByRange(last + 1, "_to").sortWithinPartitions("_to", "_turn")
             .mapInArrow(run, "a int, b int, n bigint, value double"))
    return found, members, keys
