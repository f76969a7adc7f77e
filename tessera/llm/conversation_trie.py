"""The trie of conversations that begin alike, as a table of nodes.

A conversation is the string of its turns' digests, so conversations sorted by
it stand beside those that share most with them.  Within a block of sorted
conversations, the turns that neighbours share are edges of a union-find, taken
from the deepest to none: each merge makes the node where the conversations
part.  What lies on the way to a block's first or last conversation may go on in
the next block.  These few open nodes are contracted to the sums below them and
merged across all blocks; everything else is final where it was made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import tables

DIGEST = 16
BLOCK = 50_000

MEMBERS = "same string, n_convs long, conv_id long, ends_sha256 string"
FOREST = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, node string, parent string, words long")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, least id and digest of the ids of equal conversations, which come in order.

    Ids go through the digest one after the other, so a group of any size needs no memory.
    """
    last, count, least, sha = None, 0, None, None
    for batch in batches:
        same, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        done, at = [], 0
        while at < len(same):
            end = at + 1
            while end < len(same) and same[end] == same[at]:
                end += 1
            if same[at] != last:
                if count:
                    done.append((last, count, least, sha.hexdigest()))
                last, count, least, sha = same[at], 0, ids[at], hashlib.sha256()
            sha.update(("," * (count > 0) + ",".join(map(str, ids[at:end]))).encode())
            count += end - at
            at = end
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["same", "n_convs", "conv_id", "ends_sha256"])
    if count:
        yield pa.RecordBatch.from_pydict({"same": [last], "n_convs": [count], "conv_id": [least], "ends_sha256": [sha.hexdigest()]})


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    size = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return (int(differ.argmax()) if differ.any() else size) // DIGEST


@dataclass
class Tree:
    """Conversations that share ``depth`` turns, with sums over the finished nodes below the one at that depth."""

    depth: int
    n: int
    least: int
    of: int
    open: bool
    ends: str | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    below: list[int] = field(default_factory=list)


class Forest:
    """The trie of a block of sorted, distinct conversations; nodes are rows of ``FOREST``."""

    def __init__(self, texts: list[bytes], words: list[list[int]], n: list[int], least: list[int], ends: list[str]):
        self.texts, self.words, self.rows = texts, words, []
        last = len(texts) - 1
        trees = [Tree(len(t) // DIGEST, n[i], least[i], i, i in (0, last), ends[i]) for i, t in enumerate(texts)]
        up = list(range(len(texts)))
        shared = np.array([shared_turns(a, b) for a, b in zip(texts, texts[1:])], np.int64)

        def root(i: int) -> int:
            while up[i] != i:
                up[i] = i = up[up[i]]
            return i

        for i in np.argsort(-shared, kind="stable").tolist():
            a, b = root(i), root(i + 1)
            left, right = self.raised(trees[a], int(shared[i])), self.raised(trees[b], int(shared[i]))
            if len(left.below) < len(right.below):
                left, right = right, left
            left.below += right.below
            up[b], trees[b] = a, None
            trees[a] = Tree(left.depth, left.n + right.n, min(left.least, right.least), left.of, left.open or right.open,
                            left.ends or right.ends, left.children + right.children, left.leaves + right.leaves,
                            left.saved + right.saved, left.below)
        self.finish(self.raised(trees[root(0)], 0))

    def finish(self, tree: Tree) -> tuple[int, int]:
        """Write the node at the top of ``tree``; the leaves and saved tokens from there on."""
        text, words = self.texts[tree.of], self.words[tree.of][tree.depth - 1] if tree.depth else 0
        node = parent = None
        if tree.open:
            node = hashlib.md5(text[:tree.depth * DIGEST]).hexdigest()
            parent = hashlib.md5(text[:(tree.depth - 1) * DIGEST]).hexdigest() if tree.depth else None
            leaves, saved = tree.leaves, tree.saved
        else:
            leaves, saved = tree.leaves or 1, tree.saved + (tree.n - 1) * words
        for row in tree.below:
            self.rows[row][2], self.rows[row][9] = (None, node) if tree.open else (tree.least, None)
        self.rows.append([tree.least, tree.depth, None, tree.n, tree.children, leaves, saved, tree.ends, node, parent, words])
        return leaves, saved

    def raised(self, tree: Tree, depth: int) -> Tree:
        """The same conversations as a tree of ``depth`` shared turns."""
        while tree.depth > depth:
            leaves, saved = self.finish(tree)
            above = Tree(tree.depth - 1, tree.n, tree.least, tree.of, tree.open)
            if not tree.open:  # sums over open nodes are made when all blocks have been merged
                above.children, above.leaves, above.saved, above.below = 1, leaves, saved, [len(self.rows) - 1]
            tree = above
        return tree


NAMES, TYPES = zip(*(part.split() for part in FOREST.split(", ")))


def _batches(rows: list[list]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string() if kind == "string" else pa.int64() for kind in TYPES]
    for at in range(0, len(rows), BLOCK):
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows[at:at + BLOCK]), kinds)], NAMES)


def _forests(block: int):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[] for _ in range(5)]
        for batch in batches:
            for at in range(0, len(batch), block):
                for column, more in zip(held, batch[at:at + block].columns):
                    column += more.to_pylist()
                if len(held[0]) >= block:
                    yield from _batches(Forest(*held).rows)
                    held = [[] for _ in range(5)]
        if held[0]:
            yield from _batches(Forest(*held).rows)

    return nodes


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up open nodes, which come with the deepest first, towards the root."""
    rows = [list(row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    if not rows:
        return
    places = {row[8]: row for row in rows}
    for row in rows:
        row[5] = row[5] or 1 if not row[4] else row[5]
        row[6] += (row[3] - 1) * row[10]
        if row[9] is not None:
            above = places[row[9]]
            row[2] = above[0]
            above[4], above[5], above[6] = above[4] + 1, above[5] + row[5], above[6] + row[6]
    yield from _batches(rows)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct beginning of the conversations, from none of their turns to all.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns are
    ordered by ``turn``, nulls first, and equal ones by a digest of role and text.
    A null role or text is an empty one; turns without ``conv_id`` are left out.
    ``conversations`` may list ids that count even without turns.  Other columns
    are ignored.  Per node: ``conv_id``, the least of its ``n_convs`` members;
    ``depth``; ``parent_conv_id``; ``n_children``; ``n_leaves`` and ``saved_tokens``
    of its subtree, the latter being the words that a cache of common beginnings
    would not process again; ``ends_sha256`` of the ids that end there, in order.

    A task holds ``block`` distinct conversations at once, by the digests of their
    turns, 16 bytes each, without texts.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    told = F.struct("turn", F.md5(F.concat_ws(":", F.char_length(role), role, text).cast("binary")).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    whole = (turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), told.alias("told"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told")))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
        whole = whole.join(ids, "conv_id", "full")
    whole = whole.select("conv_id", F.unhex(F.coalesce(F.array_join("told.digest", ""), F.lit(""))).alias("turns"),
                         F.coalesce("told.words", F.array().cast("array<int>")).alias("words"))
    with tables.scratch(spark, "trie") as folder:
        whole = tables.store(whole.withColumn("same", F.md5("turns")), "whole", folder)
        members = (whole.select("same", "conv_id").repartition("same").sortWithinPartitions("same", "conv_id")
                   .mapInArrow(_members, MEMBERS))
        distinct = whole.groupBy("same").agg(F.first("turns").alias("turns"), F.first("words").alias("words"))
        distinct = tables.store(distinct.join(members, "same"), "distinct", folder)
        ordered = distinct.select("turns", "words", "n_convs", "conv_id", "ends_sha256").repartitionByRange("turns").sortWithinPartitions("turns")
        nodes = tables.store(ordered.mapInArrow(_forests(block), FOREST), "forests", folder)
        sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        opened = nodes.filter("node is not null").groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
            *(F.first(name).alias(name) for name in ("depth", "parent", "words", "parent_conv_id")), *sums)
        # Two ways from the root for each block, however many conversations a block has.
        opened = tables.store(opened.select(*NAMES).repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merged, FOREST), "open", folder)
        closed = nodes.filter("node is null")
        above = opened.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        result = (closed.filter("parent is null").select(*NAMES[:8])
                  .union(closed.filter("parent is not null").drop("parent_conv_id").join(above, "parent").select(*NAMES[:8]))
                  .union(opened.select(*NAMES[:8])))
        no_end = hashlib.sha256().hexdigest()
        return tables.store(result.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(no_end))), "conversation-trie")
