"""The trie of conversations against plain Python, on small made-up chats."""

import collections
import hashlib
import random
import re

import pytest

from tessera.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain(chats):
    """All nodes from a dict of conversation id to list of (role, text)."""
    members = collections.defaultdict(list)
    for name, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    kids = collections.defaultdict(list)
    for key in members:
        if key:
            kids[key[:-1]].append(key)
    below, rows = {}, []
    for key in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        leaves = sum(below[k][0] for k in kids[key]) or 1
        below[key] = leaves, sum(below[k][1] for k in kids[key]) + (len(members[key]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[key]) if len(chats[c]) == len(key))
        rows.append((min(members[key]), len(key), min(members[key[:-1]]) if key else None, len(members[key]),
                     len(kids[key]), *below[key], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, n):
    rng = random.Random(seed)
    said = [("user", "hello there"), ("assistant", "a  b c\td"), ("", ""), ("user", ""), ("user", "x" * 3000)]
    chats = {i * 3: rng.choices(said, (9, 4, 3, 2, 1), k=rng.choice([0, 1, 2, 3, 5, 9])) for i in range(n)}
    copied = rng.choices(said, k=300)
    return chats | {10_000 + i: list(copied) for i in range(40)} | {20_000: [*copied, said[0]], 20_001: copied[:150]}


@pytest.mark.parametrize("block", [50_000, 3, 1])
def test_nodes_match_plain_python(spark, block):
    chats = made_up(block, 120)
    rows = [(c, t if t else None, role or None, text or None, "clash") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", None)], TURNS).repartition(3)
    got = conversation_trie.conversation_trie(turns, ids, block).collect()
    assert sorted(map(tuple, got), key=str) == plain(chats)


def test_equal_turns_and_no_turns(spark):
    rows = [(1, 1, "user", "b", ""), (1, 1, "user", "a", ""), (2, 1, "user", "a", ""), (2, 1, "user", "b", ""), (2, 1, "user", "b", "")]
    got = {(r["depth"], r["n_convs"]) for r in conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert {(0, 2), (3, 1)} <= got
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
