"""Packing against the tokenizer library and the rules of a packed sequence."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


def test_ids_are_those_of_the_library():
    rng = random.Random(5)
    parts = ["The", " the", "  ", "\n", "\n\n", "\t", "é", "'s", "'S", "12", "½", "\u00a0", "\u2028", "\u4e2d\u6587", "\U0001f600", "<|endoftext|>", "<|end", "!?", "_", "a" * 50, "\x00", "\u0301"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    own = packing.encoding(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    want = tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [own.encode(t, allowed_special="all") for t in texts] == [w.ids for w in want]


@pytest.mark.parametrize("group", [packing.GROUP, 20])
def test_pieces_fill_sequences_without_gaps(spark, group):
    rng = random.Random(group)
    texts = [" ".join(rng.choices(["one", "two", "three,"], k=rng.randint(0, 90))) for _ in range(150)]
    rows = [*((i, t, 1) for i, t in enumerate(texts)), (150, None, 1), (151, "", 1), (152, "x y " * 5000, 1), (None, "no id", 1), (7, texts[7], 1)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), capacity=64, group=group).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    ids = [tokenizer().encode(t or "", add_special_tokens=False).ids + [0] for _, t, _ in rows]
    for (name, _, _), want in zip(rows, ids):
        pieces = sorted(documents[name], key=lambda r: r["piece"])
        if name != 7:
            assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist() == want
            assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
            assert all(r["length"] == 64 for r in pieces[1:])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r["length"] for r in got) == sum(map(len, ids))
    partial = sorted((r["length"] for r in got if r["length"] < 64), reverse=True)
    free = []
    packing.best_fit(partial, range(len(partial)), [0] * len(partial), free, 64)
    mixed = sum(any(length < 64 for _, length in parts) for parts in sequences.values())
    assert mixed <= len(free) + len(partial) // group  # rounding costs each group one sequence at most


def test_evolved_plans_beat_best_fit():
    # made-up pieces of which each three fill a sequence
    rng = np.random.default_rng(3)
    first, second = rng.integers(380, 490, 60), rng.integers(250, 300, 60)
    sizes = np.sort(np.r_[first, second, 1000 - first - second])[::-1].astype(np.int32)
    plan, free = [0] * len(sizes), []
    packing.best_fit(sizes.tolist(), range(len(sizes)), plan, free, 1000)
    island = packing.Island(sizes, 1000, 1)
    best = island.evolve([], 40)
    assert np.bincount(best, sizes).max() <= 1000 and island.cost(best)[0] < len(free)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
