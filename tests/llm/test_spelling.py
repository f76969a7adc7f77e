"""Spelling variants against plain Python, on small made-up texts."""

import collections
import random
import re

import pytest

from tessera.llm import spelling

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def counted(texts):
    return collections.Counter(run.translate(LOWER) for text in texts for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""))


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def grouped(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return rows


def made_up(seed, n):
    """Random documents over few letters, so that many words are one letter apart."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abÀé", k=rng.randint(1, 9))) for _ in range(250)]
    marks = [" ", "\n", "9", "\u00a1", "\u0100", "\u4e2d", "-"]
    return ["".join(w + rng.choice(marks) for w in rng.choices(words, range(1, 251), k=60)) for _ in range(n)]


def test_counts_match_plain_python(spark):
    texts = [*made_up(1, 60), "Zebra zebra ZEBRA", None, "", "Ünder ünder \u00ff" + "a" * 70_000, "end", "end"]
    rows = spelling.count_words(spark.createDataFrame([(t, 1, 2) for t in texts], "text string, n long, word long"), 3, 2).collect()
    want = {w: n for w, n in counted(texts).items() if len(w) >= 3 and n >= 2}
    assert {r["word"]: r["n"] for r in rows} == want


@pytest.mark.parametrize("long", [48, 6])
def test_groups_match_plain_python(spark, long):
    counts = {w: n for w, n in counted(made_up(2, 80)).items() if len(w) >= 4}
    counts |= {"x" * 60: 9, "x" * 61: 4, "x" * 30 + "y" + "x" * 29: 2, "x" * 47: 1, "x" * 48: 2}
    rows = spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"), long).collect()
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert got == grouped(counts)


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
