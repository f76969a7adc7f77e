"""Text operators against plain Python on small made-up rows, with nulls, ties and repeated rows."""

import base64
import collections
import hashlib
import io
import random
import re
import tracemalloc
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import (
    bpe, components, decontaminate, katz, language_id, line_dedup, near_dedup, token_files, toxicity, vector_search, warc)

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
ODD = "doc_id long, text string, n_lines string, spans string"


def odd_rows(texts):
    """Made-up documents with a null text, an empty one, a repeated row and clashing column names."""
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[0], (len(rows), None, None, None), (len(rows) + 1, "", None, None), (None, "no id here", None, None)]


def test_shared_lines_stay_in_the_last_document(spark):
    line = "This line is shared by every one of these documents É"
    texts = [f"own {i}\n  {line.upper() if i == 0 else line}\t\nend" for i in range(6)]
    texts[0] = texts[0].replace(line.upper(), line.translate(str.maketrans("abc", "ABC")))
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(odd_rows(texts), ODD)).collect()}
    assert [got[i]["n_dropped"] for i in range(6)] == [1] * 5 + [0]
    assert got[2]["text"] == "own 2\nend" and got[2]["n_lines"] == 3
    assert got[6]["text"] is None and got[6]["n_lines"] == 1


@pytest.mark.parametrize("set_bytes", [1 << 20, 60])
def test_passages_are_found_whatever_the_set_size(spark, set_bytes):
    words = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(words[:20])), (2, "Short, Item"), (3, None), (4, "..")], "item_id long, text string")
    texts = [" ".join(["a", *words[3:17], "b"]), "x short item y", "clean text", " ".join(words[:12])]
    found = decontaminate.find_passages(spark.createDataFrame(odd_rows(texts), ODD), benchmark, set_bytes)
    got = {r["doc_id"]: (r["hits"]["n_words"], r["hits"]["spans"], r["hits"]["items"]) for r in found.collect()}
    assert got[0] == (16, [1, 15], ["1"]) and got[1] == (4, [1, 3], ["2"])
    assert got[2] == (2, [], []) and got[3] == (12, [], []) and got[4] == (0, [], [])
    kept = decontaminate.remove_passages(spark.createDataFrame(odd_rows(texts), ODD), benchmark)
    assert {0, 1}.isdisjoint(r["doc_id"] for r in kept.collect()) and kept.columns == ["doc_id", "text", "n_lines", "spans"]
    cut = decontaminate.remove_passages(spark.createDataFrame(odd_rows(texts), ODD), benchmark, whole_documents=False)
    assert {r["doc_id"]: r["text"] for r in cut.collect()}[1] == "x  y"


@pytest.mark.parametrize("set_bytes", [1 << 20, 20])
def test_benchmark_items_without_an_id_are_hit(spark, set_bytes):
    benchmark = spark.createDataFrame([(None, "an item without id"), (2, "another one here")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x an item without id"), (2, "another one here")], "doc_id long, text string")
    got = {r["doc_id"]: (r["hits"]["spans"], r["hits"]["items"]) for r in decontaminate.find_passages(docs, benchmark, set_bytes).collect()}
    assert got == {1: ([1, 5], []), 2: ([0, 3], ["2"])}


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(3)
    base = [[rnd.choice("abcdefghijklmnopqrstuvwxyz") * rnd.randint(1, 3) for _ in range(60)] for _ in range(12)]
    texts = []
    for words in base * 4:
        copy = list(words)
        for _ in range(rnd.randint(0, 4)):
            copy[rnd.randrange(60)] = "changed"
        texts.append(" ".join(copy))
    texts += ["one", "ONE", " "]
    rows = odd_rows(texts)
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    label = {i: i for i in sets if i is not None}
    for _ in label:
        for a in label:
            for b in label:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    for r in near_dedup.near_duplicates(spark.createDataFrame(rows, ODD), 2).collect():
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == label.get(r["doc_id"])


def test_members_of_a_large_family_are_linked_through_few_others(spark):
    shared = [f"s{i}" for i in range(100)]
    texts = [" ".join([*shared, *(f"own{i}x{j}" for j in range(3 if i in (211, 307) else 20))]) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs, 1).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (90, 90)], "a long, b long")
    got = {r["id"]: r["label"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_long_unsplit_text_is_encoded_as_the_library_does():
    codec, rnd = bpe.codec(bpe.default_tokenizer()), random.Random(1)
    for n in range(60):
        letters = "abcdefghthehe'é!?ß漢0Σ "[:rnd.choice([5, 12, 23])]
        text = "".join(rnd.choice(letters) for _ in range(rnd.randint(1, 2500))) + "<|endoftext|>" * (n % 2)
        whole = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_tree(codec.tokenizer, text, piece=rnd.choice([40, 300])).tolist() == whole
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == whole
        assert codec.decode(np.array(whole, "<u4").tobytes()) == codec.tokenizer.decode(whole, skip_special_tokens=False)


def test_token_files_give_back_every_document_in_order(spark):
    rows = odd_rows(["Some words, here!", "x" * 5000, "last one"])
    files = token_files.write_tokens(spark.createDataFrame(rows, ODD))
    got = token_files.read_tokens(files).orderBy("start").collect()
    codec = bpe.codec(bpe.default_tokenizer())
    assert collections.Counter((r["doc_id"], bytes(r["ids"])) for r in got) == collections.Counter(
        (i, codec.encode([t or ""])[0] + b"\1\0\0\0") for i, t, *_ in rows)
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    first = files.first()
    index = token_files.read_index(first["uri"])
    assert len(token_files.read_record(first["uri"], int(index[-1]["offset"]), first["kind"])) == index[-1]["tokens"]
    damaged = bytearray(token_files.frame(b"abcd"))
    damaged[13] ^= 1
    with pytest.raises(ValueError):
        token_files.unframe(memoryview(damaged))


def test_archives_give_back_pages_and_link_equal_payloads(spark):
    rows = [(5, "http://a.b/é x", "<p>same</p>"), (3, None, "<p>same</p>"), (4, "u", None), (9, "u", ""), (7, "u", "é\r\n\r\n"), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (1, 1 << 20):
        got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, archive_bytes=size)).collect()}
        assert {i: got[i]["refers_to"] for i in got} == {5: 3, 3: None, 4: None, 9: 4, 7: None, None: None}
        for i, _, html in rows:
            data = (html or "").encode()
            assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert got[i]["payload_bytes"] == len(data)


def test_zip64_members_are_located():
    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

        def read_at(self, n, at):
            return self.getvalue()[at:at + n]

    file = File()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("a/b", "w", force_zip64=True) as member:
            member.write(b"hello")
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    found = warc.members(file)
    assert list(found) == ["a/b"] and file.read_at(found["a/b"][1], found["a/b"][0]) == b"hello"


@pytest.mark.parametrize("block", [20_000, 2])
def test_search_equals_all_products(spark, block):
    rnd = np.random.default_rng(2)
    rows = [(i, rnd.integers(-9, 9, 6).tolist()) for i in range(300)] + [(i, [5] * 6) for i in range(300, 330)] + [(None, [1] * 6)]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), vector_search.F.col("vec_id") % 50 == 0, 5, block)
    expected = []
    for q, v in rows[:330:50]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i not in (q, None))[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == expected


def made_up_text(rnd, syllables, words=30):
    return " ".join("".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 3))) for _ in range(words))


def test_languages_and_toxicity_on_held_out_texts(spark):
    rnd = random.Random(4)
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"]}
    rows = [(i, made_up_text(rnd, kinds[k]), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    rows = [(i, t + (" vile brute" * 3 if i % 5 == 0 else ""), k) for i, t, k in rows]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs.drop("lang"), docs.filter("doc_id < 100")).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[900]["rejected"]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(140)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity_score(docs, labels).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(140, 200)) and 0 <= scores[900] < 0.5


def test_long_texts_in_a_language_without_labels_are_rejected(spark):
    rnd = random.Random(5)
    # Made-up languages: each has its own words over the same letters.
    words = {k: ["".join(rnd.choices("aeioulnrstkmd", k=rnd.randint(2, 7))) for _ in range(150)] for k in ("aa", "bb", "cc")}
    rows = [(i, " ".join(rnd.choices(words[k], k=rnd.choice([60, 600]))), k) for i in range(450) for k in [("aa", "bb", "cc")[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["rejected"] for r in language_id.identify(docs.drop("lang"), docs.filter("lang != 'cc' and doc_id < 300")).collect()}
    assert all(found[i] for i, _, k in rows if k == "cc")
    assert sum(found[i] for i, _, k in rows if k != "cc") <= 6


def test_adding_up_counts_takes_little_memory():
    """Made-up words: 20 blocks of texts, whose counts all go to one bucket."""
    draw = np.random.default_rng(1)
    texts = [pa.array([" ".join(map(str, draw.zipf(1.3, 20_000) % 50_000))]) for _ in range(20)]
    rows = pa.Table.from_batches([row for text in texts for row in katz._count(1)([pa.record_batch([text], ["text"])])])
    size = sum(len(value.as_py()) for value in rows["block_times"]) // 4
    tracemalloc.start()
    katz._add_up(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 * size  # bytes for each count of a block


def plain_katz(texts):
    """A function from a text to its log10 probability, with the model written out for single words and pairs."""
    sequences = [[*(t or "").translate(LOWER).split(), "</s>"] for t in texts]
    words = collections.Counter(w for s in sequences for w in s)
    pairs = collections.Counter(p for s in sequences for p in zip(["</s>", *s], s))
    total = sum(words.values())

    def discounted(counts):
        factors = katz.good_turing(collections.Counter(counts.values()))
        return {k: n * factors[n - 1] if n <= len(factors) else n for k, n in counts.items()}

    left, unseen = discounted(words), max(list(words.values()).count(1), 1) / (total + 1)
    alone = {w: x / sum(left.values()) * (1 - unseen) for w, x in left.items()}
    kept, after = discounted(pairs), {}
    for w, n in words.items():
        seen = {b: x for (a, b), x in kept.items() if a == w}
        scale = min(1, n * n / (n + 1) / sum(seen.values())) if seen else 0
        after[w] = {b: x * scale / n for b, x in seen.items()}, (1 - scale * sum(seen.values()) / n) / (1 - sum(alone[b] for b in seen))

    def probability(before, word):
        known, weight = after.get(before, ({}, 1))
        return known.get(word) or weight * alone.get(word, unseen)

    return words, alone, unseen, probability, lambda text: sum(
        np.log10(probability(a, b)) for s in [[*(text or "").translate(LOWER).split(), "</s>"]] for a, b in zip(["</s>", *s], s))


@pytest.mark.parametrize(("bucket_bytes", "frequent"), [(16 << 20, 1_000_000), (300, 5), (300, 0)])
def test_katz_scores_match_plain_python(spark, monkeypatch, bucket_bytes, frequent):
    monkeypatch.setattr(katz, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    rnd = random.Random(6)
    names = [f"W{i}" for i in range(40)]
    texts = [" ".join(rnd.choices(names, range(1, 41), k=rnd.randint(0, 14))) for _ in range(60)] + [None, "once only", "once only"]
    words, alone, unseen, probability, score = plain_katz(texts)
    for before in ["</s>", "w39", "w0", "only"]:  # all known words and a new one share the probability after each word
        assert sum(probability(before, w) for w in [*alone, None]) == pytest.approx(1)
    asked = [*texts, "W1 new W39 new", "", "W39 " * 5000]
    rows = [(i, t, "clash") for i, t in enumerate(asked)]
    got = katz.score_texts(spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, score string"),
                           spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        tokens = [*(asked[r["doc_id"]] or "").lower().split(), "</s>"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in words for w in tokens), sum(words.values()))
        assert r["score"] == pytest.approx(score(asked[r["doc_id"]]), rel=1e-5)
        base = sum(np.log10((words[w] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))) for w in tokens)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)


def test_katz_without_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert katz.score_texts(none, none).count() == 0
    assert katz.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).first()["n_known"] == 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 3000])
def test_keys_are_found_by_prefix(size):
    rnd, ends = np.random.default_rng(size), np.array([-2**63, 2**63 - 1, 0, 1, -1])
    keys = np.unique(np.r_[ends, rnd.integers(-2**63, 2**63 - 1, size)])[:size]
    known, value, _, first = katz._indexed(rnd.permutation(keys), np.zeros(size), np.zeros(size, int))
    asked = np.r_[keys, ends, rnd.integers(-2**63, 2**63 - 1, 500)]
    at, hit = katz._find(asked, known, first)
    assert (hit == np.isin(asked, keys)).all() and (known[at[hit]] == asked[hit]).all() and len(value) == size


def test_long_texts_are_joined_from_parts():
    own = bpe.codec(bpe.default_tokenizer())
    rng = random.Random(8)
    words = ["The", "naïve", "x" * 200, "end.", "don't", "é", "9", "(a)", "中文"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(n)) for n in (300, 2000, 9000)] + ["ab" * 9000 + " c"]
    want = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert min(map(len, texts)) > bpe.PIECE
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == [w.ids for w in want]
