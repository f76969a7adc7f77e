import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.ngram import discounts_from, fit_kneser_ney, ngram_counts, score_tokens
from tessera.plans import language as lp
from tests.oracle import assert_same


def test_counts_match_sql(spark, small_dir):
    assert_same(lp.ngram_counts(spark, small_dir), lp.NGRAM_COUNTS_SQL, small_dir)


def test_counts_match_sql_odd(spark, odd_dir):
    assert_same(lp.ngram_counts(spark, odd_dir), lp.NGRAM_COUNTS_SQL, odd_dir)


def test_discounts_match_sql(spark, small_dir):
    assert_same(lp.kn_discounts(spark, small_dir), lp.KN_DISCOUNTS_SQL, small_dir)


def test_bigram_counts_small_case(spark):
    df = spark.createDataFrame([(1, ["a", "b"])], "sent_id long, tokens array<string>")
    got = {(r["n"], r["ngram"]): r["count"] for r in ngram_counts(df, 2).collect()}
    assert got[(2, "<s> a")] == 1 and got[(2, "a b")] == 1 and got[(2, "b </s>")] == 1


def test_discounts_small_case():
    assert discounts_from(4, 2, 1, 1) == pytest.approx((0.5, 1.25, 1.0))


def _toy(spark):
    rows = [(1, "a b a c"), (2, "b a b"), (3, "c c a"), (4, "a b c a b"), (5, "a b a c")]
    return spark.createDataFrame([(i, t.split()) for i, t in rows], "sent_id long, tokens array<string>")


@pytest.mark.parametrize("order", [2, 3])
def test_distributions_sum_to_one(spark, order):
    model = fit_kneser_ney(_toy(spark), order)
    t = model.table.collect()
    vocab = [r["word"] for r in t if r["n"] == 1 and r["word"] != "<s>"]
    lookup = {r["ngram"]: (r["log10_p"], r["log10_backoff"]) for r in t}

    def prob(ctx, w):
        # Brute-force backoff scoring of one word after a context.
        for m in range(len(ctx), -1, -1):
            key = " ".join(ctx[len(ctx) - m:] + [w])
            if key in lookup:
                s = lookup[key][0]
                for j in range(m + 1, len(ctx) + 1):
                    c = " ".join(ctx[len(ctx) - j:])
                    if c in lookup and lookup[c][1] is not None:
                        s += lookup[c][1]
                return 10 ** s
        raise AssertionError
    contexts = {r["context"] for r in t if r["n"] >= 2}
    for c in contexts | {""}:
        ctx = c.split() if c else []
        total = sum(prob(ctx, w) for w in vocab)
        assert total == pytest.approx(1.0, abs=1e-6), c


def test_scores_match_brute_force(spark):
    model = fit_kneser_ney(_toy(spark), 3)
    lookup = {r["ngram"]: (r["log10_p"], r["log10_backoff"]) for r in model.table.collect()}
    sents = spark.createDataFrame([(1, ["a", "b", "z"]), (2, [])], "sent_id long, tokens array<string>")
    got = {r["sent_id"]: r for r in lp.score_sentences(model, sents).collect()}

    def score(words):
        words = ["<s>"] + [w if w in lookup else "<unk>" for w in words] + ["</s>"]
        total = 0.0
        for i in range(1, len(words)):
            ctx = words[max(0, i - 2):i]
            for m in range(len(ctx), -1, -1):
                key = " ".join(ctx[len(ctx) - m:] + [words[i]])
                if key in lookup:
                    s = lookup[key][0]
                    for j in range(m + 1, len(ctx) + 1):
                        c = " ".join(ctx[len(ctx) - j:])
                        if c in lookup and lookup[c][1] is not None:
                            s += lookup[c][1]
                    total += s
                    break
        return total
    assert got[1]["log10_prob"] == pytest.approx(score(["a", "b", "z"]))
    assert got[1]["n_oov"] == 1 and got[1]["n_tokens"] == 4
    assert got[2]["log10_prob"] == pytest.approx(score([])) and got[2]["n_tokens"] == 1


def test_arpa_round_trip(spark, small_dir):
    back = lp.ngram_arpa_export(spark, small_dir)
    model = lp.train_model(spark, small_dir, 3).table
    joined = back.join(model.select("ngram", F.col("log10_p").alias("p"), F.col("log10_backoff").alias("b"), F.col("n").alias("m")), "ngram", "full")
    bad = joined.filter(F.col("p").isNull() | F.col("log10_p").isNull() | (F.abs(F.col("p") - F.col("log10_p")) > 1e-9)
                        | (F.col("n") != F.col("m"))
                        | ~F.coalesce(F.abs(F.col("b") - F.col("log10_backoff")) < 1e-9, F.col("b").isNull() & F.col("log10_backoff").isNull()))
    assert bad.count() == 0


def test_perplexity_and_cloze_run(spark, small_dir):
    ppl = {r["lm_order"]: r for r in lp.heldout_perplexity(spark, small_dir, orders=(2, 3)).collect()}
    assert ppl[2]["tokens"] == ppl[3]["tokens"] and ppl[2]["ppl_with_oov"] > 1
    solved = lp.cloze_solving(spark, small_dir).collect()
    assert solved and all(r["choice"] in "ABCD" for r in solved)


def test_shared_counts_give_the_same_perplexity(spark, small_dir):
    shared = {r["lm_order"]: r for r in lp.heldout_perplexity(spark, small_dir, orders=(2, 4)).collect()}
    valid = lp.corpus(spark, small_dir, "valid", keep_empty=True)
    for order in (2, 4):
        alone = lp.perplexity(lp.train_model(spark, small_dir, order), valid).first()
        assert shared[order]["tokens"] == alone["tokens"] and shared[order]["oovs"] == alone["oovs"]
        assert shared[order]["ppl_with_oov"] == pytest.approx(alone["ppl_with_oov"], rel=1e-9)
        assert shared[order]["ppl_without_oov"] == pytest.approx(alone["ppl_without_oov"], rel=1e-9)
