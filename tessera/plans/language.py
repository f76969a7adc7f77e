"""N-gram language-model jobs over the tokenized corpus and the cloze tests.

Training text is the 'train' split of the corpus, held-out text the 'valid'
split.  Models are tables (see ``tessera.operators.ngram``); scoring joins
probes to them, so no model is loaded into one process.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators.ngram import (EOS, NgramModel, adjusted_counts, corpus_tokens, discount_table,
                                     fit_kneser_ney, ngram_counts as count_ngrams, score_tokens)
from tessera.session import cut_lineage, data_version, job_path
from tessera.sources.arpa import read_arpa, write_arpa
from tessera.sources.tables import read_table

DEFAULT_ORDER = 5

# --------------------------------------------------------------------- SQL

_TOKENS_SQL = r"""
list_filter(regexp_split_to_array(regexp_replace(text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                  '[ \t\n\r\f\v]+'),
            lambda x: x <> '' AND x NOT IN ('<s>', '</s>', '<unk>'))
"""


def _counts_sql(order: int) -> str:
    return f"""
WITH s AS (SELECT {_TOKENS_SQL} AS t FROM corpus_sentences WHERE split = 'train'),
m AS (SELECT ['<s>'] || t || ['</s>'] AS t FROM s WHERE len(t) > 0),
g AS (SELECT t, unnest(generate_series(1, len(t))) AS i FROM m),
g2 AS (SELECT t, i, unnest(generate_series(1, least({order}, len(t) - i + 1))) AS n FROM g)
SELECT n::INTEGER AS n, array_to_string(t[i:i + n - 1], ' ') AS ngram, count(*)::BIGINT AS count
FROM g2 GROUP BY 1, 2
"""


NGRAM_COUNTS_SQL = _counts_sql(DEFAULT_ORDER)


def _discounts_sql(order: int) -> str:
    return f"""
WITH c AS ({_counts_sql(order)}),
ext AS (SELECT n - 1 AS n, regexp_extract(ngram, '^[^ ]+ (.*)$', 1) AS ngram, count(*) AS e
        FROM c WHERE n >= 2 GROUP BY 1, 2),
a AS (SELECT c.n, c.ngram,
             CASE WHEN c.n = {order} OR c.ngram = '<s>' OR starts_with(c.ngram, '<s> ') THEN c.count
                  ELSE coalesce(ext.e, 0) END AS a
      FROM c LEFT JOIN ext USING (n, ngram) WHERE c.ngram <> '<s>'),
t AS (SELECT n, count_if(a = 1)::BIGINT AS t1, count_if(a = 2)::BIGINT AS t2,
             count_if(a = 3)::BIGINT AS t3, count_if(a = 4)::BIGINT AS t4 FROM a GROUP BY n),
d AS (SELECT *, CASE WHEN t1 = 0 OR t2 = 0 OR t3 = 0 OR t4 = 0 THEN NULL ELSE t1 / (t1 + 2.0 * t2) END AS y FROM t),
e AS (SELECT *, 1 - 2 * y * t2 / t1 AS e1, 2 - 3 * y * t3 / t2 AS e2, 3 - 4 * y * t4 / t3 AS e3 FROM d),
ok AS (SELECT *, y IS NOT NULL AND e1 BETWEEN 0 AND 1 AND e2 BETWEEN 0 AND 2 AND e3 BETWEEN 0 AND 3 AS good FROM e)
SELECT n::INTEGER AS n, t1, t2, t3, t4,
       CASE WHEN good THEN e1 ELSE 0.5 END AS d1, CASE WHEN good THEN e2 ELSE 1.0 END AS d2,
       CASE WHEN good THEN e3 ELSE 1.5 END AS d3
FROM ok
"""


KN_DISCOUNTS_SQL = _discounts_sql(DEFAULT_ORDER)


# -------------------------------------------------------------------- jobs

def corpus(spark: SparkSession, base: str, split: str, keep_empty: bool = False) -> DataFrame:
    """``(sent_id, tokens)`` of one corpus split, markers and <unk> removed."""
    df = (read_table(spark, base, "corpus_sentences").filter(F.col("split") == split)
          .select("sent_id", corpus_tokens(F.col("text")).alias("tokens")))
    return df if keep_empty else df.filter(F.size("tokens") > 0)


def train_model(spark: SparkSession, base: str, order: int) -> NgramModel:
    return fit_kneser_ney(corpus(spark, base, "train"), order)


def ngram_counts(spark: SparkSession, base: str, order: int = DEFAULT_ORDER) -> DataFrame:
    """Counts of all 1- to N-grams of the training sentences, with markers."""
    return count_ngrams(corpus(spark, base, "train"), order).select("n", "ngram", "count")


def kn_discounts(spark: SparkSession, base: str, order: int = DEFAULT_ORDER) -> DataFrame:
    """Modified Kneser-Ney discounts per order from counts of adjusted counts."""
    counts = count_ngrams(corpus(spark, base, "train"), order)
    return discount_table(adjusted_counts(counts, order))


def ngram_lm_training(spark: SparkSession, base: str, order: int = DEFAULT_ORDER) -> DataFrame:
    """The interpolated modified Kneser-Ney model table of the given order."""
    return train_model(spark, base, order).rows()


def ngram_arpa_export(spark: SparkSession, base: str, order: int = 3) -> DataFrame:
    """Write the order-3 model as ARPA text and return the file read back."""
    model = train_model(spark, base, order)
    path = os.path.join(job_path(spark, "ngram_arpa_export", data_version(spark, base)), "model.arpa")
    write_arpa(model, path)
    return read_arpa(spark, path)


def score_sentences(model: NgramModel, sentences: DataFrame) -> DataFrame:
    """``(sent_id, n_tokens, n_oov, log10_prob)`` with sentence markers."""
    per = score_tokens(model, sentences, ["sent_id"], "tokens", bos=True, eos=True)
    return per.groupBy("sent_id").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count_if(F.col("oov")).cast("bigint").alias("n_oov"),
        F.sum("score").alias("log10_prob"))


def sentence_scores(spark: SparkSession, base: str, order: int = 3) -> DataFrame:
    """Base-10 log probability of each held-out sentence under the order-3 model."""
    model = train_model(spark, base, order)
    return score_sentences(model, corpus(spark, base, "valid", keep_empty=True))


def perplexity(model: NgramModel, sentences: DataFrame) -> DataFrame:
    """Tokens, OOVs and perplexity with and without OOV tokens."""
    per = score_tokens(model, sentences, ["sent_id"], "tokens", bos=True, eos=True)
    agg = per.agg(F.count(F.lit(1)).alias("tokens"), F.count_if(F.col("oov")).alias("oovs"),
                  F.sum("score").alias("_s"), F.sum(F.when(~F.col("oov"), F.col("score"))).alias("_s_known"))
    return agg.select(
        F.col("tokens").cast("bigint"), F.col("oovs").cast("bigint"),
        F.pow(F.lit(10.0), -F.col("_s") / F.col("tokens")).alias("ppl_with_oov"),
        F.pow(F.lit(10.0), -F.coalesce("_s_known", F.lit(0.0)) / (F.col("tokens") - F.col("oovs")))
         .alias("ppl_without_oov"))


def heldout_perplexity(spark: SparkSession, base: str, orders=(2, 3, 4, 5)) -> DataFrame:
    """Held-out perplexity of models of orders 2 to 5.

    The training n-grams are counted once to the highest order and stored;
    each model takes the counts up to its own order.
    """
    valid = corpus(spark, base, "valid", keep_empty=True)
    train = corpus(spark, base, "train")
    counts = cut_lineage(count_ngrams(train, max(orders)))
    out = None
    for order in orders:
        model = fit_kneser_ney(train, order, counts=counts)
        row = perplexity(model, valid).select(F.lit(order).alias("lm_order"), "*")
        out = row if out is None else out.unionByName(row)
    return out


# ------------------------------------------------------------------- cloze

BLANKS = [str(i) for i in range(1, 21)]
LETTERS = ["A", "B", "C", "D"]


def cloze_candidates(passages: DataFrame, options: DataFrame, vocab: DataFrame, width: int) -> DataFrame:
    """One token window per (passage, blank, option letter).

    Blanks are the tokens 1 to 20, numbered by appearance.  A window holds
    up to ``width`` tokens on each side of its blank (other blanks kept as
    digits, other words outside ``vocab`` as UNK) around the option.
    """
    toks = passages.select("passage_id", word_tokens(F.col("text")).alias("_t"))
    blank_pos = F.filter(F.sequence(F.lit(1), F.size("_t")), lambda i: F.element_at("_t", i).isin(*BLANKS))
    blanks = (toks.filter(F.size("_t") > 0)
              .select("passage_id", "_t", F.posexplode(blank_pos).alias("_b", "_p"))
              .select("passage_id", (F.col("_b") + 1).cast("int").alias("blank"), "_t", "_p"))
    lo = F.greatest(F.col("_p") - width, F.lit(1))
    left_w = F.slice("_t", lo, F.col("_p") - lo)
    right_w = F.slice("_t", F.col("_p") + 1, F.least(F.lit(width), F.size("_t") - F.col("_p")))
    tagged = F.concat(F.transform(left_w, lambda w: F.struct(F.lit(0).alias("side"), w.alias("w"))),
                      F.transform(right_w, lambda w: F.struct(F.lit(1).alias("side"), w.alias("w"))))
    ctx = (blanks.select("passage_id", "blank", F.posexplode(tagged).alias("_k", "_s"))
           .select("passage_id", "blank", "_k", F.col("_s.side").alias("side"), F.col("_s.w").alias("w")))
    vocab_b = vocab.select(F.col("word").alias("w"), F.lit(True).alias("_in"))
    ctx = ctx.join(vocab_b, "w", "left").withColumn(
        "w", F.when(F.col("w").isin(*BLANKS) | F.col("_in").isNotNull(), F.col("w")).otherwise(F.lit("UNK")))
    windows = ctx.groupBy("passage_id", "blank").agg(
        F.sort_array(F.collect_list(F.struct("_k", "side", "w"))).alias("_ctx"))
    opts = (options.dropDuplicates(["passage_id", "line_no"])
            .select("passage_id", F.col("line_no").cast("int").alias("blank"),
                    F.posexplode(F.filter(F.split(F.regexp_replace("line", "^\\s+|\\s+$", ""), "\\s+"),
                                          lambda x: x != "")).alias("_i", "_f"))
            .filter(F.col("_i") < 4)
            .select("passage_id", "blank", F.element_at(F.array(*[F.lit(x) for x in LETTERS]), F.col("_i") + 1).alias("letter"),
                    F.lower(F.substring_index("_f", ".", -1)).alias("option")))
    opts = opts.join(vocab_b.withColumnRenamed("w", "option"), "option", "left").withColumn(
        "option", F.when(F.col("_in").isNotNull(), F.col("option")).otherwise(F.lit("UNK"))).drop("_in")
    cands = blanks.select("passage_id", "blank").join(opts, ["passage_id", "blank"]).join(
        windows, ["passage_id", "blank"], "left")
    left = F.transform(F.filter(F.coalesce("_ctx", F.array().cast("array<struct<_k:int,side:int,w:string>>")),
                                lambda s: s["side"] == 0), lambda s: s["w"])
    right = F.transform(F.filter(F.coalesce("_ctx", F.array().cast("array<struct<_k:int,side:int,w:string>>")),
                                 lambda s: s["side"] == 1), lambda s: s["w"])
    return cands.select("passage_id", "blank", "letter",
                        F.concat(left, F.array(F.col("option")), right).alias("tokens"))


def solve_cloze(model: NgramModel, passages: DataFrame, options: DataFrame, keys: DataFrame) -> DataFrame:
    """``(passage_id, blank, choice, answer, score)``: the best-scoring option per blank."""
    vocab = model.table.filter(F.col("n") == 1).select("word")
    cands = cloze_candidates(passages, options, vocab, model.order - 1)
    scores = (score_tokens(model, cands, ["passage_id", "blank", "letter"], "tokens", bos=False, eos=False)
              .groupBy("passage_id", "blank", "letter").agg(F.sum("score").alias("score")))
    w = Window.partitionBy("passage_id", "blank").orderBy(F.round("score", 9).desc(), F.col("letter").asc())
    best = scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return (best.join(keys, "passage_id", "left")
            .select("passage_id", "blank", F.col("letter").alias("choice"),
                    F.substring(F.col("answers"), F.col("blank"), 1).alias("answer"), "score"))


def cloze_accuracy(solved: DataFrame) -> DataFrame:
    """Accuracy per passage and overall (passage_id null)."""
    hit = (F.col("choice") == F.col("answer")).cast("double")
    per = solved.groupBy("passage_id").agg(F.count(F.lit(1)).alias("blanks"), F.avg(hit).alias("accuracy"))
    total = solved.agg(F.lit(None).cast("bigint").alias("passage_id"), F.count(F.lit(1)).alias("blanks"),
                       F.avg(hit).alias("accuracy"))
    return per.unionByName(total)


def cloze_solving(spark: SparkSession, base: str, order: int = 3) -> DataFrame:
    """Answer every cloze blank with the order-3 model; accuracy is written beside."""
    model = train_model(spark, base, order)
    solved = solve_cloze(model, read_table(spark, base, "cloze_passages"),
                         read_table(spark, base, "cloze_options"), read_table(spark, base, "cloze_keys"))
    out = job_path(spark, "cloze_solving", data_version(spark, base))
    cloze_accuracy(solved).write.mode("overwrite").parquet(os.path.join(out, "accuracy"))
    return solved
