"""Interpolated modified Kneser-Ney n-gram language models as tables.

An n-gram is stored as its tokens joined by single spaces.  Counting is an
explode and a grouped count; adjusted counts, discounts, context sums and
probabilities are aggregates and one join per order.  Contexts are skewed
(every unigram shares the empty context), so per-context sums are grouped
aggregates with map-side combining, never windows.  Only the discounts (four
numbers per order) reach the driver.

Log probabilities are base 10.  ``<s>`` and ``</s>`` mark sentence ends;
``<unk>`` stands for words outside the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import whitespace_tokens
from tessera.session import cut_lineage

BOS, EOS, UNK = "<s>", "</s>", "<unk>"
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
NO_PROB = -99.0


def corpus_tokens(text: Column) -> Column:
    """Whitespace tokens with the sentence markers and ``<unk>`` removed."""
    return F.filter(whitespace_tokens(text), lambda t: ~t.isin(BOS, EOS, UNK))


def with_markers(tokens: Column) -> Column:
    return F.concat(F.array(F.lit(BOS)), tokens, F.array(F.lit(EOS)))


def ngram_counts(sentences: DataFrame, order: int, tokens: str = "tokens") -> DataFrame:
    """``(n, ngram, count)`` for n = 1..order over marked, non-empty sentences."""
    marked = (sentences.filter(F.size(tokens) > 0)
              .select(with_markers(F.col(tokens)).alias("_t")))
    starts = marked.select("_t", F.explode(F.sequence(F.lit(1), F.size("_t"))).alias("_i"))
    grams = starts.select(
        "_t", "_i", F.explode(F.sequence(F.lit(1), F.least(F.lit(order), F.size("_t") - F.col("_i") + 1))).alias("n"))
    text = F.array_join(F.slice(F.col("_t"), F.col("_i"), F.col("n")), " ")
    return (grams.select(F.col("n").cast("int").alias("n"), text.alias("ngram"))
            .groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("count")))


def _context(ngram: Column) -> Column:
    """All tokens but the last ('' for a unigram)."""
    return F.regexp_extract(ngram, "(?s)^(.*) [^ ]+$", 1)


def _word(ngram: Column) -> Column:
    return F.substring_index(ngram, " ", -1)


def _suffix(ngram: Column) -> Column:
    """All tokens but the first ('' for a unigram)."""
    return F.regexp_extract(ngram, "(?s)^[^ ]+ (.*)$", 1)


def adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """``(n, ngram, a)``: the raw count at the top order or for n-grams that
    start with ``<s>``; otherwise the number of distinct left extensions.
    The unigram ``<s>`` is left out.

    Every counted n-gram (n >= 2) adds one extension row for its suffix, and
    the suffix is itself a counted n-gram, so counts and extensions meet in
    one grouped sum over their union, without a join.
    """
    own = counts.select("n", "ngram", F.col("count").alias("_c"), F.lit(0).cast("bigint").alias("_e"))
    ext = (counts.filter(F.col("n") >= 2)
           .select((F.col("n") - 1).alias("n"), _suffix(F.col("ngram")).alias("ngram"),
                   F.lit(None).cast("bigint").alias("_c"), F.lit(1).cast("bigint").alias("_e")))
    both = (own.unionByName(ext).groupBy("n", "ngram")
            .agg(F.sum("_c").alias("count"), F.sum("_e").alias("_ext"))
            .filter(F.col("count").isNotNull()))
    starts_bos = (F.col("ngram") == BOS) | F.col("ngram").startswith(BOS + " ")
    a = F.when((F.col("n") == order) | starts_bos, F.col("count")).otherwise(F.col("_ext"))
    return both.select("n", "ngram", a.cast("bigint").alias("a")).filter(F.col("ngram") != BOS)


def count_of_counts(adjusted: DataFrame) -> DataFrame:
    """``(n, t1, t2, t3, t4)``: how many n-grams have adjusted count 1..4."""
    return adjusted.groupBy("n").agg(*[F.count_if(F.col("a") == k).cast("bigint").alias(f"t{k}")
                                       for k in range(1, 5)])


def discounts_from(t1: int, t2: int, t3: int, t4: int) -> tuple[float, float, float]:
    """D1, D2, D3 from counts of counts, or the fallback when undefined or out of range."""
    t = [t1, t2, t3, t4]
    if any(v == 0 for v in t):
        return FALLBACK_DISCOUNTS
    y = t1 / (t1 + 2 * t2)
    d = tuple(k - (k + 1) * y * t[k] / t[k - 1] for k in (1, 2, 3))
    if any(not (0 <= d[k - 1] <= k) for k in (1, 2, 3)):
        return FALLBACK_DISCOUNTS
    return d


def discount_table(adjusted: DataFrame) -> DataFrame:
    """``(n, t1..t4, d1..d3)`` per order."""
    rows = count_of_counts(adjusted).orderBy("n").collect()
    out = []
    for r in rows:
        d = discounts_from(r["t1"], r["t2"], r["t3"], r["t4"])
        out.append((int(r["n"]), int(r["t1"]), int(r["t2"]), int(r["t3"]), int(r["t4"]), *map(float, d)))
    schema = "n int, t1 bigint, t2 bigint, t3 bigint, t4 bigint, d1 double, d2 double, d3 double"
    return adjusted.sparkSession.createDataFrame(out, schema)


@dataclass
class NgramModel:
    """Model rows ``(n, context, word, log10_p, log10_backoff)`` plus ``ngram``."""
    order: int
    table: DataFrame

    def rows(self) -> DataFrame:
        return self.table.select("n", "context", "word", "log10_p", "log10_backoff")


def fit_kneser_ney(sentences: DataFrame, order: int, tokens: str = "tokens",
                   counts: DataFrame | None = None) -> NgramModel:
    """Estimate the interpolated modified Kneser-Ney model of ``order``.

    ``counts`` may hold ``ngram_counts`` of ``sentences`` to a higher order
    (raw counts of an order do not depend on the model's order), so models
    of several orders share one counting pass.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    counts = (ngram_counts(sentences, order, tokens) if counts is None
              else counts.filter(F.col("n") <= order))
    adjusted = cut_lineage(adjusted_counts(counts, order))
    disc = {r["n"]: (r["d1"], r["d2"], r["d3"]) for r in discount_table(adjusted).collect()}
    adj = adjusted.withColumn("context", _context(F.col("ngram"))).withColumn("word", _word(F.col("ngram")))

    def discount(n: int) -> Column:
        d1, d2, d3 = disc.get(n, FALLBACK_DISCOUNTS)
        a = F.col("a")
        return F.when(a == 1, F.lit(d1)).when(a == 2, F.lit(d2)).otherwise(F.lit(d3))

    # Per (order, context): the adjusted-count total and the interpolation
    # weight gamma, from one grouped aggregate stored once for every order.
    def per_order(k: int) -> Column:
        return F.element_at(F.create_map(*[x for n in range(1, order + 1)
                                           for x in (F.lit(n), F.lit(disc.get(n, FALLBACK_DISCOUNTS)[k]))]),
                            F.col("n"))

    grouped = adj.groupBy("n", "context").agg(
        F.sum("a").alias("_S"), F.count_if(F.col("a") == 1).alias("_n1"),
        F.count_if(F.col("a") == 2).alias("_n2"), F.count_if(F.col("a") >= 3).alias("_n3"))
    gamma = (per_order(0) * F.col("_n1") + per_order(1) * F.col("_n2") + per_order(2) * F.col("_n3")) / F.col("_S")
    all_stats = cut_lineage(grouped.select("n", "context", "_S", gamma.alias("_gamma")))

    def context_stats(n: int) -> DataFrame:
        return all_stats.filter(F.col("n") == n).select("context", "_S", "_gamma")

    # Unigrams: interpolate with the uniform distribution over the vocabulary
    # (every unigram but <s>, plus <unk>).
    uni_stats = context_stats(1).first()
    s1, g1 = float(uni_stats["_S"]), float(uni_stats["_gamma"])
    uni = adj.filter(F.col("n") == 1)
    vocab = uni.count() + 1
    p1 = uni.select("n", "ngram", "context", "word",
                    ((F.col("a") - discount(1)) / F.lit(s1) + F.lit(g1 / vocab)).alias("p"))
    spark = sentences.sparkSession
    extra = spark.createDataFrame([(1, UNK, "", UNK, g1 / vocab)], "n int, ngram string, context string, word string, p double")
    levels = [cut_lineage(p1.unionByName(extra))]
    for n in range(2, order + 1):
        stats = context_stats(n)
        grams = adj.filter(F.col("n") == n).join(stats, "context")
        lower = levels[-1].select(F.col("ngram").alias("_suffix"), F.col("p").alias("_lower"))
        pn = (grams.withColumn("_suffix", _suffix(F.col("ngram")))
              .join(lower, "_suffix", "left")
              .select("n", "ngram", "context", "word",
                      ((F.col("a") - discount(n)) / F.col("_S")
                       + F.col("_gamma") * F.coalesce("_lower", F.lit(0.0))).alias("p")))
        levels.append(cut_lineage(pn))

    parts = []
    for n, level in enumerate(levels, start=1):
        if n < order:
            back = context_stats(n + 1).select(F.col("context").alias("ngram"),
                                               F.log10("_gamma").alias("_bo"))
            with_bo = level.join(back, "ngram", "left").withColumn("log10_backoff", F.coalesce("_bo", F.lit(0.0)))
        else:
            with_bo = level.withColumn("log10_backoff", F.lit(None).cast("double"))
        parts.append(with_bo.select(F.col("n").cast("int"), "ngram", "context", "word",
                                    F.log10("p").alias("log10_p"), "log10_backoff"))
    if order >= 2:
        bos_bo = context_stats(2).filter(F.col("context") == BOS).select(F.log10("_gamma").alias("b"))
        bos = bos_bo.select(F.lit(1).alias("n"), F.lit(BOS).alias("ngram"), F.lit("").alias("context"),
                            F.lit(BOS).alias("word"), F.lit(NO_PROB).alias("log10_p"),
                            F.col("b").alias("log10_backoff"))
    else:
        bos = spark.createDataFrame([(1, BOS, "", BOS, NO_PROB, None)],
                                    "n int, ngram string, context string, word string, log10_p double, log10_backoff double")
    table = parts[0]
    for p in parts[1:] + [bos]:
        table = table.unionByName(p)
    return NgramModel(order, cut_lineage(table))


# --------------------------------------------------------------- scoring

def score_tokens(model: NgramModel, seqs: DataFrame, key: list[str], tokens: str = "tokens",
                 bos: bool = True, eos: bool = True) -> DataFrame:
    """Per scored token of each sequence: ``(key..., pos, oov, score)``.

    With ``bos`` the first context is ``<s>``; with ``eos`` a final ``</s>``
    is scored.  A token outside the unigrams is scored as ``<unk>``.  The
    score is the log10_p of the longest stored n-gram ending in the token
    within its context, plus the log10_backoff of every longer stored
    context suffix.  Every (position, context length) probe is one row
    joined to the model by n-gram text, so the work is linear in tokens
    times the order.  No stored n-gram contains an out-of-vocabulary word,
    so only the unigram probe needs the ``<unk>`` substitution.
    """
    order = model.order
    unk_p = float(model.table.filter(F.col("ngram") == UNK).select("log10_p").first()[0])
    words = F.col(tokens)
    if bos:
        words = F.concat(F.array(F.lit(BOS)), words)
    if eos:
        words = F.concat(words, F.array(F.lit(EOS)))
    first = 2 if bos else 1
    full = seqs.select(*key, words.alias("_ws")).filter(F.size("_ws") >= first)
    pos = full.select(*key, "_ws", F.explode(F.sequence(F.lit(first), F.size("_ws"))).alias("pos"))
    probes = pos.select(*key, "pos", "_ws",
                        F.explode(F.sequence(F.lit(0), F.least(F.lit(order - 1), F.col("pos") - 1))).alias("m"))
    probe_gram = F.array_join(F.slice("_ws", F.col("pos") - F.col("m"), F.col("m") + 1), " ")
    ctx_gram = F.when(F.col("m") >= 1,
                      F.array_join(F.slice("_ws", F.greatest(F.col("pos") - F.col("m"), F.lit(1)), F.col("m")), " "))
    probes = probes.select(*key, "pos", "m", probe_gram.alias("_pg"), ctx_gram.alias("_cg"))
    probs = model.table.select(F.col("ngram").alias("_pg"), F.col("log10_p").alias("_p"))
    backs = model.table.filter(F.col("n") < order).select(F.col("ngram").alias("_cg"), F.col("log10_backoff").alias("_b"))
    joined = probes.join(probs, "_pg", "left").join(backs, "_cg", "left")
    per = joined.groupBy(*key, "pos").agg(
        F.max(F.when(F.col("_p").isNotNull(), F.col("m"))).alias("_best"),
        F.collect_list(F.struct("m", "_p", "_b")).alias("_probes"))
    best = F.coalesce(F.col("_best"), F.lit(0))
    p_best = F.aggregate(F.col("_probes"), F.lit(0.0),
                         lambda acc, s: acc + F.when((s["m"] == best) & s["_p"].isNotNull(), s["_p"])
                         .otherwise(F.lit(0.0)))
    b_sum = F.aggregate(F.col("_probes"), F.lit(0.0),
                        lambda acc, s: acc + F.when(s["m"] > best, F.coalesce(s["_b"], F.lit(0.0)))
                        .otherwise(F.lit(0.0)))
    oov = F.col("_best").isNull()
    score = F.when(oov, F.lit(unk_p)).otherwise(p_best) + b_sum
    return per.select(*key, "pos", oov.alias("oov"), score.alias("score"))
