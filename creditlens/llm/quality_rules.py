"""Quality rules whose cutoffs keep false rejections below a proven rate.

Each rule rejects a document whose score lies above a cutoff.  Cutoffs are not guessed:
documents labelled good are the holdout.  For every language, rule and candidate cutoff an
exact binomial test asks whether the good documents above it can be as few as observed if
the true rate of false rejection were the promised one.  A cutoff counts as safe when that has a
probability below `error` divided by the number of languages and rules (Bonferroni).  The
cutoffs of one rule need no further division: they are tested from the loosest to the
strictest, up to the first that isn't safe, so a false promise starts with one certain
cutoff, the loosest that breaks it.  With probability 1 - `error` every safe cutoff keeps
its promise, and the strictest safe one may be chosen.

How low a rate can be proven depends on the number of labels alone.  Every language gets the
lowest of `RATES` that its labels could prove, so one with fewer labels also loses its worst
documents, under a weaker promise.  With too few for any rate it gets no cutoff and loses no
document to the rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.expressions import let, shingles_of, words_of
from creditlens.llm.runs import stage

RATES = (0.005, 0.01, 0.02)  # promised shares of good documents that a rule rejects at most
ERROR = 0.05
# Candidate cutoffs of each rule: LOWEST * STEP**i for i below STEPS.
LOWEST, STEP, STEPS = 0.005, 1.3, 32
REPEAT = 5


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that the text has twice or more."""
    def covered(grams: Column) -> Column:
        order = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        starts = let(order, lambda s: F.sort_array(F.filter(F.transform(s, lambda x, j: F.when(
            (F.get(s, j - 1)["g"] == x["g"]) | (F.get(s, j + 1)["g"] == x["g"]), x["i"])), lambda i: i.isNotNull())))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, j: F.least(F.lit(REPEAT), F.coalesce(F.get(s, j + 1) - p, F.lit(REPEAT)))),
            F.lit(0), lambda total, x: total + x))

    return let(shingles_of(words, REPEAT),
               lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts and `base_failed` to every row of `docs`."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    rows = docs.withColumns({
        "_counts": counts,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    rows = rows.withColumns({c: F.col("_counts")[c] for c in ("n_words", "word_chars", "n_repeat_words")})
    return rows.drop("_counts").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _scores() -> Column:
    """One score per rule; the higher, the worse."""
    per_word = {"symbols": F.col("n_symbols"), "repeated lines": F.col("n_dup_lines"),
                "repeated words": F.col("n_repeat_words"), "word length": F.col("word_chars") / 100}
    return F.array(*(F.struct(F.lit(rule).alias("rule"), (n / F.greatest("n_words", F.lit(1))).alias("score"))
                     for rule, n in per_word.items()))


def _log_tail(n: Column, k: Column, rate: Column) -> Column:
    """Logarithm of the probability of at most k hits among n draws at `rate`."""
    first = n * F.log1p(-rate)
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + F.log(rate / (1 - rate))
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add)["total"]


def safe_cutoffs(good: DataFrame, rates: tuple[float, ...] = RATES, error: float = ERROR) -> DataFrame:
    """Per stratum a map from rule to the strictest safe cutoff, and the rate that it promises.

    `good` has the features of documents labelled good, with their `stratum`.
    """
    # A score above cutoff i falls into bin i or higher; bin -1 is above none.
    place = F.floor(F.log(F.col("s.score") / LOWEST) / math.log(STEP))
    binned = F.when(F.col("s.score") <= LOWEST, -1).otherwise(F.least(place, F.lit(STEPS - 1))).cast("int")
    scored = good.select("stratum", F.explode(_scores()).alias("s"))
    counts = scored.groupBy("stratum", F.col("s.rule").alias("rule")).agg(
        F.count("*").alias("n"), *(F.count_if(binned >= i).alias(f"k{i}") for i in range(STEPS)))
    # Beside posexplode the window would count every cutoff as a group.
    counts = counts.withColumn("groups", F.count("*").over(Window.partitionBy(F.lit(0))))
    tests = counts.select("stratum", "rule", "n", "groups",
                          F.posexplode(F.array(*(F.col(f"k{i}") for i in range(STEPS)))).alias("i", "k"))
    # A stricter cutoff never has fewer good documents above it, so all looser ones than a safe one are safe.
    bound = F.log(F.lit(error) / F.col("groups"))
    provable = F.coalesce(*(F.when(F.col("n") * math.log1p(-r) <= bound, F.lit(r)) for r in sorted(rates)), F.lit(None))
    tests = tests.withColumn("rate", provable)
    safe = F.when(F.col("k") < F.col("n") * F.col("rate"), _log_tail(F.col("n"), F.col("k"), F.col("rate")) <= bound)
    best = tests.where(safe).groupBy("stratum", "rate", "rule").agg((LOWEST * F.pow(F.lit(STEP), F.min("i"))).alias("cutoff"))
    return best.groupBy("stratum", "rate").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_documents(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                    text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Every row of `docs` with its features, `base_failed` and `kept`.

    `labels` has (doc_id, quality), 1 for good.  `carry` names the columns of `docs` to
    return (default: all).  A null or empty text has no words and fails; a null language is a
    stratum of its own; labels of unknown documents, null labels and repeated labels of a
    document don't count twice.  Without labels only the base rules reject.  Columns of
    `docs` that have a feature's name are replaced.
    """
    features = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    own = [c for c in (carry or docs.columns) if c not in [*features, "kept"]]
    # The columns of `docs` travel in a struct, so that none clashes with a name used here.
    rows = docs.select(F.struct(*own).alias("own"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    rows = stage(text_features(rows).select("own", "id", "stratum", *features))
    good = labels.where("quality = 1").select(F.col("doc_id").alias("id")).distinct()
    cutoffs = stage(safe_cutoffs(rows.join(good, "id")))
    above = F.exists(_scores(), lambda s: F.coalesce(s["score"] > F.col("cutoffs")[s["rule"]], F.lit(False)))
    judged = rows.join(cutoffs, "stratum", "left").select("own", *features, (~F.col("base_failed") & ~above).alias("kept"))
    return judged.select(*(F.col("own")[c].alias(c) for c in own), *features, "kept")
