"""Drop documents by simple counts whose cutoffs are chosen on labelled documents, at a proven risk.

For each stratum (language) and rule, cutoffs are tried from lenient to strict on the documents labelled as good.
A cutoff is safe if an exact binomial test shows that it rejects at most its share of ``max_loss`` of all good
documents. The first one that isn't safe ends the trial, so trying many costs no confidence; the confidence is
divided among all strata and rules (Bonferroni). With probability 1 - ``doubt``, no stratum loses more than ``max_loss``
of its good documents to the rules. A stratum with too few labels to prove it keeps everything.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlake.llm.corpus import documents, flattened, numbered, written
from enerlake.sources.tables import read_table

#: Share above which a text fails a rule, from lenient to strict. They don't depend on the data, so all labels are held out.
CUTOFFS = (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)
#: The share that each rule compares with its cutoff: one count of a text divided by another.
RULES = {"symbols": ("n_symbols", "word_chars"), "lines": ("n_dup_lines", "n_lines"), "words": ("n_repeat_words", "n_words")}


def _share(rule: str) -> Column:
    return F.coalesce(F.try_divide(*RULES[rule]), F.lit(0.0))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(grams: Column, size: int) -> Column:
    """How many words lie in windows (``grams``: one hash for each start) that occur twice or more."""
    placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    same = lambda s, i, g: F.coalesce(F.get(s, i)["g"] == g, F.lit(False))
    starts = _let(placed, lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: same(s, i - 1, x["g"]) | same(s, i + 1, x["g"])), lambda x: x["i"])))
    # Each start adds the words that the start before it doesn't cover.
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered)


def text_counts(docs: DataFrame, window: int = 3) -> DataFrame:
    """(row_no, doc_id, lang, counts, base_failed) of every text; a null text is empty."""
    rows = numbered(docs, F.coalesce("text", F.lit("")).alias("text"), "lang")
    cut = rows.select("row_no", "doc_id", "lang", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                      F.filter(F.split(flattened(F.col("text")), " "), lambda w: w != "").alias("words"),
                      F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    grams = _let(hashes, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - window + 1, F.lit(0))),
                                               lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, window)])))
    counted = cut.select(
        "row_no", "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        grams.alias("grams"))
    counts = counted.withColumn("n_repeat_words", _repeated_words(F.col("grams"), window).cast("long")).drop("grams")
    return counts.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``, summed in logarithms."""
    more = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    first = n * math.log1p(-p)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))

    def next_(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + math.log(p / (1 - p))
        return F.struct(term.alias("term"), more(a["sum"], term).alias("sum"))

    return F.exp(F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), next_, lambda a: a["sum"]))


def safe_cutoffs(good: DataFrame, max_loss: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """(lang, rule, cutoff): the strictest safe cutoff of each rule, from the counts of texts labelled as good.

    Good texts are counted by the strictest cutoff that they pass before anything is shuffled.
    """
    loss = max_loss / len(RULES)
    shares = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), _share(rule).alias("share")) for rule in RULES]))
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    failed = F.size(F.filter(cutoffs, lambda c: c < F.col("s.share")))
    per_count = good.select("lang", shares.alias("s")).groupBy("lang", "s.rule", failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    per_rule = per_count.groupBy("lang", "rule").agg(F.sum("n").alias("n"), F.collect_list(F.struct("failed", "n")).alias("counts"))
    tests = per_rule.select("lang", "rule", "n", F.count(F.lit(1)).over(Window.partitionBy()).alias("tests"), "counts", F.posexplode(cutoffs).alias("at", "cutoff"))
    # A text fails a cutoff if it fails as many of them, counted from the strictest.
    lost = F.aggregate(F.filter("counts", lambda c: c["failed"] >= len(CUTOFFS) - F.col("at")), F.lit(0).cast("long"), lambda a, c: a + c["n"])
    safe = F.when(F.col("lost") < loss * F.col("n"), at_most(F.col("lost"), F.col("n"), loss) <= doubt / F.col("tests")).otherwise(False)
    so_far = Window.partitionBy("lang", "rule").orderBy("at")
    return (tests.withColumn("lost", lost).withColumn("safe", F.min(safe).over(so_far)).where("safe")
            .groupBy("lang", "rule").agg(F.min("cutoff").alias("cutoff")))


def ruled(docs: DataFrame, labels: DataFrame, max_loss: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """(row_no, doc_id, counts, base_failed, kept), one row for each document.

    ``base_failed`` texts have under 50 words, or half of their words in repeated windows; they go, and the rules
    are tried on the other ones. A null language is a stratum of its own. Documents without labels are judged alike.
    Rows that repeat a doc_id, or have none, count as documents of their own; of repeated labels, the best counts.
    """
    counts = written(text_counts(docs), "text-counts")
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    cutoffs = safe_cutoffs(counts.where("NOT base_failed").join(good, "doc_id", "left_semi"), max_loss, doubt)
    per_lang = cutoffs.groupBy(F.col("lang").alias("stratum")).pivot("rule", list(RULES)).agg(F.min("cutoff"))
    rejected = F.col("base_failed")
    for rule in RULES:
        rejected = rejected | F.coalesce(_share(rule) > F.col(rule), F.lit(False))
    return (counts.join(per_lang, F.col("lang").eqNullSafe(F.col("stratum")), "left")
            .select(*counts.columns, (~rejected).alias("kept")))


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    rows = ruled(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
