"""Show what each filter of a chain removes, for every order in which the filters may run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm.corpus import documents, flattened, numbered
from enerlake.sources.tables import read_table

#: The filter that removes later copies of a text; the others are conditions on the text itself.
COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails a filter: A short, B repetitive, C capitals, D symbols."""
    words = F.filter(F.split(flattened(text), " "), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """row_no of each of ``rows`` (row_no, text) whose exact text a smaller row_no has too.

    A semi-join on hash and text with the first holder of each text. First holders are found before
    the shuffle, so a row meets one partner however many copies there are, and the join's other side can be split.
    """
    texts = rows.select("row_no", F.xxhash64("text").alias("h"), "text")
    first = texts.groupBy(F.col("h").alias("first_h"), F.col("text").alias("first_text")).agg(F.min("row_no").alias("first_no"))
    return texts.join(first, F.expr("h = first_h AND text = first_text AND first_no < row_no"), "left_semi").select("row_no")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, n_good, n_toxic): documents of each source by the set of filters that they fail.

    ``failed`` has bit k set for the k-th letter. A null source is the part ''; a null text is empty. Rows that
    repeat a doc_id, or have none, count as documents of their own, smaller ones first. Repeated labels count
    once: a document is good or toxic if any of its labels says so. Empty tables give no rows.
    """
    rows = numbered(docs, F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    failures = text_failures(F.col("text"))
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())), F.lit(0))
    copies = later_copies(rows).select("row_no", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("part"),
                                       F.lit(1 << len(failures)).alias("failed"))
    documents_ = (rows.select("row_no", "doc_id", "part", bits.alias("failed")).unionByName(copies)
                  .groupBy("row_no").agg(F.max("doc_id").alias("doc_id"), F.max("part").alias("part"), F.bit_or("failed").alias("failed")))
    said = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return documents_.join(said, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("n_toxic"))


def order_effects(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts`` alone.

    Documents kept and removed by the step, those that fail its filter but went earlier (redundant) or fail no
    other (unique_fails), good and toxic ones lost here, and the filter's removals summed over all orders (shapley).
    """
    orders = ["".join(p) for p in permutations(letters)]
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "n_good", "n_toxic")).alias("sets"))
    steps = (parts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))))
    place = [F.instr("filter_order", x) for x in letters]
    steps = steps.select("*", sum((F.when(p == F.col("step"), 1 << k).otherwise(0) for k, p in enumerate(place)), F.lit(0)).alias("own"),
                         sum((F.when(p < F.col("step"), 1 << k).otherwise(0) for k, p in enumerate(place)), F.lit(0)).alias("before"))

    def total(which, of=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", which), F.lit(0).cast("long"), lambda sum_, s: sum_ + of(s))

    fails = lambda s: s["failed"].bitwiseAND(F.col("own")) != 0
    here = lambda s: s["failed"].bitwiseAND(F.col("before")) == 0
    removed = lambda s: fails(s) & here(s)
    return steps.select(
        "part", "filter_order", "step",
        total(lambda s: ~fails(s) & here(s)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: fails(s) & ~here(s)).alias("redundant"),
        total(lambda s: s["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda s: s["n_good"]).alias("good_lost"),
        total(removed, lambda s: s["n_toxic"]).alias("toxic_lost"),
        # Each of the filters that a document fails comes first of them in an equal share of the orders.
        total(fails, lambda s: (s["n"] * len(orders) / F.bit_count(s["failed"])).cast("long")).alias("shapley"))


def filter_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of five filters on every source, in all 120 orders."""
    counts = failure_counts(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return order_effects(counts, "ABCD" + COPIES)
