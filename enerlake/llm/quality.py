"""Select documents that resemble a target set, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm.byte_grams import hashed_grams, sums
from enerlake.llm.corpus import documents, numbered, written
from enerlake.llm.word_hashes import word_hashes
from enerlake.sources.tables import read_table

GRAM_BUCKETS = 1 << 14
#: After the buckets of byte n-grams: one for each n-gram of four marks "this word equals the one before".
REPEAT_BUCKETS = 1 << 4
BUCKETS = GRAM_BUCKETS + REPEAT_BUCKETS
#: N-grams of a text depend on each other: however many there are, together they count as much as this many.
EVIDENCE = 100
#: Docs of an Arrow batch that are hashed at a time.
DOCS_AT_ONCE = 256


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(texts' numbers, their counts of n-grams, the n-grams' buckets), in several parts."""
    yield from hashed_grams(texts, GRAM_BUCKETS)
    words, counts = word_hashes(texts)
    if len(words):
        same = np.zeros(len(words) + 3, np.int64)
        same[1:len(words)] = words[1:] == words[:-1]
        has = counts > 0
        same[(np.cumsum(counts) - counts)[has]] = 0  # a text's first word
        yield np.flatnonzero(has), counts[has], GRAM_BUCKETS + (same[:-3] | same[1:-2] << 1 | same[2:-1] << 2 | same[3:] << 3)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``; one row per bucket and task is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                for _, _, bucket in features(batch.column("text").slice(at, DOCS_AT_ONCE).to_pylist()):
                    total += np.bincount(bucket, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def log_weight(target: np.ndarray, raw: np.ndarray) -> Column:
    """Log of how much likelier a text is under the target's model than under the raw text's.

    It is the mean over the text's n-grams times EVIDENCE, so texts of all lengths are weighed alike;
    by the sum over all n-grams, a long text in a language that the target has little of would look bad.
    """
    def log_share(counts: np.ndarray) -> np.ndarray:
        parts = [counts[:GRAM_BUCKETS], counts[GRAM_BUCKETS:]]
        return np.concatenate([np.log((x + 1) / (x.sum() + len(x))) for x in parts])

    ratio = log_share(target) - log_share(raw)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        total, grams = np.zeros(len(texts)), np.zeros(len(texts))
        for at in range(0, len(texts), DOCS_AT_ONCE):
            for which, n, bucket in features(texts[at:at + DOCS_AT_ONCE].tolist()):
                np.add.at(total, at + which, sums(ratio[bucket], n))
                np.add.at(grams, at + which, n)
        return pd.Series(EVIDENCE * total / np.maximum(grams, 1))

    return weigh("text")


def kth_largest(df: DataFrame, column: str, k: int, most: int = 10_000) -> float:
    """The k-th largest value of a column; bins are counted and refined until ``most`` values are left to sort."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    inside = df.select(F.col(column).alias("x"))
    while inside.count() > most and high > low:
        width = (high - low) / 1000
        bins = sorted(inside.groupBy(F.least(F.floor((F.col("x") - low) / width), F.lit(999)).alias("bin"))
                      .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect(), reverse=True)
        for found in bins:
            if k <= found.n:
                break
            k -= found.n
        low, high = found.low, found.high
        inside = inside.where(F.col("x").between(low, high))
    if high == low:
        return low
    return inside.orderBy(F.desc("x")).limit(k).agg(F.min("x")).first()[0]


def resampled(docs: DataFrame, target_docs: DataFrame, share_of_target: float = 0.999, seed: int = 11) -> DataFrame:
    """Keep the documents that a resampling towards ``target_docs`` draws.

    Two generative models of hashed n-grams are counted: one over the texts of
    ``target_docs``, one over all of ``docs``. A document's weight is the ratio
    of its probabilities under the two. Sampling without replacement in proportion
    to the weights is done by adding Gumbel noise to their logs and keeping the k
    largest sums. k is the number of documents whose weight is no lower than that
    of all but 1 - ``share_of_target`` of the target documents.

    Returns (row_no, doc_id, log_weight, sample_key, keep), one row per input row.
    Noise depends on doc_id and ``seed`` only, so reruns agree; equal keys stay or go
    together. A null or empty text has weight 1. Without target documents all rows stay.
    """
    target_docs = target_docs.select("text")
    rows = numbered(docs, "text")
    target = bucket_counts(target_docs)
    weight = log_weight(target, bucket_counts(rows))
    noise = -F.log(-F.log((F.pmod(F.xxhash64("row_no", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)))
    weighed = written(rows.select("row_no", "doc_id", weight.alias("log_weight")).withColumn("sample_key", F.col("log_weight") + noise), "document-weights")
    if not target.sum() or weighed.isEmpty():
        return weighed.withColumn("keep", F.lit(True))
    least = target_docs.select(weight.alias("w")).agg(F.percentile("w", F.lit(1 - share_of_target))).first()[0]
    k = weighed.where(F.col("log_weight") >= least).count()
    return weighed.withColumn("keep", F.col("sample_key") >= (kth_largest(weighed, "sample_key", k) if k else float("inf")))


def labelled_good(spark: SparkSession, data_dir: str, docs: DataFrame, most: int = 20_000) -> DataFrame:
    """Texts of up to ``most`` documents that people labelled as good; the target of the classifier."""
    good = (read_table(spark, data_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(good), "doc_id", "left_semi").select("text")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its weight against the labelled good documents and whether it stays."""
    docs = documents(spark, data_dir)
    return resampled(docs, labelled_good(spark, data_dir, docs)).drop("row_no")
