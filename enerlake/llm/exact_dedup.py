"""Find documents with equal text by naming blocks, without trusting a hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm.corpus import documents, flattened, numbered, written


def text_identities(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Give equal texts one integer identity, and different texts different ones.

    Texts are compared with each run of white space as one space; null counts
    as empty. A text is cut into blocks of ``block_chars`` characters. Each
    distinct block at a given place is named by the smallest row number that
    has it there (among texts of as many blocks): a row has one block in each
    place, so two blocks cannot get one name. Pairs of neighbouring names are then named in the same way,
    until each text has a single name, which is the number of the first row
    with that text.

    Returns (row_no, doc_id, keep_no, keep_id, group_size, text_sha256), one
    row per input row; ``keep_no`` and ``keep_id`` name the row that stays. Rows that
    repeat a doc_id, or have none, count as documents of their own.

    Blocks are combined before the shuffle, and the join that hands names back
    can be split, so a text held by a third of all rows fills no single task.
    """
    rows = numbered(docs, "text")
    text = F.col("text")
    blocks = F.when(F.char_length(text) <= block_chars, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), 0))
    cut = (rows.select("row_no", "doc_id", flattened(F.col("text")).alias("text"))
           .select("row_no", "doc_id", F.sha2(text.cast("binary"), 256).alias("sha"), blocks.alias("blocks"))
           .select("row_no", "doc_id", "sha", F.size("blocks").alias("width"), F.posexplode("blocks").alias("at", "block"))
           .withColumn("h", F.xxhash64("block")))  # sorts compare the number before the text
    block = ["h", "width", "at", "block"]
    level = written(cut.join(cut.groupBy(*block).agg(F.min("row_no").alias("name")), block).select(
        "row_no", "doc_id", F.when(F.col("at") == 0, F.col("sha")).alias("sha"), "width", "at", "name"), "block-names")
    long_rows = level.where("width > 1").select("row_no", "width", "at", "name")
    left = long_rows.agg(F.max("width")).first()[0] or 1
    while left > 1:
        pairs = (long_rows.groupBy("row_no", "width", F.expr("at div 2").alias("at"))
                 .agg(F.max(F.expr("IF(at % 2 = 0, name, NULL)")).alias("first"),
                      F.coalesce(F.max(F.expr("IF(at % 2 = 1, name, NULL)")), F.lit(0)).alias("second"),
                      F.count(F.lit(1)).alias("n")))
        pair = ["width", "at", "first", "second", "n"]
        long_rows = written(pairs.join(pairs.groupBy(*pair).agg(F.min("row_no").alias("name")), pair)
                            .select("row_no", "width", "at", "name"), "pair-names")
        left = (left + 1) // 2
    heads = level.where("at = 0")
    final = (heads.where("width = 1")
             .unionByName(heads.where("width > 1").drop("name").join(long_rows.select("row_no", "name"), "row_no")))
    groups = final.groupBy("name").agg(F.count(F.lit(1)).alias("group_size"), F.min_by("doc_id", "row_no").alias("keep_id"))
    return (final.join(groups, "name")
            .select("row_no", "doc_id", F.col("name").alias("keep_no"), "keep_id", "group_size", F.col("sha").alias("text_sha256")))


def exact_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the equal document that stays, and how many are equal."""
    return text_identities(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", (F.col("row_no") == F.col("keep_no")).alias("kept"), "text_sha256")
