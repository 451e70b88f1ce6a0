"""Remove lines that many documents share, such as menus, notices and licence text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm.corpus import SPACE, ascii_folded, documents, numbered, written


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop long lines found in many documents, but for their last holder's.

    Lines are compared without surrounding white space and without the case
    of A-Z. A line of at least ``min_chars`` characters that ``min_docs``
    documents hold goes from all of them except the one with the largest
    doc_id; that document keeps every copy it has.

    Returns (row_no, doc_id, text, n_lines, n_dropped), one row per input row.
    A null or empty text is one empty line and stays empty; a document whose
    lines all go is left empty. Rows that repeat a doc_id, or have none, count
    as documents of their own. Other columns of ``docs`` are ignored.

    The lines' 128-bit hashes are written once as a narrow table. Counting
    starts from (line, document) pairs, so a line in a third of all documents
    is summed in many tasks; only positions travel back to the texts.
    """
    rows = numbered(docs, F.coalesce("text", F.lit("")).alias("text"))
    line = F.transform(F.split("text", "\n"), lambda x: F.trim(x, F.lit(SPACE)))
    long_lines = (rows.select("row_no", F.posexplode(line).alias("at", "line"))
                  .where(F.char_length("line") >= min_chars)
                  .select("row_no", "at", ascii_folded(F.col("line")).alias("line")))
    held = written(long_lines.select("row_no", "at", F.xxhash64("line").alias("h1"),
                                     F.xxhash64(F.lit(1), "line").alias("h2")), "line-hashes")
    common = (held.groupBy("h1", "h2")
              .agg(F.count_distinct("row_no").alias("n"), F.max("row_no").alias("keeper"))
              .where(F.col("n") >= min_docs).drop("n"))
    dropped = (held.join(common, ["h1", "h2"]).where("row_no <> keeper")
               .groupBy("row_no").agg(F.collect_list("at").alias("dropped")))
    lines = F.split("text", "\n")
    kept = F.transform(F.array(F.struct(lines.alias("all"), F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped").alias("at"))),
        lambda x: F.array_join(F.transform(x["at"], lambda i: F.get(x["all"], i)), "\n"))[0]
    return (rows.join(dropped, "row_no", "left")
            .select("row_no", "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of what is left, for every document."""
    return (without_repeated_lines(documents(spark, data_dir))
            .select("doc_id", "n_lines", F.greatest("n_dropped", F.lit(0)).alias("n_dropped"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
