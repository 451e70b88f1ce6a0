"""What the corpus jobs share: tables, row numbers and written intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.settings import fresh_dir
from enerlake.sources.tables import materialize, read_table

#: The ASCII white space that separates words.
SPACE = " \t\n\u000b\f\r"
#: Metadata of the row numbers that ``numbered`` gives; a table may have a column of the same name.
ROW_NUMBERS = "numbers_rows"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so a lost executor costs no recomputation."""
    folder = fresh_dir(df.sparkSession, label)
    table = materialize(df, folder)
    table.written_to = folder
    return table


def removed(*tables: DataFrame) -> None:
    """Delete tables that ``written`` has made, once the tables that need them are written too.

    The folders are new ones of this run, so a long job keeps only what its next steps read.
    """
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(table.written_to)
        folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``docs`` as (row_no, doc_id, columns): row_no is unique and rises with doc_id.

    Where doc_id is unique it is the number itself. Where it repeats or is
    null, the rows are sorted (null last) and numbered, so that every row
    still counts as a document of its own.

    Each sorting numbers the rows anew. Whoever joins on an operator's row_no gives the
    operator the numbered table itself: rows that have numbers from here keep them.
    """
    if any(f.name == "row_no" and f.metadata.get(ROW_NUMBERS) for f in docs.schema):
        return docs.select("row_no", "doc_id", *columns)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    odd = ids.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *columns)
    if odd.isEmpty():
        return chosen.select(F.col("doc_id").alias("row_no", metadata={ROW_NUMBERS: True}), "*")
    rest = [c for c in chosen.columns if c != "doc_id"]
    ordered = chosen.orderBy(F.col("doc_id").asc_nulls_last(), *rest)
    return written(ordered.select(F.monotonically_increasing_id().alias("row_no", metadata={ROW_NUMBERS: True}), "*"), "numbered-rows")


def flattened(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    flat = F.coalesce(text, F.lit(""))
    for c in SPACE[1:]:
        flat = F.replace(flat, F.lit(c), F.lit(" "))
    return F.transform(F.array(flat), lambda t: F.when(F.contains(t, F.lit("  ")), F.regexp_replace(t, "  +", " ")).otherwise(t))[0]


def ascii_folded(text: Column) -> Column:
    """A value equal for texts that differ only in the case of A-Z.

    Lower-casing the UTF-8 bytes as Latin-1 characters leaves texts that
    differ anywhere else different: it only shifts lead bytes of multi-byte
    characters, one to one. It is several times as fast as translating A-Z.
    """
    return F.lower(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"))
