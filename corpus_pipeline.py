"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is written
and read again as the next stage's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm.corpus import documents, numbered, written
from enerlake.llm.jaccard_join import linked
from enerlake.llm.line_dedup import without_repeated_lines
from enerlake.llm.packing import packed
from enerlake.llm.quality import labelled_good, resampled
from enerlake.llm.source_mix import mixed_words, taken_texts

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the row numbers that a stage's operator and its join share."""
    return numbered(docs, *COLUMNS[1:])


def _as_documents(rows: DataFrame) -> DataFrame:
    return rows.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not resemble those labelled as good."""
    rows = _numbered_documents(docs)
    kept = resampled(rows, labelled_good(spark, data_dir, docs)).where("keep").select("row_no")
    return rows.join(kept, "row_no", "left_semi").select(*COLUMNS)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share."""
    rows = _numbered_documents(docs)
    lines = without_repeated_lines(rows).select("row_no", "text")
    return _as_documents(rows.select("row_no", "doc_id", "lang", "source").join(lines, "row_no"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows = _numbered_documents(docs)
    first = linked(rows).where("row_no = component_no").select("row_no")
    return rows.join(first, "row_no", "left_semi").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; words taken again become a row of their own."""
    rows = _numbered_documents(docs)
    _, pieces = mixed_words(rows)
    return _as_documents(taken_texts(rows, pieces))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of neighbouring documents into sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("lines", without_common_lines),
    ("near_copies", without_near_copies),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
