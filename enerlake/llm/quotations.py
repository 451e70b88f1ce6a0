"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.llm.corpus import SPACE, flattened, numbered, written

#: Marks of quoted lines, as many as the line's quote level.
QUOTE = r"^(?:[ \t]*>)+"


def message_lines(messages: DataFrame) -> DataFrame:
    """(row_no, at, level, line): every line of every message without its quote marks; own lines have level 0."""
    cut = messages.select("row_no", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "raw"))
    marks = F.regexp_extract("raw", QUOTE, 0)
    return cut.select("row_no", "at", F.regexp_count(marks, F.lit(">")).alias("level"), F.expr(f"substring(raw, char_length(regexp_extract(raw, r'{QUOTE}', 0)) + 1)").alias("line"))


def parents(lines: DataFrame, slice_messages: int = 100_000) -> DataFrame:
    """(row_no, parent): the earlier message that each message quotes.

    Every quoted line is looked up among the own lines of earlier messages, and the latest that has it gets a vote.
    The shallowest quote level that finds a message decides: deeper lines count if those above are empty or unknown.
    Most votes win, then the latest. A line that very many messages hold is searched in slices of
    the message order, which pass on only their last holder, so it fills no single task and makes no pairs.
    """
    text = F.lower(F.trim(flattened(F.col("line")), F.lit(SPACE)))
    marked = (lines.select("row_no", F.xxhash64(text).alias("h"), "level", text.alias("t")).where("t <> ''").drop("t").distinct()
              .withColumn("slice", F.floor(F.col("row_no") / slice_messages)))
    holder = F.when(F.col("level") == 0, F.col("row_no"))
    last = (marked.groupBy("h", "slice").agg(F.max(holder).alias("last"))
            .withColumn("before", F.max("last").over(Window.partitionBy("h").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))).drop("last"))
    inside = Window.partitionBy("h", "slice").orderBy("row_no").rangeBetween(Window.unboundedPreceding, -1)
    found = (marked.withColumn("near", F.max(holder).over(inside)).where("level > 0").join(last, ["h", "slice"])
             .withColumn("parent", F.coalesce("near", "before")).where("parent IS NOT NULL"))
    votes = found.groupBy("row_no", "level", "parent").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("row_no").agg(F.max(F.struct(-F.col("level"), "votes", "parent")).alias("best")).select("row_no", "best.parent")


def conversations(messages: DataFrame) -> DataFrame:
    """Link messages to what they quote, and order each conversation by its replies.

    ``messages`` has doc_id, which rises with time, and text. Quoted lines start with ">", once for each level.
    Returns (doc_id, conversation_id, parent_id, depth, text), one row per input row: the first message of the
    conversation, the message replied to (null for the first), the number of replies above, and the message's own lines.
    A message without a quotation that an earlier message holds starts a conversation. Null text is empty. Rows
    that repeat a doc_id, or have none, are messages of their own.

    Links are followed by doubling their length, so a thread of n replies takes log2(n) joins.
    """
    rows = numbered(messages, "text")
    lines = written(message_lines(rows), "message-lines")
    links = parents(lines)
    at = written(rows.select("row_no", "doc_id").join(links, "row_no", "left")
                 .select("row_no", "doc_id", "parent", F.coalesce("parent", "row_no").alias("top"), F.col("parent").isNotNull().cast("int").alias("depth")), "replies")
    while True:
        up = at.select(F.col("row_no").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = written(at.join(up, "top").select("row_no", "doc_id", "parent", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")), "replies")
        at = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    own = (lines.where("level = 0").groupBy("row_no")
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x["line"]), "\n").alias("text")))
    ids = at.select(F.col("row_no").alias("n"), F.col("doc_id").alias("id"))
    return (at.join(own, "row_no", "left").join(ids.toDF("top", "conversation_id"), "top").join(ids.toDF("parent", "parent_id"), "parent", "left")
            .select("doc_id", "conversation_id", "parent_id", "depth", F.trim(F.coalesce("text", F.lit("")), F.lit(SPACE)).alias("text")))
