"""Mix sources to target weights by drawing fixed-length blocks of their words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlake.llm.corpus import documents, numbered, written

WORD = r"[^\x20\x09-\x0D]+"
#: Times a source, and so any of its blocks, may be repeated.
MAX_REPEATS = 3


def target_words(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; what a source cannot fill goes to the others by weight."""
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, left, open_ = np.zeros(len(size)), size.sum(), size > 0
    while open_.any() and left > 0:
        share = np.where(open_, weight, 0) * left / weight[open_].sum()
        full = open_ & (share >= max_repeats * size)
        if not full.any():
            return list(np.where(open_, share, target))
        target[full] = max_repeats * size[full]
        left -= target[full].sum()
        open_ &= ~full
    return list(target)


def shard_counts(quotas: list[int], limits: list[int], shard_blocks: int, seed: int) -> np.ndarray:
    """Blocks of each source in each output shard: (shards, sources), drawn from multinomials.

    A shard's probabilities are the sources' shares of the blocks still to be
    taken, so that errors of earlier shards even out. What a draw takes
    beyond a source's limit is drawn again from the others.
    """
    left, room, shards = np.array(quotas, np.int64), np.array(limits, np.int64), []
    random = np.random.default_rng(seed)
    while left.sum() > 0:
        counts, missing = np.zeros(len(left), np.int64), min(shard_blocks, int(left.sum()))
        while missing and (open_ := np.where(room > counts, np.maximum(left - counts, 0), 0)).sum() > 0:
            drawn = np.minimum(random.multinomial(missing, open_ / open_.sum()), np.minimum(room, np.maximum(left, 0)) - counts)
            counts += drawn
            missing -= int(drawn.sum())
        shards.append(counts)
        left, room = left - counts, room - counts
    return np.array(shards, np.int64).reshape(len(shards), len(quotas))


def permuted(index: Column, length: Column, key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of range(length), another one for each key.

    Each round multiplies by a prime that does not divide the length and adds a
    keyed shift, then turns the part below that shift around; both are one to one.
    """
    x = index
    for k, prime in enumerate((1000003, 1299709, 999983)):
        shift = F.pmod(F.xxhash64(key, F.lit(k)), length)
        step = F.when(length % prime == 0, F.lit(1)).otherwise(F.lit(prime))
        x = (x * step + shift) % length
        x = F.when(x < shift, shift - 1 - x).otherwise(x)
    return x


def mixed_words(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), block_words: int = 64,
                shards: int = 1000, slice_docs: int = 50_000, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Draw a mix as large as the corpus, in which sources have the shares of their weights.

    Sources, sorted by name with null last, take the weights in turn. A
    source gives at most MAX_REPEATS times its size; the excess goes to the others. Its words,
    document after document, are cut into blocks of ``block_words`` (the last
    may be short). Each output shard draws how many blocks it takes from each
    source; a source's draws run through its blocks in a new pseudorandom
    order each time round, so no block is taken more than MAX_REPEATS times.

    Returns two DataFrames:
    * documents: (row_no, doc_id, size, source_size, target), one row per
      input row, sizes in words; null and empty texts have size 0.
    * pieces: (row_no, shard, slot, round, first, words), a run of a document's
      words in a place of the mix; ``first`` counts words from 0.
    Rows that repeat a doc_id, or have none, count as documents of their own.

    Only one row per source and the shards' counts pass through the driver. A
    source's documents are numbered in slices, so a source that holds a third
    of all rows is spread over many tasks.
    """
    spark = docs.sparkSession
    sized = written(numbered(docs, F.col("source").cast("string").alias("source"),
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    found = sorted(sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("docs")).collect(),
                   key=lambda r: (r.source is None, [ord(c) for c in r.source or ""]))
    sizes = [r.n for r in found]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(found))])
    blocks = [-(-n // block_words) for n in sizes]
    # A block's mean length makes up for the short last one.
    quotas = [min(MAX_REPEATS * b, round(t * b / n)) if n else 0 for t, b, n in zip(targets, blocks, sizes)]
    counts = shard_counts(quotas, [MAX_REPEATS * b for b in blocks], -(-sum(quotas) // shards), seed)
    before = np.cumsum(counts, axis=0) - counts
    sources = spark.createDataFrame([(r.source, i, r.n, float(t), -(-r.docs // slice_docs)) for i, (r, t) in enumerate(zip(found, targets))],
                                    "name string, source_no int, source_size long, target double, slices long")
    drawn = spark.createDataFrame(
        [(shard, i, int(first), int(n), blocks[i]) for shard in range(len(counts))
         for i, (first, n) in enumerate(zip(before[shard], counts[shard])) if n],
        "shard int, source_no int, drawn long, n long, blocks long")
    slots = (drawn.select("shard", "source_no", "blocks", F.explode(F.expr("sequence(drawn, drawn + n - 1)")).alias("slot"))
             .select("shard", "source_no", "slot", F.expr("CAST(slot div blocks AS INT)").alias("round"), "blocks")
             .select("shard", "source_no", "slot", "round",
                     permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.struct(F.lit(seed), "source_no", "round")).alias("block")))

    # Where each document starts in its source: after the slices before its own, and after the documents before it in its slice.
    known = (sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.name)).drop("source", "name")
             .withColumn("slice", F.pmod(F.xxhash64("row_no"), "slices")))
    in_slice = Window.partitionBy("source_no", "slice").orderBy("row_no")
    slices = (known.groupBy("source_no", "slice").agg(F.sum("size").alias("n"))
              .select("source_no", "slice", (F.sum("n").over(Window.partitionBy("source_no").orderBy("slice")) - F.col("n")).alias("base")))
    placed = (known.where("size > 0").withColumn("end", F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
              .join(slices, ["source_no", "slice"])
              .select("row_no", "source_no", "size", (F.col("base") + F.col("end") - F.col("size")).alias("start")))
    held = (placed.select("*", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
            .withColumn("first", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
            .withColumn("words", F.least("size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("first"))
            .select("row_no", "source_no", "block", "first", "words"))
    pieces = held.join(slots, ["source_no", "block"]).select("row_no", "shard", "slot", "round", "first", "words")
    return known.select("row_no", "doc_id", "size", "source_size", "target"), pieces


def taken_texts(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """``rows`` (row_no, text, ...) cut to the words the mix takes: one row for each time round that takes any.

    The words keep the white space that follows them.
    """
    runs = pieces.groupBy("row_no", "round").agg(F.array_sort(F.collect_list(F.struct("first", "words"))).alias("runs"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), 0)
    text = F.transform(F.array(words), lambda all_: F.array_join(F.transform(
        "runs", lambda r: F.array_join(F.slice(all_, r["first"].cast("int") + 1, r["words"].cast("int")), "")), ""))[0]
    return rows.join(runs, "row_no").withColumn("text", text).drop("runs", "round")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    rows, pieces = mixed_words(documents(spark, data_dir))
    taken = pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
