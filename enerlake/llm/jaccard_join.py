"""Link documents whose sets of word n-grams are nearly the same."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm.components import components
from enerlake.llm.corpus import documents, numbered, written
from enerlake.llm.word_hashes import shingles, word_hashes

#: N-grams are counted in this many buckets, a bound for what each task is sent.
COUNT_BITS = 16
DOCS_AT_ONCE = 256
#: Ranges of hashes in which a set's members are counted for the suffix filter.
RANGES = 256
#: Up to this many row numbers (8 bytes each) are sent to every task to pick texts; more are joined by a shuffle.
MOST_SENT = 500_000


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed n-grams of each text; empty for a text without words."""
    for at in range(0, len(texts), DOCS_AT_ONCE):
        grams, counts = shingles(*word_hashes(texts[at:at + DOCS_AT_ONCE]), size)
        yield from map(np.unique, np.split(grams, np.cumsum(counts)[:-1]))


def gram_counts(rows: DataFrame, size: int) -> np.ndarray:
    """In how many texts the n-grams of each bucket occur, summed over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                grams = np.concatenate(list(shingle_sets(batch.column("text").slice(at, DOCS_AT_ONCE).to_pylist(), size)))
                total += np.bincount((grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for row in rows.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def signatures(rows: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """(row_no, doc_id, n, set_1, set_2, spread, prefix): a set's size, a 128-bit digest, its members' spread over ranges, and its rarest n-grams.

    Two sets that are alike enough share an n-gram of their prefixes, as both list n-grams in one order.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for grams in shingle_sets(batch.column("text").to_pylist(), size):
                n = len(grams)
                rare_first = np.lexsort((grams, counts[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))
                prefix = grams[rare_first[:n - -(-percent * n // 100) + 1]]
                found.append((n, int(grams.sum(dtype=np.uint64).astype(np.int64)), int((grams * (grams >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)), prefix.view(np.int64), spread(grams)))
            n, one, two, prefix, ranges = zip(*found) if found else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_no"), batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(ranges, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))],
                names=["row_no", "doc_id", "n", "set_1", "set_2", "spread", "prefix"])

    return rows.mapInArrow(sign, "row_no long, doc_id long, n long, set_1 long, set_2 long, spread binary, prefix array<long>")


def spread(grams: np.ndarray) -> bytes:
    """How many members of a set lie in each of RANGES equal ranges of hashes; one byte each if that suffices, else four."""
    counts = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=RANGES)
    return counts.astype("u1" if counts.max() < 256 else "<u4").tobytes()


def may_be_alike(one: bytes, other: bytes, percent: int) -> bool:
    """The suffix filter: in each range, two sets have at most as many members in common as the smaller count."""
    counts = [np.frombuffer(x, "u1" if len(x) == RANGES else "<u4").astype(np.int64) for x in (one, other)]
    return (100 + percent) * np.minimum(*counts).sum() >= percent * (counts[0].sum() + counts[1].sum())


def alike(one: bytes, other: bytes, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sets of hashes."""
    sets = [np.frombuffer(x, np.uint64) for x in (one, other)]
    return (100 + percent) * len(np.intersect1d(*sets, assume_unique=True)) >= percent * (len(sets[0]) + len(sets[1]))


def passing(pairs: DataFrame, values: DataFrame, test: Callable[[bytes, bytes, int], bool], percent: int) -> DataFrame:
    """The pairs (a, b) whose ``values`` (row_no, value) pass ``test``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("one").to_pylist(), batch.column("other").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([bool(test(x, y, percent)) for x, y in both], pa.bool_()))

    return (pairs.join(values.toDF("a", "one"), "a").join(values.toDF("b", "other"), "b")
            .select("a", "b", "one", "other").mapInArrow(check, "a long, b long"))


def verified(pairs: DataFrame, signed: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike.

    The suffix filter needs only the sets' spreads, so whole sets are made and moved for the few pairs it leaves.
    """
    close = written(passing(pairs, signed.select("row_no", "spread"), may_be_alike, percent), "close-pairs")
    nodes = written(close.select(F.explode(F.array("a", "b")).alias("row_no")).distinct(), "pair-nodes")
    wanted = F.broadcast(nodes) if nodes.count() <= MOST_SENT else nodes
    return passing(close, _sets(rows.select("row_no", "text").join(wanted, "row_no"), words), alike, percent)


def possible(one: str, other: str, percent: int, first: bool) -> Column:
    """Length and positional filter for two sets that share the n-gram at ``at`` of their orders.

    With ``first``, it is taken for the first one they share. Sets that share several n-grams of their
    prefixes meet at each of them, the first included, so a pair refused at a later one isn't lost.
    """
    before = "0" if first else f"least({one}.at, {other}.at)"
    return F.expr(f"100 * least({one}.n, {other}.n) >= {percent} * greatest({one}.n, {other}.n) AND "
                  f"{100 + percent} * ({before} + least({one}.n - {one}.at, {other}.n - {other}.at)) >= {percent} * ({one}.n + {other}.n)")


def leaders(postings: DataFrame, turn: int) -> DataFrame:
    """Up to three postings of each n-gram: those of the set with fewest rarer n-grams, and of two pseudorandom ones.

    The first is the closest to what a group of near copies has in common, so most of the group links with it.
    """
    name = F.xxhash64("node", F.lit(turn))
    orders = [F.shiftleft(F.col("at").cast("long"), 32) + F.shiftrightunsigned(name, 32), name, -name]
    columns = ("node", "n", "at", "root")
    chosen = postings.groupBy("gram").agg(*(F.min_by(c, order).alias(f"{c}_{i}") for i, order in enumerate(orders) for c in columns))
    each = F.array_distinct(F.array(*(F.struct(*(F.col(f"{c}_{i}").alias(c) for c in columns)) for i in range(len(orders)))))
    return chosen.select("gram", F.inline(each))


def linked(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between sets of ``words``-word n-grams with a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, without the case of A-Z; a shorter text is one
    n-gram, and a text without words (null, empty) links with nothing. N-grams are compared by 64-bit hashes.

    Returns (row_no, doc_id, n_shingles, component_no, component_id), one row per input row: the group's smallest
    row_no and its doc_id. Rows that repeat a doc_id, or have none, are documents of their own.

    Equal sets are one node. Nodes that share an n-gram of their prefixes may be alike. The nodes of such a bucket
    are first compared with up to three ``leaders`` only, twice, so a large group of near copies becomes one component
    after a number of comparisons that grows with the group, not its square. Then all pairs between different
    components are compared that the filters leave, so no link that matters is lost.
    """
    rows = numbered(docs, "text")
    signed = written(signatures(rows, words, percent, gram_counts(rows, words)), "shingle-signatures")
    same = ["n", "set_1", "set_2"]
    nodes = signed.where("n > 0").groupBy(*same).agg(F.min("row_no").alias("node"))
    members = written(signed.drop("prefix", "spread").join(nodes, same, "left").withColumn("node", F.coalesce("node", "row_no")), "shingle-nodes")
    postings = (signed.join(members.where("node = row_no AND n > 0").select("row_no"), "row_no")
                .select(F.col("row_no").alias("node"), "n", F.posexplode("prefix").alias("at", "gram")))
    shared = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1").drop("nodes")
    postings = written(postings.join(shared, "gram"), "shared-postings")

    links = groups = None
    for turn in range(3):
        held = postings.withColumn("root", F.col("node"))
        if groups is not None:
            held = postings.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
            open_ = held.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
            held = written(held.join(open_, "gram"), "open-postings")
        last = turn == 2
        others = held if last else leaders(held, turn)
        pairs = written(held.alias("x").join(others.alias("y"), "gram")
                 .where((F.col("x.root") != F.col("y.root")) & ((F.col("x.node") < F.col("y.node")) | F.lit(not last)) & possible("x", "y", percent, last))
                 .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "shingle-pairs")
        if pairs.isEmpty():
            continue
        found = written(verified(pairs, signed, rows, words, percent), "shingle-links")
        links = found if links is None else links.unionByName(found)
        if not found.isEmpty():
            groups = components(links)
    if groups is None:
        groups = members.select("node", F.col("node").alias("root")).limit(0)
    named = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = named.groupBy("root").agg(F.min("row_no").alias("component_no"), F.min_by("doc_id", "row_no").alias("component_id"))
    return named.join(first, "root").select("row_no", "doc_id", F.col("n").alias("n_shingles"), "component_no", "component_id")


def _sets(rows: DataFrame, words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                sets = [x.tobytes() for x in shingle_sets(part.column("text").to_pylist(), words)]
                yield pa.RecordBatch.from_arrays([part.column("row_no"), pa.array(sets, pa.binary())], names=["row_no", "grams"])

    return written(rows.mapInArrow(collect, "row_no long, grams binary"), "shingle-sets")


def near_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of documents that share nine tenths of their three-word n-grams with it."""
    return linked(documents(spark, data_dir), words=3, percent=90).select("doc_id", "n_shingles", "component_id")
