"""Fingerprint texts so that the passages in which two versions differ can be recovered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlake.llm.corpus import documents, numbered, written

#: A paragraph is a line; lines are also cut after 30 characters or more, at the first white space after one of a few letters.
#: Such places are found again behind an insertion. Where none comes within 90 characters, any white space will do.
PARAGRAPH = "|".join([r"[^\n]{30,90}?[a-d]\s", r"[^\n]{30,90}?\s", r"[^\n]{1,90}"])
#: About so many of a text's paragraphs, all if it has no more, are also cut into pieces of a word or two, so that short texts have several
#: digests too. Their own digests pick them, wherever they stand, so that versions of a text pick the same.
CUT_FINER = 3
WORDS = r"[^\n]{8,16}?\s|[^\n]{1,16}"
#: Each digest is put into one cell of each of the sketch's parts.
PARTS = 3
#: Cells of each part in the sketch that is a text's fingerprint, and in the first sketches that two texts are compared by.
WIDTH = 16
COMPARED_WIDTH = 64
#: Times that each part is searched for cells with a single digest; a sketch that is large enough needs fewer.
ROUNDS = 3


def paragraph_digests(text: Column) -> Column:
    """64-bit digests of a text's different paragraphs, and of the words of some."""
    def digests(all_: Column) -> Column:
        finer = F.filter(all_, lambda p: F.pmod(F.xxhash64(p), F.lit(1_000_000)) * F.size(all_) < CUT_FINER * 1_000_000)
        words = F.flatten(F.transform(finer, lambda p: F.regexp_extract_all(p, F.lit(WORDS), 0)))
        return F.array_distinct(F.transform(F.concat(all_, words), lambda p: F.xxhash64(p)))

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(PARAGRAPH), 0)), digests)[0]


def cell_of(digest: Column, part: int, width: int) -> Column:
    """Cell of a digest in one part of a sketch of PARTS * width cells."""
    return (F.pmod(F.xxhash64(digest, F.lit(part)), F.lit(width)) + part * width).cast("int")


def check_of(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def sketch_cells(digests: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Invertible Bloom lookup sketches: ``digests`` has ``keys``, digest and n (1, or -1 to subtract).

    Returns (keys, cell, n, digest, check): the count of a cell's digests and the
    exclusive ors of the digests and of their checks. Empty cells are left out.
    """
    cells = digests.select(*keys, "n", "digest", check_of(F.col("digest")).alias("check"),
                           F.explode(F.array(*(cell_of(F.col("digest"), p, width) for p in range(PARTS)))).alias("cell"))
    return _summed(cells, [*keys, "cell"])


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    return (cells.groupBy(*keys).agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
            .where("n <> 0 OR digest <> 0 OR check <> 0"))


def peeled(cells: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Recover the digests that subtracted sketches differ in.

    A cell that holds one digest gives it away; taking the digest out of its other cells
    uncovers more. Parts are searched in turn, so a digest is found in one cell at a time.
    Returns one row for each of ``keys``: (keys, n_found, complete). It is complete if no cell is left over.
    """
    rows = cells.withColumn("found", F.lit(0).cast("long"))
    for step in range(ROUNDS * PARTS):
        part = step % PARTS
        digest, n = F.col("digest"), F.col("n")
        single = ((F.abs(n) == 1) & (F.col("check") == check_of(digest)) & (F.col("cell") == cell_of(digest, part, width)))
        out = [F.struct(cell_of(digest, p, width).alias("cell"), (-n).alias("n"), digest, F.col("check"), F.lit(0).cast("long").alias("found"))
               for p in range(PARTS) if p != part]
        gone = F.struct(F.lit(-1).alias("cell"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("digest"),
                        F.lit(0).cast("long").alias("check"), F.lit(1).cast("long").alias("found"))
        same = F.struct("cell", "n", "digest", "check", "found")
        moved = rows.select(*keys, F.explode(F.when(single, F.array(gone, *out)).otherwise(F.array(same))).alias("x")).select(*keys, "x.*")
        rows = (moved.groupBy(*keys, "cell")
                .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"), F.sum("found").alias("found"))
                .where("n <> 0 OR digest <> 0 OR check <> 0 OR found <> 0"))
    return rows.groupBy(*keys).agg(F.sum("found").alias("n_found"), F.max("cell").alias("left")).select(*keys, "n_found", (F.col("left") < 0).alias("complete"))


def signed_digests(pairs: DataFrame) -> DataFrame:
    """Every digest of ``pairs`` as (row_no, kind, digest, n); all digests of a row_no are in one task."""
    return pairs.repartition("row_no").select("row_no", "kind", F.explode(F.concat(
        F.transform("one", lambda d: F.struct(d.alias("digest"), F.lit(1).cast("long").alias("n"))),
        F.transform("other", lambda d: F.struct(d.alias("digest"), F.lit(-1).cast("long").alias("n"))))).alias("x")).select("row_no", "kind", "x.*")


def pairs_of(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``pairs`` whose (row_no, kind) are in ``keys``.

    They are joined by row_no alone. So the join leaves them in the tasks that
    ``signed_digests`` wants them in, and long lists are shuffled once, not twice.
    """
    kinds = keys.groupBy("row_no").agg(F.collect_set("kind").alias("kinds"))
    return pairs.join(kinds, "row_no").where(F.array_contains("kinds", F.col("kind"))).drop("kinds")


def likeness(pairs: DataFrame, width: int = COMPARED_WIDTH) -> DataFrame:
    """Share of paragraphs that two texts have in common, from their subtracted sketches.

    ``pairs`` has row_no, kind and the digests of two texts, ``one`` and ``other``. Sketches
    that cannot be peeled are made again eight times as wide, until all are read. All cells of a
    row stay in the task that its digests are sent to.
    Returns (row_no, kind, likeness): 1 - differing digests / all digests; two texts without paragraphs are alike (1).
    """
    keys, done = ["row_no", "kind"], None
    pairs = pairs.withColumn("total", F.size("one") + F.size("other"))
    left = pairs
    while True:
        read = peeled(sketch_cells(signed_digests(left), keys, width), keys, width)
        tried = written(left.select(*keys, "total").join(read, keys, "left").select(
            *keys, F.coalesce("complete", F.lit(True)).alias("complete"),
            F.when(F.col("total") == 0, 1.0).otherwise(1 - F.coalesce("n_found", F.lit(0)) / F.col("total")).alias("likeness")), "peeled-sketches")
        found = tried.where("complete").drop("complete")
        done = found if done is None else done.unionByName(found)
        failed = tried.where("NOT complete").select(*keys)
        if failed.isEmpty():
            return done
        left, width = pairs_of(pairs, failed), width * 8


def fingerprint(digests: Column, width: int = WIDTH) -> Column:
    """A small sketch of PARTS * width cells as text, equal for equal texts: the cells' digests and checks, as hexadecimals."""
    placed = F.transform(digests, lambda d: F.struct(d.alias("digest"), check_of(d).alias("check"), *(cell_of(d, p, width).alias(f"cell_{p}") for p in range(PARTS))))
    zero = F.lit(0).cast("long")

    def cells(all_: Column, part: int) -> Column:
        def cell(i: Column) -> Column:
            mine = F.filter(all_, lambda x: x[f"cell_{part}"] == i)
            return F.concat(*(F.lpad(F.hex(F.aggregate(mine, zero, lambda a, x: a.bitwiseXOR(x[c]))), 16, "0") for c in ("digest", "check")))

        return F.array_join(F.transform(F.sequence(F.lit(part * width), F.lit((part + 1) * width - 1)), cell), "")

    return F.transform(F.array(placed), lambda all_: F.concat(*(cells(all_, part) for part in range(PARTS))))[0]


def with_next_text(rows: DataFrame, slice_docs: int = 1000, most_slices: int = 500_000) -> DataFrame:
    """Add next_text: the text of the row with the next smaller row_no; the last row gets the first one's.

    Rows are cut into slices of neighbouring numbers. The top row of each slice is also put
    under the slice above, so each text is shuffled once and no task sorts more than a slice. Every task is sent the
    numbers of these rows, ``most_slices`` at most; slices of a larger table are larger.
    """
    low, high, n = rows.agg(F.min("row_no"), F.max("row_no"), F.count(F.lit(1))).first()
    if not n:
        return rows.withColumn("next_text", F.lit(None).cast("string"))
    step = -(-(high - low + 1) * max(slice_docs, -(-n // most_slices)) // n)
    sliced = rows.withColumn("slice", F.floor((F.col("row_no") - low) / F.lit(step)))
    tops = sliced.groupBy("slice").agg(F.max("row_no").alias("row_no"))
    above = (tops.select("row_no", F.lag("slice").over(Window.orderBy(F.desc("slice"))).alias("slice_above"), "slice")
             .withColumn("slice_above", F.coalesce("slice_above", F.min("slice").over(Window.partitionBy()))).drop("slice"))
    # The very first row follows the last one, so it is put below the lowest slice.
    lent = (sliced.drop("slice").join(F.broadcast(above), "row_no").withColumnRenamed("slice_above", "slice").withColumn("lent", F.lit(1)))
    window = Window.partitionBy("slice").orderBy("lent", F.desc("row_no"))
    return (sliced.withColumn("lent", F.lit(0)).unionByName(lent)
            .withColumn("next_text", F.lead("text").over(window)).where("lent = 0").drop("lent", "slice"))


def edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version, whose second half comes from the next document.

    Shows how alike the fingerprints' sketches find the document and its edited version, and the document and
    the next one. Null texts are empty; rows that repeat a doc_id, or have none, are documents of their own.
    """
    rows = with_next_text(numbered(documents(spark, data_dir), F.coalesce("text", F.lit("")).alias("text")))
    half = F.expr("CAST(char_length(text) div 2 AS INT)")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    texts = (rows.withColumn("edited", edited).select(
        "row_no", "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        # Side by side in one column, digests that the texts have in common are compressed away.
        F.array(*(paragraph_digests(F.col(c)) for c in ("text", "edited", "next_text"))).alias("digests")))
    texts = written(texts, "paragraph-digests")
    own, changed, following = (F.col("digests")[i] for i in range(3))
    pairs = texts.select("row_no", F.explode(F.array(
        F.struct(F.lit("edited").alias("kind"), own.alias("one"), changed.alias("other")),
        F.struct(F.lit("next").alias("kind"), own.alias("one"), following.alias("other")))).alias("x")).select("row_no", "x.*")
    near = (likeness(pairs).groupBy("row_no")
            .agg(F.max(F.expr("IF(kind = 'edited', likeness, NULL)")).alias("near_edited"), F.max(F.expr("IF(kind = 'next', likeness, NULL)")).alias("near_next")))
    return texts.join(near, "row_no").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(own).alias("fingerprint"), fingerprint(changed).alias("edited_fingerprint"),
        "near_edited", "near_next")
