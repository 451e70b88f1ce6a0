"""Connected components of a table of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.llm.corpus import written


def components(links: DataFrame) -> DataFrame:
    """(node, root) for all nodes of the links (a, b); nodes are connected if they have the same root.

    Each round hands every node to the neighbour (or itself) that comes first in a
    pseudorandom order and keeps the links between what is left, a constant share
    of them, so even long chains take few rounds. Nodes are summed before shuffles.
    """
    roots, edges = None, links.select("a", "b").where("a <> b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        step = written(first.select(F.col("a").alias("from"), F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a")).alias("to")), "links-step")
        if roots is None:
            roots = step.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            roots = written(roots.join(step, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root")), "links-roots")
        edges = written(edges.join(step, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
                        .join(step, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
                        .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-left")
        if edges.isEmpty():
            return roots
