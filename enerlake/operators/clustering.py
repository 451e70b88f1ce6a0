"""Clustering complete meter days by the shape of their half-hour load curve.

A day's shape is its 48 half-hour readings divided by the day's total. The
shapes are clustered with Lloyd's k-means:

* initial centres are the shapes of the first ``k`` meter days in
  (meter_ref, day) order (a distributed top-k, not a sort);
* each iteration is one pass over all shapes: every task assigns its
  shapes to the nearest centre with numpy on Arrow batches (ties to the
  lower cluster) and emits per-cluster partial sums; Spark adds them up to
  the new centres (per-cluster mean shapes). The same pass counts the
  shapes whose cluster differs from the previous iteration's assignment;
* iterations stop when no assignment changes, or after ``max_iter``.

Only the centres (``k`` x 48 numbers, independent of the data size) go
through the Spark driver. The shapes are checkpointed once to the shared
work folder, so every iteration reads them back instead of recomputing
them, and lineage stays short.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.functions.localtime import local_date
from enerlake.functions.values import EXACT_TYPE
from enerlake.operators.consumption import half_hourly
from enerlake.operators.series import half_hours_in_day
from enerlake.settings import work_dir

SLOTS = 48


def day_shapes(clean: DataFrame) -> DataFrame:
    """Shapes of complete meter days: 48 readings, positive total, 48-slot day.

    Days are first counted per (meter, day); only complete days get their
    readings gathered, so no group is ever larger than one day.
    """
    t = half_hourly(clean).select("meter_ref", "ts", "value_wh", local_date("ts").alias("day"))
    stats = t.groupBy("meter_ref", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("value_wh").cast(EXACT_TYPE)).cast("double").alias("total")
    )
    complete = stats.where(
        (F.col("n") == SLOTS) & (F.col("total") > 0) & (half_hours_in_day(F.col("day")) == SLOTS)
    )
    rows = t.join(complete, ["meter_ref", "day"])
    values = F.transform(
        F.array_sort(F.collect_list(F.struct("ts", "value_wh"))), lambda r: r["value_wh"]
    )
    return rows.groupBy("meter_ref", "day", "total").agg(values.alias("values")).select(
        "meter_ref", "day", F.transform("values", lambda v: v / F.col("total")).alias("shape")
    )


def _stack(shapes) -> np.ndarray:
    if len(shapes) == 0:
        return np.empty((0, SLOTS))
    return np.stack([np.asarray(v, dtype=float) for v in shapes])


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (ties to the lower cluster) and squared distance."""
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    k = d.argmin(axis=1)
    return k, d[np.arange(len(x)), k]


def _partial_sums(centres: np.ndarray, previous: np.ndarray | None):
    """Per task: count, changed assignments and slot sums for each cluster."""
    k = len(centres)

    def run(batches):
        n = np.zeros(k, dtype=np.int64)
        changed = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, SLOTS))
        for pdf in batches:
            x = _stack(pdf["shape"])
            if not len(x):
                continue
            cluster, _d = _nearest(x, centres)
            before = _nearest(x, previous)[0] if previous is not None else np.full(len(x), -1)
            np.add.at(n, cluster, 1)
            np.add.at(changed, cluster, (cluster != before).astype(np.int64))
            np.add.at(sums, cluster, x)
        out = {"cluster": np.arange(k, dtype=np.int32), "n": n, "changed": changed}
        for i in range(SLOTS):
            out[f"s{i}"] = sums[:, i]
        yield pd.DataFrame(out)

    return run


def _assignments(centres: np.ndarray):
    def run(batches):
        for pdf in batches:
            x = _stack(pdf["shape"])
            cluster, sq = _nearest(x, centres) if len(x) else (np.empty(0, dtype=int), np.empty(0))
            yield pd.DataFrame({
                "meter_ref": pdf["meter_ref"], "day": pdf["day"],
                "cluster": cluster.astype(np.int32), "distance": np.sqrt(sq),
            })

    return run


PARTIAL_SCHEMA = "cluster int, n long, changed long, " + ", ".join(f"s{i} double" for i in range(SLOTS))
RESULT_SCHEMA = "meter_ref string, day date, cluster int, distance double"


def kmeans_shapes(shapes: DataFrame, k: int = 4, max_iter: int = 50) -> tuple[DataFrame, list[list[float]], int]:
    """Cluster shapes; returns (assignments, centres used for them, iterations run).

    Each iteration runs one job: every task assigns its shapes with numpy
    (Arrow batches) and emits ``k`` rows of partial sums; Spark adds them per
    cluster, and only ``k`` rows of 48 sums reach the Spark driver.
    """
    spark = shapes.sparkSession
    work_dir(spark)
    # Reliable copy on shared storage (survives lost executors), kept in
    # memory as well for the iterations.
    data = shapes.select("meter_ref", "day", "shape").checkpoint(eager=True).persist()
    first = data.orderBy("meter_ref", "day").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT_SCHEMA), [], 0
    centres = np.array([list(r["shape"]) for r in first], dtype=float)
    previous: np.ndarray | None = None
    iterations = 0
    for _ in range(max_iter):
        iterations += 1
        partial = data.mapInPandas(_partial_sums(centres, previous), PARTIAL_SCHEMA)
        totals = partial.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.sum("changed").alias("changed"),
            *[F.sum(f"s{i}").alias(f"s{i}") for i in range(SLOTS)],
        ).collect()
        if previous is not None and sum(r["changed"] for r in totals) == 0:
            break
        updated = centres.copy()
        for r in totals:
            if r["n"]:
                updated[r["cluster"]] = [r[f"s{i}"] / r["n"] for i in range(SLOTS)]
        previous, centres = centres, updated
        if iterations == max_iter:
            # The last assignment is the one made with the centres before this update.
            centres = previous
    result = data.mapInPandas(_assignments(centres), RESULT_SCHEMA)
    return result, centres.tolist(), iterations


def load_shape_clusters(clean: DataFrame, k: int = 4, max_iter: int = 50) -> DataFrame:
    """Cluster and distance to its centre for every complete meter day."""
    result, _centres, _n = kmeans_shapes(day_shapes(clean), k=k, max_iter=max_iter)
    return result
