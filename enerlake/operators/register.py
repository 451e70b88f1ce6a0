"""Cumulative energy registers: one index per meter and day, consumption
between reads, and reconciliation with the half-hour curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def register_clean(register: DataFrame) -> DataFrame:
    """One current index per meter and day: the latest read with an index.

    Ties in arrival time go to the larger index; misreads are kept.
    """
    latest = F.max(F.struct("received_at", "index_wh", "reason")).alias("w")
    return (
        register.where(F.col("index_wh").isNotNull())
        .groupBy(F.trim("meter_ref").alias("meter_ref"), "read_date")
        .agg(latest)
        .select("meter_ref", "read_date", "w.index_wh", "w.reason", "w.received_at")
    )


def register_consumption(clean_register: DataFrame) -> DataFrame:
    """Consumption between consecutive reads of each meter, with a flag.

    A meter's partition holds one row per read day, bounded by the calendar.
    """
    w = Window.partitionBy("meter_ref").orderBy("read_date")
    paired = clean_register.select(
        "meter_ref", "read_date", "index_wh", "reason",
        F.lag("read_date").over(w).alias("prev_date"),
        F.lag("index_wh").over(w).alias("prev_index"),
    ).where(F.col("prev_date").isNotNull())
    flag = (
        F.when(F.col("reason") == F.lit("replacement"), F.lit("replacement"))
        .when(F.col("index_wh") < F.col("prev_index"), F.lit("negative"))
        .otherwise(F.lit("ok"))
    )
    return paired.select(
        "meter_ref", "read_date", "prev_date",
        F.datediff("read_date", "prev_date").cast("int").alias("days"),
        F.when(flag == F.lit("ok"), F.col("index_wh") - F.col("prev_index")).alias("consumption_wh"),
        flag.alias("flag"),
    )


def register_replacements(register: DataFrame) -> DataFrame:
    """Meter replacements with the index carried over from the old registers.

    A register serves from the day it is installed to the day before the next
    replacement. New registers start at 0, so their indexes plus ``carried_wh``
    continue the old ones and a bill can span a replacement. The old register's
    index is its highest, since misreads are too low.
    """
    latest = F.max(F.when(F.col("index_wh").isNotNull(), F.struct("received_at", "index_wh"))).alias("w")
    days = register.groupBy(F.trim("meter_ref").alias("meter_ref"), "read_date").agg(
        latest, F.max(F.when(F.col("reason") == F.lit("replacement"), F.col("read_date"))).alias("replaced_on")
    )
    by_day = Window.partitionBy("meter_ref").orderBy("read_date")
    has_index = F.col("w").isNotNull()
    registers = (
        days.withColumn("register_no", F.count("replaced_on").over(by_day))
        .groupBy("meter_ref", "register_no")
        .agg(
            F.max("replaced_on").alias("replaced_on"),
            F.min(F.when(has_index, F.struct("read_date", "w.index_wh"))).alias("first"),
            F.max(F.when(has_index, F.struct("w.index_wh", "read_date"))).alias("top"),
        )
    )
    by_register = Window.partitionBy("meter_ref").orderBy("register_no")
    return (
        registers.withColumn("old", F.lag("top").over(by_register))
        .withColumn("carried_wh", F.sum(F.coalesce("old.index_wh", F.lit(0))).over(by_register))
        .where(F.col("replaced_on").isNotNull())
        .select(
            "meter_ref", "replaced_on",
            F.col("old.read_date").alias("old_date"), F.col("old.index_wh").alias("old_index_wh"),
            F.col("first.read_date").alias("new_date"), F.col("first.index_wh").alias("new_index_wh"),
            "carried_wh",
        )
    )


def register_curve_reconcile(consumption: DataFrame, complete: DataFrame, days: DataFrame,
                             abs_tol_wh: float = 100.0, rel_tol: float = 0.02) -> DataFrame:
    """Register consumption of single days against the sum of the half-hour curve (``day_summary``).

    A day disagrees when the difference exceeds both ``abs_tol_wh`` and
    ``rel_tol`` of the register consumption.
    """
    reg = consumption.where((F.col("flag") == F.lit("ok")) & (F.col("days") == 1)).select(
        "meter_ref", F.col("read_date").alias("day"), F.col("consumption_wh").alias("register_wh")
    )
    curve = days.select("meter_ref", "day", F.col("half_hourly_wh").alias("curve_wh"))
    joined = reg.join(complete, ["meter_ref", "day"]).join(curve, ["meter_ref", "day"])
    diff = F.col("register_wh") - F.col("curve_wh")
    mismatch = (F.abs(diff) > F.lit(abs_tol_wh)) & (F.abs(diff) > F.lit(rel_tol) * F.abs(F.col("register_wh")))
    return joined.select("meter_ref", "day", "register_wh", "curve_wh", diff.alias("diff_wh"), mismatch.alias("mismatch"))
