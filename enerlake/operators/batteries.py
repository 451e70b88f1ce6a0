"""What a home battery would save a meter with off-peak prices.

The battery charges at off-peak readings and supplies the home at peak ones.
Every reading moves its charge by an amount that doesn't depend on the
charge, within the bounds empty and full. The end of a day therefore follows
from three numbers: where an empty and a full battery would have ended, and
the sum of the moves. Only these go through a meter's days in order; the
readings themselves stay spread by meter and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerlake.functions.localtime import local_date, local_time_of_day_minutes, month_start
from enerlake.operators.contracts import MAX_BROADCAST_SCHEDULE_ROWS, attach_contract, broadcast_if_small, in_windows, schedules
from enerlake.operators.costs import price_on, with_prices

CAPACITY_WH = 5000.0
#: Most energy drawn or given during one reading.
MOST_MOVED_WH = 1250.0
#: Share of the drawn energy that the battery keeps.
KEPT = 0.9


def battery_days(clean: DataFrame, versions: DataFrame, tariff_hours: DataFrame) -> DataFrame:
    """(meter_ref, day, moves): how each reading of a day under off-peak prices would move the charge, in order of time."""
    reading = F.struct("ts", local_time_of_day_minutes("ts").alias("minute"), F.col("value_wh").cast("double").alias("wh"))
    days = clean.where(F.col("channel") == "T").groupBy("meter_ref", local_date("ts").alias("day")).agg(F.collect_list(reading).alias("readings"))
    windows = broadcast_if_small(schedules(tariff_hours), MAX_BROADCAST_SCHEDULE_ROWS)
    move = lambda r: F.when(in_windows(F.col("windows"), r["minute"]), F.lit(KEPT * MOST_MOVED_WH)).otherwise(-F.least(F.lit(MOST_MOVED_WH), r["wh"]))
    return (
        attach_contract(days, versions).where(F.col("tariff") == "HPHC").join(windows, "offpeak_code", "left")
        .select("meter_ref", "day", F.transform(F.array_sort("readings"), move).alias("moves"))
    )


def _within(charge: Column) -> Column:
    return F.least(F.lit(CAPACITY_WH), F.greatest(F.lit(0.0), charge))


def opening_charges(days: DataFrame) -> DataFrame:
    """(meter_ref, day, charge) at the start of each day; a meter's first day starts empty."""
    end = lambda start: F.aggregate("moves", F.lit(start), lambda charge, move: _within(charge + move))
    ends = F.struct("day", end(0.0).alias("low"), end(CAPACITY_WH).alias("high"), F.aggregate("moves", F.lit(0.0), lambda a, m: a + m).alias("moved"))
    meters = days.select("meter_ref", ends.alias("d")).groupBy("meter_ref").agg(F.array_sort(F.collect_list("d")).alias("days"))
    start = F.struct(F.lit(0.0).alias("charge"), F.array().cast("array<double>").alias("opened"))
    opened = F.aggregate(
        "days", start,
        lambda a, d: F.struct(
            F.least(d["high"], F.greatest(d["low"], a["charge"] + d["moved"])).alias("charge"),
            F.concat(a["opened"], F.array(a["charge"])).alias("opened"),
        ),
        lambda a: a["opened"],
    )
    each = meters.select("meter_ref", F.explode(F.arrays_zip(F.col("days.day").alias("day"), opened.alias("charge"))).alias("o"))
    return each.select("meter_ref", "o.day", "o.charge")


def battery_savings(days: DataFrame, tariff_prices: DataFrame) -> DataFrame:
    """Energy drawn and given per meter and month, and what that saves, from a written table of ``battery_days``.

    Days without both prices don't count: the battery rests. A negative saving is a loss.
    """
    price = lambda period: price_on(F.lit("HPHC"), F.lit(period), F.col("day"))
    priced = with_prices(days, tariff_prices).select("*", price("peak").alias("peak"), price("offpeak").alias("offpeak")).drop("prices")
    priced = priced.where("peak IS NOT NULL AND offpeak IS NOT NULL")

    def pass_reading(a: Column, move: Column) -> Column:
        charge = _within(a["charge"] + move)
        return F.struct(
            charge.alias("charge"),
            (a["drawn"] + F.greatest(F.lit(0.0), charge - a["charge"]) / F.lit(KEPT)).alias("drawn"),
            (a["given"] + F.greatest(F.lit(0.0), a["charge"] - charge)).alias("given"),
        )

    start = F.struct(F.col("charge"), F.lit(0.0).alias("drawn"), F.lit(0.0).alias("given"))
    passed = priced.join(opening_charges(priced), ["meter_ref", "day"]).withColumn("b", F.aggregate("moves", start, pass_reading))
    saving = (F.col("b.given") * F.col("peak") - F.col("b.drawn") * F.col("offpeak")) / F.lit(1000.0)
    return passed.groupBy("meter_ref", month_start("day").alias("month")).agg(
        F.sum("b.drawn").alias("drawn_wh"), F.sum("b.given").alias("given_wh"), F.sum(saving).alias("saving_eur")
    )
