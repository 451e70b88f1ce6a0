"""What energy costs: daily costs, other tariffs compared, and monthly bills.

A reading under tariff ``HPHC`` belongs to the price period ``offpeak`` or
``peak`` of its contract's schedule, any other to ``base``. Price ranges
overlap, as a newer price doesn't always close the older one: of those that
cover a day, the one that started last is in force. A day may have no price.

All jobs start from energy per meter, day and part of the day (``contract_energy``).
The price list is short: it is gathered into one array and handed to the
tasks as a constant, so pricing needs no shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlake.functions.localtime import local_date, month_start
from enerlake.functions.values import EXACT_TYPE
from enerlake.operators.contracts import contract_energy, in_windows, minute_energy, schedules
from enerlake.operators.readings import validate_lines

# Longest table handed to the tasks as one array; price and schedule lists have a few rows per year.
MAX_LIST_ROWS = 10_000

BILL_COLUMNS = ["run_day", "meter_ref", "month", "energy_wh", "total_eur", "previous_eur", "billed_eur", "unpriced_wh"]

# Exact type of money: sums don't depend on the order of rows.
MONEY_TYPE = "decimal(38,12)"


def with_list(df: DataFrame, name: str, table: DataFrame) -> DataFrame:
    """``df`` with all rows of a short reference table as one constant array of structs in column ``name``."""
    if table.limit(MAX_LIST_ROWS + 1).count() > MAX_LIST_ROWS:
        raise ValueError(f"a price or schedule list has over {MAX_LIST_ROWS} rows")
    return df.withColumn(name, table.agg(F.collect_list(F.struct(*table.columns))).scalar())


def with_prices(df: DataFrame, tariff_prices: DataFrame) -> DataFrame:
    return with_list(df, "prices", tariff_prices.select("tariff", "period", "valid_from", "valid_to", "eur_per_kwh"))


def price_steps(tariff_prices: DataFrame) -> Column:
    """All days on which a price starts or ceases to apply, as one constant array; between two of them prices stay the same."""
    ends = tariff_prices.select(F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("d"))
    return ends.agg(F.collect_set("d").alias("steps")).scalar()


def price_on(tariff: Column, period: Column, day: Column) -> Column:
    """Price of one kWh in force on a day, or null, on rows made by ``with_prices``."""
    covering = F.filter(
        "prices",
        lambda p: (p["tariff"] == tariff) & (p["period"] == period) & (p["valid_from"] <= day)
        & (p["valid_to"].isNull() | (day <= p["valid_to"])),
    )
    latest = F.array_max(F.transform(covering, lambda p: F.struct(p["valid_from"], p["eur_per_kwh"].alias("eur"))))
    return latest["eur"]


def _period() -> Column:
    return F.when(~F.col("tariff").eqNullSafe("HPHC"), F.lit("base")).when(F.col("offpeak"), F.lit("offpeak")).otherwise(F.lit("peak"))


def _cost(wh: Column, eur_per_kwh: Column) -> Column:
    return wh.cast("double") / F.lit(1000.0) * eur_per_kwh


def daily_cost(energy: DataFrame, tariff_prices: DataFrame) -> DataFrame:
    """Energy, price and cost per meter, local day and price period; both null where no price applies."""
    daily = energy.groupBy("meter_ref", "day", _period().alias("period"), "tariff").agg(F.sum("wh").cast("double").alias("energy_wh"))
    price = price_on(F.col("tariff"), F.col("period"), F.col("day"))
    priced = with_prices(daily, tariff_prices).withColumn("eur_per_kwh", price).drop("prices")
    return priced.withColumn("cost_eur", _cost(F.col("energy_wh"), F.col("eur_per_kwh")))


def tariff_comparison(energy: DataFrame, tariff_hours: DataFrame, tariff_prices: DataFrame) -> DataFrame:
    """Cost of each meter's energy under every option: ``BASE``, and ``HPHC`` with each off-peak schedule.

    Only days with all three prices count. ``actual_eur`` is the cost under
    the meter's own contracts on these days, null if part of it has no price.

    Prices change a few times a year, so energy is first summed per meter, part of the day and time without a price
    change. Only these few rows per meter are priced, on the first ``day`` of that time, under every option.
    """
    def option(tariff: str, code: Column, windows: Column) -> Column:
        return F.struct(F.lit(tariff).alias("tariff"), code.alias("offpeak_code"), windows.alias("windows"))

    base = option("BASE", F.lit(None).cast("string"), F.array().cast("array<struct<s:int,e:int>>"))
    options = F.concat(F.array(base), F.transform("schedules", lambda s: option("HPHC", s["offpeak_code"], s["windows"])))

    def price(tariff: str, period: str) -> Column:
        return price_on(F.lit(tariff), F.lit(period), F.col("day"))

    since = energy.withColumn("steps", price_steps(tariff_prices)).withColumn("since", F.array_max(F.filter("steps", lambda d: d <= F.col("day"))))
    summed = since.groupBy("meter_ref", F.col("since").alias("day"), "minute", "tariff", _period().alias("period")).agg(F.sum("wh").alias("wh"))
    priced = with_prices(summed, tariff_prices).select(
        "meter_ref", "minute", "wh", price("BASE", "base").alias("base"), price("HPHC", "peak").alias("peak"),
        price("HPHC", "offpeak").alias("offpeak"), price_on(F.col("tariff"), F.col("period"), F.col("day")).alias("own"),
    )
    each = with_list(priced, "schedules", schedules(tariff_hours)).select("*", F.explode(options).alias("o")).select("*", "o.*")
    rate = (
        F.when(F.col("tariff") == F.lit("BASE"), F.col("base"))
        .when(in_windows(F.col("windows"), F.col("minute")), F.col("offpeak"))
        .otherwise(F.col("peak"))
    )
    counts = F.col("base").isNotNull() & F.col("peak").isNotNull() & F.col("offpeak").isNotNull()
    total = lambda eur: F.sum(F.when(counts, _cost(F.col("wh"), eur).cast(MONEY_TYPE))).cast("double")
    n = F.count(F.when(counts, 1))
    # Days without all prices go by the counted rows: a filter on the prices would reach the scan and price every line.
    return each.groupBy("meter_ref", "tariff", "offpeak_code").agg(
        F.sum(F.when(counts, F.col("wh"))).cast("double").alias("energy_wh"),
        total(rate).alias("cost_eur"),
        F.when(F.count(F.when(counts, F.col("own"))) == n, total(F.col("own"))).alias("actual_eur"),
        n.alias("n"),
    ).where("n > 0").drop("n")


def reading_changes(lines: DataFrame) -> DataFrame:
    """How each billing run's knowledge of a reading differs from the run before.

    A run on the first of a month knows the lines received before it. The
    latest line received since the run before is then the current reading,
    so (meter_ref, channel, ts, run_day) has at most one change: ``value_wh``
    is the new value less the one known until then.
    """
    run_day = F.add_months(month_start(local_date("received_at")), 1)
    valid = F.when(F.col("reason").isNull(), F.struct("received_at", "read_id", "value_wh"))
    known = (
        validate_lines(lines).groupBy("meter_ref", "channel", "ts", run_day.alias("run_day"))
        .agg(F.max(valid).alias("w")).where(F.col("w").isNotNull())
    )
    before = F.lag(F.col("w.value_wh").cast(EXACT_TYPE)).over(Window.partitionBy("meter_ref", "channel", "ts").orderBy("run_day"))
    change = F.col("w.value_wh").cast(EXACT_TYPE) - F.coalesce(before, F.lit(0))
    return known.select("meter_ref", "ts", "run_day", change.alias("value_wh"))


def billed_changes(lines: DataFrame, versions: DataFrame, tariff_hours: DataFrame, tariff_prices: DataFrame) -> DataFrame:
    """Change of energy, of its cost and of the energy without a price, per billing run, meter and month."""
    minutes = minute_energy(reading_changes(lines), tariff_hours, "run_day")
    price = price_on(F.col("tariff"), _period(), F.col("day"))
    energy = contract_energy(minutes, versions, tariff_hours)
    daily = energy.groupBy("run_day", "meter_ref", "day", "tariff", "offpeak").agg(F.sum("wh").alias("wh"))
    daily = with_prices(daily, tariff_prices).withColumn("price", price)
    return daily.groupBy("run_day", "meter_ref", month_start("day").alias("month")).agg(
        F.sum("wh").alias("wh"),
        F.coalesce(F.sum(_cost(F.col("wh"), F.col("price")).cast(MONEY_TYPE)), F.lit(0)).alias("eur"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("wh"))), F.lit(0)).alias("unpriced"),
    )


def bills(changes: DataFrame, billed: DataFrame | None = None, after: date | None = None) -> DataFrame:
    """Bills from ``billed_changes``: the month's total as known at the run, less what was billed before.

    With ``billed``, an earlier table of bills, only the runs later than ``after`` are made, and what was
    billed before comes from that table, so nothing is billed twice even if prices have changed since.
    The windows run over the bills of one meter and month: one for each run that learned of new readings.
    """
    runs = Window.partitionBy("meter_ref", "month").orderBy("run_day")
    upto = lambda c: F.sum(c).over(runs.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    totals = changes.select(
        "run_day", "meter_ref", "month", upto("wh").alias("energy_wh"), upto("eur").alias("total_eur"), upto("unpriced").alias("unpriced_wh")
    )
    if billed is not None:
        totals = totals.where(F.col("run_day") > F.lit(after)).unionByName(billed.select(*totals.columns))
    made = totals.withColumn("previous_eur", F.coalesce(F.lag("total_eur").over(runs), F.lit(0.0)))
    if billed is not None:
        made = made.where(F.col("run_day") > F.lit(after))
    return made.select(*BILL_COLUMNS[:-2], (F.col("total_eur") - F.col("previous_eur")).alias("billed_eur"), "unpriced_wh")
