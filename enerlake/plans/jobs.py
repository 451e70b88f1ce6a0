"""Jobs over a folder of metering tables.

Every function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame. Nothing is collected: the caller writes or displays the result.
Jobs that build on each other (current readings, daily totals, complete
days, contracts) share the same operator functions, so Catalyst sees one
plan per job and prunes the columns each step needs down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enerlake.operators import batteries, clustering, consumption, contracts, costs, curve_forecast, curves, forecast, load_curves, quality, readings, register, series, weather
from enerlake.operators.outages import common_outages
from enerlake.settings import fresh_dir
from enerlake.sources.tables import materialize, read_table, spread_narrow_scan


def _reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_narrow_scan(read_table(spark, base_dir, "meter_reads"))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.clean_reads(_reads(spark, base_dir))


def _clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings written once to the work folder, for jobs with several branches."""
    return materialize(_clean(spark, base_dir), fresh_dir(spark, "clean-readings"))


def _day_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per meter and day, written once to the work folder, for jobs that read days in several branches."""
    return materialize(consumption.day_summary(_clean(spark, base_dir)), fresh_dir(spark, "meter-days"))


def _energy(days: DataFrame) -> DataFrame:
    return days.select("meter_ref", "day", "n", "total_wh")


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return contracts.meter_versions(read_table(spark, base_dir, "meters"))


def _with_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    return contracts.reads_with_contract(_clean(spark, base_dir), _versions(spark, base_dir))


def _contract_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    hours = read_table(spark, base_dir, "tariff_hours")
    minutes = contracts.minute_energy(_clean(spark, base_dir), hours)
    return contracts.contract_energy(minutes, _versions(spark, base_dir), hours)


def _curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.profile_curves_load(read_table(spark, base_dir, "profile_curves"))


def _degree_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.degree_days(weather.weather_clean(read_table(spark, base_dir, "weather_daily")))


# Deliveries -------------------------------------------------------------------

def typed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid delivered line once, typed, with its provenance."""
    return readings.load_typed(_reads(spark, base_dir))


def quarantined_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each invalid delivered line once, with the first check it fails."""
    return readings.quarantine(_reads(spark, base_dir))


def clean_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current valid reading per meter, channel and instant."""
    return _clean(spark, base_dir)


def delivery_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line, repeat, invalid and late counts per delivered file."""
    return quality.delivery_quality_report(_reads(spark, base_dir))


# Energy reports ---------------------------------------------------------------

def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and energy per meter and local day."""
    return consumption.daily_energy(_clean(spark, base_dir))


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, energy and days with data per meter and local month."""
    return consumption.monthly_energy(_clean(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reading per meter and local hour of day."""
    return consumption.hourly_profile(_clean(spark, base_dir))


def hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per meter channel and clock hour."""
    return consumption.hourly_totals(_clean(spark, base_dir))


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hour load shape per meter for weekdays, Saturdays and Sundays."""
    return consumption.weekday_profile(_clean(spark, base_dir))


def phase_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per phase of three-phase loggers and its spread."""
    return consumption.phase_imbalance_daily(_clean(spark, base_dir))


def meter_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest reading per meter channel, when it first occurred, mean / peak."""
    return consumption.meter_peak(_clean(spark, base_dir))


def night_baseload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and minimum night reading per meter and month."""
    return consumption.baseload_monthly(_clean(spark, base_dir))


def distinct_meters_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and approximate distinct meters per local day."""
    return consumption.distinct_meters_daily(_clean(spark, base_dir))


# Time series ------------------------------------------------------------------

def reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of more than 24 hours without a reading, per meter channel."""
    return series.reading_gaps(_clean(spark, base_dir))


def completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected and present half-hour readings per meter and local day."""
    return series.daily_completeness(_day_table(spark, base_dir))


def gap_filled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete 30-minute series per meter, missing slots interpolated."""
    return series.gap_fill_linear(_clean_table(spark, base_dir))


def rolling_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day rolling mean of daily energy."""
    return series.rolling_mean_7d(consumption.daily_energy(_clean(spark, base_dir)))


def duration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each half-hourly meter's readings ranked from highest to lowest."""
    return series.load_duration_curve(_clean_table(spark, base_dir))


def daily_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete meter days far from the meter's median day (robust z-score)."""
    days = _day_table(spark, base_dir)
    return weather.daily_anomalies(_energy(days), series.complete_days(days))


# Contracts --------------------------------------------------------------------

def contract_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean contract versions, one per meter and start date."""
    return _versions(spark, base_dir)


def readings_with_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings with the contract version in force on their local day."""
    return _with_contract(spark, base_dir)


def tariff_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Off-peak and peak energy per meter and local day."""
    return contracts.tariff_split_daily(_contract_energy(spark, base_dir))


def daily_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy and its cost per meter, local day and price period."""
    return costs.daily_cost(_contract_energy(spark, base_dir), read_table(spark, base_dir, "tariff_prices"))


def tariff_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each meter's energy would have cost under every tariff and off-peak schedule."""
    hours, prices = read_table(spark, base_dir, "tariff_hours"), read_table(spark, base_dir, "tariff_prices")
    return costs.tariff_comparison(_contract_energy(spark, base_dir), hours, prices)


def battery_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a home battery would save each meter with off-peak prices, per month."""
    days = batteries.battery_days(_clean(spark, base_dir), _versions(spark, base_dir), read_table(spark, base_dir, "tariff_hours"))
    days = materialize(days, fresh_dir(spark, "battery-days"))
    return batteries.battery_savings(days, read_table(spark, base_dir, "tariff_prices"))


def power_exceedance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hours per meter and month above the subscribed power."""
    return contracts.power_exceedance(_with_contract(spark, base_dir))


def top_consumers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten registered meters with the most energy per profile class."""
    return contracts.top_consumers(_clean(spark, base_dir), _versions(spark, base_dir))


def value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of half-hour readings per profile."""
    return contracts.value_quantiles(_with_contract(spark, base_dir))


def rebuilt_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hour mean load per profile and band rebuilt from meters."""
    return contracts.profile_rebuild(_with_contract(spark, base_dir))


def profile_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each meter's half-hour load shape from its class's published curve."""
    return contracts.profile_deviation(_clean(spark, base_dir), _versions(spark, base_dir), _curves(spark, base_dir))


def meter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every meter seen in readings or the register, with its data span."""
    return contracts.meter_coverage(_clean(spark, base_dir), _versions(spark, base_dir))


# Weather ----------------------------------------------------------------------

def clean_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """One trusted temperature record per station and day."""
    return weather.weather_clean(read_table(spark, base_dir, "weather_daily"))


def degree_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heating and cooling degree days per station and day."""
    return _degree_days(spark, base_dir)


def meter_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy next to its station's temperature and degree days."""
    days = _day_table(spark, base_dir)
    return weather.meter_weather_daily(
        _energy(days), _versions(spark, base_dir), _degree_days(spark, base_dir)
    )


def thermosensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy increase per heating degree day, per meter."""
    days = _day_table(spark, base_dir)
    mw = weather.meter_weather_daily(
        _energy(days), _versions(spark, base_dir), _degree_days(spark, base_dir)
    )
    return weather.thermosensitivity(mw, series.complete_days(days))


# Registers --------------------------------------------------------------------

def clean_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current index per meter and day."""
    return register.register_clean(read_table(spark, base_dir, "register_reads"))


def register_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumption between consecutive register reads, flagged."""
    return register.register_consumption(clean_register(spark, base_dir))


def register_replacements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter replacements with the index carried over."""
    return register.register_replacements(read_table(spark, base_dir, "register_reads"))


def register_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily register consumption against the half-hour curve."""
    days = _day_table(spark, base_dir)
    return register.register_curve_reconcile(
        register_consumption(spark, base_dir), series.complete_days(days), days
    )


# Published curves -------------------------------------------------------------

def typed_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published aggregate curves as a typed table."""
    return _curves(spark, base_dir)


def curve_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published curve rows failing a completeness or consistency check."""
    return curves.curve_validation(_curves(spark, base_dir))


def curve_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per published curve, in total and per metering point."""
    return curves.daily_energy(_curves(spark, base_dir))


def curve_peak_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day of highest energy per published curve and month."""
    return curves.peak_day_per_month(curves.daily_energy(_curves(spark, base_dir)))


def curve_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly published energy with area and profile subtotals."""
    return curves.area_energy_rollup(curves.daily_energy(_curves(spark, base_dir)))


def register_load_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hourly load estimated from register indexes and published curves."""
    periods = load_curves.index_periods(clean_register(spark, base_dir), register_replacements(spark, base_dir))
    return load_curves.register_load_curves(periods, _versions(spark, base_dir), _curves(spark, base_dir))


# Models -----------------------------------------------------------------------

def shape_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete meter days clustered by the shape of their load curve (k = 4)."""
    return clustering.load_shape_clusters(_clean_table(spark, base_dir))


def curve_forecast_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hourly forecast of every published curve for the coming week, with a test on its last known week."""
    return curve_forecast.forecast_curves(_curves(spark, base_dir))


def next_day_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter's energy forecast for the day after its last complete day; every meter with readings has one."""
    days = _day_table(spark, base_dir)
    versions = _versions(spark, base_dir)
    dd = _degree_days(spark, base_dir)
    daily = _energy(days).select("meter_ref", "day", "total_wh")
    known = weather.meter_weather_daily(daily, versions, dd).select("meter_ref", "day", "hdd")
    mw = daily.join(known, ["meter_ref", "day"], "left")
    return forecast.forecast_next_day(mw, series.complete_days(days), versions, dd)


# Comparisons between meters -----------------------------------------------------

def outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times at which many meters around one station fell silent together."""
    stations = contracts.latest_versions(_versions(spark, base_dir)).select("meter_ref", "station_id")
    return common_outages(_clean(spark, base_dir), stations)
