"""Days on which a meter's use lastingly rose or fell against the other meters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlake.operators.series import daily_completeness, rank_within
from enerlake.settings import fresh_dir
from enerlake.sources.tables import materialize


def median_by(df: DataFrame, key: str, value: str, tie: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the middle two if even), by ranking: no group is gathered in one task."""
    ranked = rank_within(df.select(key, value, tie), [key], [F.col(value).asc(), F.col(tie).asc()])
    middle = F.col("rank").isin(F.floor((F.col("_key_rows") + 1) / 2), F.floor((F.col("_key_rows") + 2) / 2))
    return ranked.where(middle).groupBy(key).agg(F.avg(value).alias("median"))


def usage_changes(days: DataFrame, reference: Column | None = None, span: int = 28, min_days: int = 14,
                  min_ratio: float = 0.9, min_change: float = 0.2) -> DataFrame:
    """Lasting changes of use, from one row per meter and day (``day_summary``).

    A day's level is its mean half-hourly reading if at least ``min_ratio`` of them are present. Around each day, the
    mean level of the ``span`` days before is compared with that of the ``span`` days from it on; both need ``min_days`` levels.
    What all meters do, such as using more in winter, is no change: the median ratio of the meters that fulfil ``reference``
    (all by default) is taken off first. Of changes less than ``span`` days apart, only the largest counts.

    Returns (meter_ref, day, before_wh, after_wh, expected_wh, change), ``change`` being the share by which use rose or fell.
    Windows run over a meter's days.
    """
    by_day = Window.partitionBy("meter_ref").orderBy(F.unix_date("day"))
    before, after = by_day.rangeBetween(-span, -1), by_day.rangeBetween(0, span - 1)
    level = F.when(F.col("ratio") >= min_ratio, F.col("half_hourly_wh") / F.col("present"))
    levels = daily_completeness(days, "half_hourly_wh").select("meter_ref", "day", level.alias("level"))
    means = levels.select(
        "meter_ref", "day", F.avg("level").over(before).alias("before_wh"), F.avg("level").over(after).alias("after_wh"),
        F.count("level").over(before).alias("n_before"), F.count("level").over(after).alias("n_after"),
    )
    means = means.where((F.col("n_before") >= min_days) & (F.col("n_after") >= min_days)).drop("n_before", "n_after")
    means = materialize(means, fresh_dir(days.sparkSession, "usage-levels"))

    others = means.where("before_wh > 0").withColumn("ratio", F.col("after_wh") / F.col("before_wh"))
    trend = median_by(others if reference is None else others.where(reference), "day", "ratio", "meter_ref")
    changes = means.join(trend, "day", "left").withColumn("expected_wh", F.col("before_wh") * F.coalesce("median", F.lit(1.0)))
    changes = changes.withColumn("size", F.abs(F.col("after_wh") - F.col("expected_wh")))
    change = F.coalesce(F.try_divide(F.col("after_wh") - F.col("expected_wh"), F.greatest("after_wh", "expected_wh")), F.lit(0.0))
    nothing = F.lit(-1.0)
    largest = (F.col("size") > F.coalesce(F.max("size").over(by_day.rangeBetween(-span, -1)), nothing)) & (
        F.col("size") >= F.coalesce(F.max("size").over(by_day.rangeBetween(1, span)), nothing))
    found = changes.select("meter_ref", "day", "before_wh", "after_wh", "expected_wh", change.alias("change"), largest.alias("largest"))
    return found.where(F.col("largest") & (F.abs("change") >= min_change)).drop("largest")
