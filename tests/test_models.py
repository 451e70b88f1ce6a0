"""Load-shape clusters against a brute-force k-means; forecast on held-out days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from enerlake.operators import clustering, consumption, forecast, series, weather
from enerlake.plans import jobs
from tests.conftest import data_dir


def _brute_force(x: np.ndarray, k: int = 4, max_iter: int = 50):
    centres = x[:k].copy()
    assign = None
    for _ in range(max_iter):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), np.sqrt(d.min(axis=1)), d


def test_clusters_match_brute_force(spark):
    clean = jobs._clean(spark, data_dir("sf0.01"))
    shapes = clustering.day_shapes(clean).orderBy("meter_ref", "day").toPandas()
    x = np.stack(shapes["shape"].map(np.asarray).to_list())
    assert np.allclose(x.sum(axis=1), 1.0)
    want, want_dist, d = _brute_force(x)
    got = clustering.load_shape_clusters(clean).toPandas()
    merged = shapes[["meter_ref", "day"]].assign(want=want, want_dist=want_dist).merge(got, on=["meter_ref", "day"])
    assert len(merged) == len(shapes) == len(got)
    rows = np.arange(len(d))
    order = {(m, dd): i for i, (m, dd) in enumerate(zip(shapes["meter_ref"], shapes["day"]))}
    idx = np.array([order[(m, dd)] for m, dd in zip(merged["meter_ref"], merged["day"])])
    differ = merged["want"].to_numpy() != merged["cluster"].to_numpy()
    # a different cluster is allowed only for near-ties
    gaps = np.abs(d[idx, merged["cluster"].to_numpy()] - d[idx, merged["want"].to_numpy()])
    assert (gaps[differ] < 1e-9).all()
    assert np.allclose(merged["distance"], merged["want_dist"], atol=1e-9)
    assert rows.size > 0


def test_forecast_beats_calendar_only_baseline_on_held_out_days(spark):
    base = data_dir("sf0.1")
    clean = jobs._clean(spark, base)
    versions = jobs._versions(spark, base)
    dd = jobs._degree_days(spark, base)
    mw = weather.meter_weather_daily(consumption.daily_energy(clean), versions, dd)
    complete = series.complete_days(consumption.day_summary(clean))
    days = mw.join(complete, ["meter_ref", "day"])
    held_out = days.groupBy("meter_ref").agg(F.max("day").alias("forecast_day"))
    fc = forecast.forecast_next_day(mw, complete, versions, dd, targets=held_out)
    actual = days.select("meter_ref", F.col("day").alias("forecast_day"), "total_wh")
    scored = fc.join(actual, ["meter_ref", "forecast_day"]).where(F.col("total_wh") > 0)
    err = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast_wh") - F.col("total_wh")) / F.col("total_wh")).alias("mape"),
        F.avg(F.abs(F.col("baseline_wh") - F.col("total_wh")) / F.col("total_wh")).alias("mape_base"),
    ).first()
    assert err["n"] > 20
    assert err["mape"] < 0.2
    assert err["mape"] <= err["mape_base"]


def test_forecast_covers_every_meter_with_history(spark):
    base = data_dir("sf0.01")
    fc = jobs.next_day_forecast(spark, base)
    assert fc.where(F.col("forecast_wh").isNull() | (F.col("forecast_wh") < 0)).count() == 0
    assert fc.count() == fc.select("meter_ref").distinct().count()
    assert fc.count() == jobs.clean_readings(spark, base).select("meter_ref").distinct().count()
