"""Usage changes and twins against plain Python on small tables that the tests make up."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from statistics import mean, median

import pytest

from enerlake.operators.twins import meter_twins
from enerlake.operators.usage_changes import usage_changes

DAYS = "meter_ref string, day date, present long, half_hourly_wh double"
READS = "meter_ref string, channel string, ts timestamp, value_wh double"


def plain_changes(levels: dict[str, dict[int, float]]) -> dict[tuple[str, int], tuple[float, ...]]:
    means = {}
    for meter, level in levels.items():
        for d in range(min(level), max(level) + 1):
            before, after = ([level[i] for i in days if i in level] for days in (range(d - 28, d), range(d, d + 28)))
            if len(before) >= 14 and len(after) >= 14:
                means[meter, d] = mean(before), mean(after)
    ratios = {}
    for (meter, d), (b, a) in means.items():
        if b > 0:
            ratios.setdefault(d, []).append(a / b)
    full = {k: (b, a, b * median(ratios.get(k[1], [1]))) for k, (b, a) in means.items()}
    size = {k: abs(a - e) for k, (_, a, e) in full.items()}
    return {
        (m, d): (b, a, e, (a - e) / max(a, e)) for (m, d), (b, a, e) in full.items()
        if max(a, e) > 0 and abs(a - e) / max(a, e) >= 0.2
        and all(size[m, d] > size.get((m, i), -1) for i in range(d - 28, d)) and all(size[m, d] >= size.get((m, i), -1) for i in range(d + 1, d + 29))
    }


def test_lasting_changes_are_found(spark):
    """Six meters use more and more together; one halves its use, one doubles it for good, one is off, one has gaps."""
    dice, start = random.Random(3), date(2024, 4, 2)
    levels = {}
    for m in range(6):
        own = {d: 48 * dice.randint(90, 110) * (1 + d / 200) for d in range(150) if m != 5 or d % 5}
        levels[f"m{m}"] = {d: v * (0.5 if m == 1 and d >= 70 else 2 if m == 2 and d >= 90 else 0 if m == 3 else 1) / 48 for d, v in own.items()}
    rows = [(m, start + timedelta(d), 48, 48 * v) for m, level in levels.items() for d, v in level.items()]
    rows += [("m5", start + timedelta(d), 20, 1e6) for d in range(5, 150, 5)]  # days with too few readings
    got = {(r["meter_ref"], (r["day"] - start).days): tuple(r)[2:] for r in usage_changes(spark.createDataFrame(rows, DAYS)).collect()}
    expected = plain_changes(levels)
    assert {k[0] for k in expected} == {"m1", "m2"}
    assert got.keys() == expected.keys() and {("m1", 70), ("m2", 90)} <= got.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)
    assert usage_changes(spark.createDataFrame([], DAYS)).count() == 0


def test_twins_are_found_wherever_they_agree(spark):
    """Copies that share two days, a year, or all but every twelfth reading; strangers and idle meters."""
    dice, start = random.Random(6), datetime(2024, 1, 1, tzinfo=timezone.utc)
    series = {f"a{m}": {i: float(dice.randint(0, 300)) for i in range(2000)} for m in range(4)}
    series["two_days"] = {i + 1900: series["a0"][i + 1900] if i < 100 else 1.0 * i for i in range(1500)}
    series["copy"] = dict(series["a1"])
    series["altered"] = {i: v + (i % 12 == 0) for i, v in series["a2"].items()}
    series["too_different"] = {i: v + (i % 8 == 0) for i, v in series["a3"].items()}
    series["off"] = {i: 0.0 for i in range(2000)}
    series["off_too"] = {i: 0.0 for i in range(2000)}
    expected = set()
    for a in series:
        for b in series:
            both = [(series[a][i], series[b][i]) for i in series[a].keys() & series[b].keys() if series[a][i] or series[b][i]]
            equal = sum(abs(x - y) < 0.001 for x, y in both)
            if a < b and len(both) >= 48 and equal >= 0.9 * len(both):
                expected.add((a, b, len(both), equal))
    assert {x[:2] for x in expected} == {("a0", "two_days"), ("a1", "copy"), ("a2", "altered")}
    rows = [(m, "T", start + timedelta(minutes=30 * i), v) for m, values in series.items() for i, v in values.items()]
    assert {tuple(r) for r in meter_twins(spark.createDataFrame(rows, READS)).collect()} == expected
