"""Similar days, week forecasts, neighbours and the two-way layout on made-up series and on the small tables."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import similar_days as days
from roadpulse.operators.influence import best_lag, delayed_influence, neighbours
from roadpulse.operators.road_classes import class_forecast
from roadpulse.operators.week_forecast import forecast_weeks
from roadpulse.schemas import READINGS
from roadpulse.sources.layout import read_two_ways, write_two_ways
from tests.helpers import rows_of

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
SERIES = "sensor_id long, window_start timestamp, avg_cars_per_hour double"


def series_of(spark, values):
    """Hourly series from arrays by sensor; NaN leaves an hour out."""
    rows = [(s, START + timedelta(hours=h), float(v)) for s, hourly in values.items() for h, v in enumerate(hourly) if v == v]
    return spark.createDataFrame(rows, SERIES)


def test_index_finds_nearly_all_nearest_days(spark, monkeypatch):
    monkeypatch.setattr(days, "LEAF", 64)
    pick = np.random.default_rng(8)
    base = 500 + 300 * np.sin(np.arange(24) / 24 * 2 * np.pi + pick.random((12, 1)) * 6)
    values = {s: np.concatenate([base[pick.integers(12)] * pick.normal(1, 0.06, 24) for _ in range(40)]) for s in range(40)}
    values[90] = np.tile(base[0], 40)  # the same day again and again
    values[91] = np.tile(base[0] * 3, 40)
    values[92] = np.zeros(48)
    values[93] = np.full(30, 5.0)  # one full day only
    found = days.similar_days(series_of(spark, values)).toPandas()
    shapes = {(s, d): v[24 * d:24 * d + 24] / v[24 * d:24 * d + 24].mean()
              for s, v in values.items() for d in range(len(v) // 24) if v[24 * d:24 * d + 24].mean() > 0}
    keys, table = list(shapes), np.stack(list(shapes.values()))
    day = np.array([d for _, d in keys])
    least = [np.sqrt(((table[day < d] - shapes[s, d]) ** 2).sum(axis=1)).min() if d else np.inf for s, d in keys]
    number = {k: (d - START.date()).days for k, d in {**dict(enumerate(found.day)), **{-1 - i: m for i, m in enumerate(found.match_day)}}.items()}
    missed = 0
    want = dict(zip(keys, least))
    assert len(found) == sum(np.isfinite(least))
    for i, row in enumerate(found.itertuples()):
        own, match = (row.sensor_id, number[i]), (row.match_sensor_id, number[-1 - i])
        assert match[1] < own[1]
        assert row.distance == pytest.approx(np.sqrt(((shapes[own] - shapes[match]) ** 2).sum()), abs=1e-9)
        missed += row.distance > want[own] + 1e-6
    assert missed <= 0.1 * len(found)
    assert days.similar_days(spark.createDataFrame([], SERIES)).count() == 0


def test_week_forecast_follows_level_and_rhythm_and_beats_the_daily_profile(spark):
    pick = np.random.default_rng(3)
    hours = np.arange(24 * 7 * 10)
    rhythm = (1 + 0.6 * np.sin(hours / 24 * 2 * np.pi)) * np.where(hours // 24 % 7 >= 5, 0.5, 1.0)
    values = {s: 100 * s * rhythm * (1 + 0.0003 * hours) * pick.normal(1, 0.1, len(hours)) for s in range(1, 9)}
    for v in values.values():
        v[pick.random(len(v)) < 0.4] = np.nan
    series = series_of(spark, values)
    week = START + timedelta(weeks=8)
    found = forecast_weeks(series, [week]).toPandas()
    assert len(found) == 8 * 168 and np.isfinite(found.predicted).all() and (found.predicted >= 0).all()
    known = found.dropna()
    past = {(s, h): np.nanmean(v[:24 * 56][h::24]) for s, v in values.items() for h in range(24)}
    profile = [past[s, t.hour] for s, t in zip(known.sensor_id, known.window_start)]
    assert (known.predicted - known.actual).abs().mean() < 0.6 * np.abs(profile - known.actual).mean()
    changed = series.withColumn("avg_cars_per_hour", F.when(F.col("window_start") >= F.lit(week), 7.0).otherwise(F.col("avg_cars_per_hour")))
    again = forecast_weeks(changed, [week]).toPandas()
    order = ["sensor_id", "window_start"]
    assert (found.sort_values(order).predicted.to_numpy() == again.sort_values(order).predicted.to_numpy()).all()
    assert forecast_weeks(series.limit(0), [week]).count() == 0


def test_a_series_that_follows_another_has_its_delay(spark):
    a = np.random.default_rng(5).random(24 * 9) * 100
    stations = [(1, 50.0, 8.0), (2, 50.01, 8.0), (3, 51.0, 8.0), (4, None, 8.0), (5, 95.0, 8.0), (6, float("nan"), 8.0)]
    table = spark.createDataFrame(stations, "sensor_id long, latitude double, longitude double")
    values = {s: np.roll(a, 3) if s == 2 else a for s, *_ in stations}
    got = delayed_influence(series_of(spark, values), table).collect()
    assert [(r.sensor_a, r.sensor_b, r.lag_hours) for r in got] == [(1, 2, 3)]
    assert best_lag(np.zeros(99), a[:99], 0) is None and best_lag(a[:47], a[:47], 0) is None
    assert best_lag(a, a, 0)[::2] == (0, len(a))


def test_neighbours_at_poles_and_date_line_equal_all_pairs(spark):
    pick = random.Random(2)
    places = [(pick.choice([0.0, 89.99, -90.0, 52.0]) + pick.uniform(0, 0.05) * pick.choice([-1, 0]), pick.choice([180.0, -180.0, 13.0]) + 0.0)
              for _ in range(60)]
    places = [(max(lat, -90.0), lon + (0.02 if lon < 0 else -0.02) * pick.random()) for lat, lon in places]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "sensor_id long, latitude double, longitude double")

    def apart(a, b):
        (la, lo), (lb, lp) = np.radians(a), np.radians(b)
        return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lb - la) / 2) ** 2 + np.cos(la) * np.cos(lb) * np.sin((lp - lo) / 2) ** 2))

    want = {(i, j) for j, b in enumerate(places) for i, a in enumerate(places[:j]) if apart(a, b) <= 3}
    assert {(r.sensor_a, r.sensor_b) for r in neighbours(table, 3.0).collect()} == want and want


def test_two_way_layout_skips_most_files_for_both_filters(spark, data_root, tmp_path):
    readings = spark.read.parquet(f"{data_root}/sf0.1/readings.parquet").where("sensor_id IS NOT NULL AND measured_at IS NOT NULL")
    target = f"{tmp_path}/t"
    write_two_ways(readings.limit(10), target, files=2)
    write_two_ways(readings, target)
    table = read_two_ways(spark, target)
    assert table.count() == readings.count() and table.columns == READINGS.fieldNames()
    files = table.groupBy(F.input_file_name()).agg(F.min("sensor_id").alias("a"), F.max("sensor_id").alias("b"),
                                                   F.min("measured_at").alias("c"), F.max("measured_at").alias("d")).toPandas()
    sensors = [r[0] for r in table.select("sensor_id").distinct().collect()]
    first = np.datetime64("2025-03-01")
    span = [(first + d, first + d + 1) for d in range(92)]
    assert len(files) >= 64
    assert np.mean([((files.a <= s) & (files.b >= s)).mean() for s in sensors]) < 1 / 3
    assert np.mean([((files.c < end) & (files.d >= start)).mean() for start, end in span]) < 1 / 3


def test_two_way_layout_keeps_every_row(spark, data_root, tmp_path):
    rows = spark.read.parquet(f"{data_root}/odd/readings.parquet")
    write_two_ways(rows, f"{tmp_path}/t", files=5)
    assert rows_of(read_two_ways(spark, f"{tmp_path}/t")) == rows_of(rows.select(*READINGS.fieldNames()))
    write_two_ways(rows.limit(0), f"{tmp_path}/t")
    assert read_two_ways(spark, f"{tmp_path}/t").count() == 0


def test_class_forecast_uses_only_other_stations(spark):
    pick = random.Random(9)
    level = {"motorway": 900.0, "residential": 90.0}
    stations = [(i, pick.choice([*level, None]), pick.choice([1, 2, None])) for i in range(60)]
    readings = [(i, h, level.get(road, 400.0) * (1 + h / 24) * pick.uniform(0.9, 1.1), 10) for i, road, _ in stations if i % 6 for h in range(24) if h != i % 24]
    table = spark.createDataFrame(stations, "sensor_id long, road_class string, lanes long")

    def forecast(rows):
        profile = spark.createDataFrame(rows, "sensor_id long, hour_of_day int, avg_value double, readings long")
        return {(r.sensor_id, r.hour_of_day): (r.predicted, r.actual) for r in class_forecast(profile, table).collect()}

    found = forecast(readings)
    assert len(found) == 60 * 24 and {h for h in range(24) if found[0, h][1] is not None} == set()
    assert np.mean([abs(p - a) / a for (i, _), (p, a) in found.items() if a and stations[i][1]]) < 0.2
    changed = forecast([(i, h, 5.0 if i == 7 else v, n) for i, h, v, n in readings])
    assert [changed[7, h][0] for h in range(24)] == pytest.approx([found[7, h][0] for h in range(24)])
    assert len(forecast(readings[:23])) == 59 * 24
