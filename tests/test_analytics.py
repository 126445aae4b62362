"""Approximate aggregates, audit-log analyses, dashboard order, clustering and forecasting."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import audit_log, clusters, profiling
from roadpulse.operators import window_metrics as wm
from roadpulse.plans import model_queries, reading_queries, stored_queries
from roadpulse.schemas import AUDIT_LOG

UTC = timezone.utc


def _readings(spark, data_root, scale="odd"):
    return spark.read.parquet(f"{data_root}/{scale}/readings.parquet")


def test_quantiles_are_window_values_within_rank_tolerance(spark, data_root):
    r = _readings(spark, data_root, "sf0.001")
    got = profiling.approx_hourly_quantiles(r).collect()
    valid = r.where("sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value >= 0 AND value < double('inf')") \
        .withColumn("ws", F.window("measured_at", "1 hour").start)
    values = {}
    for row in valid.select("sensor_id", "ws", "value").collect():
        values.setdefault((row.sensor_id, row.ws), []).append(row.value)
    for row in got:
        vs = sorted(values[(row.sensor_id, row.window_start)])
        n = len(vs)
        assert row.records_count == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= math.ceil(0.01 * n) + 1


def test_distinct_sensors_estimate_within_tolerance(spark, data_root):
    r = _readings(spark, data_root)
    est = {row.day: row.active_sensors for row in profiling.approx_distinct_sensors(r).collect()}
    exact = profiling.filter_valid(r).groupBy(F.to_date("measured_at").alias("day")) \
        .agg(F.count_distinct("sensor_id").alias("n")).collect()
    for row in exact:
        assert abs(est[row.day] - row.n) <= max(1, 0.05 * row.n)


def test_frequent_sensors_include_every_hot_key(spark, data_root):
    got = {r.sensor_id: r.share_estimate for r in reading_queries.approx_frequent_sensors(spark, f"{data_root}/odd").collect()}
    r = _readings(spark, data_root).where("sensor_id IS NOT NULL")
    n = r.count()
    for row in r.groupBy("sensor_id").count().collect():
        share = row["count"] / n
        if share >= 0.05:
            assert abs(got[row.sensor_id] - share) <= 0.01
        if share < 0.04:
            assert row.sensor_id not in got


def test_series_are_ordered_by_time_then_metric(spark, data_root):
    rows = stored_queries.slope_series(spark, f"{data_root}/sf0.01").collect()
    keys = [(r.time, r.metric) for r in rows]
    assert keys == sorted(keys) and all(r.metric in ("sensor_3", "sensor_4", "sensor_5") for r in rows)
    dist = stored_queries.trend_distribution(spark, f"{data_root}/sf0.01").collect()
    assert [r.windows_count for r in dist] == sorted((r.windows_count for r in dist), reverse=True)
    total = stored_queries.window_count(spark, f"{data_root}/sf0.01").first().windows_count
    assert total == sum(r.windows_count for r in dist)


# Made-up audit entries: duplicates, ties at one second and every detail shape.
LOG = [
    ("source_data_quality", "failed", "total_rows=5, negative_values=1, null_timestamps=0", "2025-01-01 00:00:00"),
    ("source_data_quality", "failed", "total_rows=5, negative_values=1, null_timestamps=0", "2025-01-01 00:00:00"),
    ("source_data_quality", "failed", "total_rows=5, negative_values=1, null_timestamps=0", "2025-01-01 00:01:00"),
    ("source_data_quality", "success", "total_rows=5, negative_values=0, null_timestamps=0", "2025-01-01 00:01:00"),
    ("source_data_quality", "success", "total_rows=6, negative_values=0, null_timestamps=0", "2025-01-02 00:00:00"),
    ("source_data_quality", "failed", "total_rows=7,negative_values=2 , null_timestamps=1", "2025-01-03 00:00:00"),
    ("source_data_exists", "failed", "measurements_history is empty", "2025-01-01 00:00:00"),
    ("spark_results_written", "success", "aggregates=3, regression_rows=2", "2025-01-01 00:00:00"),
]


def _log(spark):
    rows = [(a, b, c, datetime.fromisoformat(d).replace(tzinfo=UTC)) for a, b, c, d in LOG]
    return spark.createDataFrame(rows, AUDIT_LOG)


def test_check_log_summary_and_streaks(spark):
    s = {r.check_name: r for r in audit_log.check_log_summary(_log(spark)).collect()}
    q = s["source_data_quality"]
    assert (q.attempts, q.failures, q.last_status) == (5, 3, "failed")
    streaks = sorted((r.streak_start.day, r.streak_start.minute, r.failures)
                     for r in audit_log.check_failure_streaks(_log(spark)).collect()
                     if r.check_name == "source_data_quality")
    # failed first at equal times: [00:00 f, 00:01 f, 00:01 s, day2 s, day3 f]
    assert streaks == [(1, 0, 2), (3, 0, 1)]


def test_parse_check_details(spark):
    rows = audit_log.parse_check_details(_log(spark)).collect()
    assert len(rows) == 7  # identical entries count once
    out = {(r.checked_at.day, r.check_name): r for r in rows}
    r = out[(3, "source_data_quality")]
    assert (r.total_rows, r.negative_values, r.null_timestamps, r.rows_count) == (7, 2, 1, None)
    e = out[(1, "source_data_exists")]
    assert all(getattr(e, c) is None for c in audit_log.DETAIL_FIELDS)
    w = out[(1, "spark_results_written")]
    assert (w.aggregates, w.regression_rows) == (3, 2)


def test_kmeans_reaches_a_fixed_point(spark, data_root):
    out = model_queries.sensor_profile_clusters(spark, f"{data_root}/sf0.01").collect()
    vectors = {r.sensor_id: np.array(r.v) for r in clusters.profile_vectors(
        profiling.daily_profile(_readings(spark, data_root, "sf0.01"))).collect()}
    assert {r.sensor_id for r in out} == set(vectors)
    k = len({r.cluster for r in out})
    assert k == min(4, len(vectors)) and {r.cluster for r in out} == set(range(k))
    cents = {c: np.mean([vectors[r.sensor_id] for r in out if r.cluster == c], axis=0) for c in range(k)}
    for r in out:
        d = {c: np.linalg.norm(vectors[r.sensor_id] - cents[c]) for c in cents}
        assert d[r.cluster] <= min(d.values()) + 1e-9
        assert r.distance == pytest.approx(d[r.cluster], abs=1e-9)


def test_forecast_beats_or_ties_profile_baseline(spark, data_root):
    d = f"{data_root}/sf0.01"
    pred = model_queries.next_hour_forecast(spark, d).toPandas()
    hourly = wm.window_aggregates(_readings(spark, data_root, "sf0.01")).toPandas()
    split = model_queries.FORECAST_FROM.replace(tzinfo=None)
    train = hourly[hourly.window_start < split].copy()
    train["hod"] = train.window_start.dt.hour
    by_hour = train.groupby(["sensor_id", "hod"]).avg_cars_per_hour.mean()
    by_sensor = train.groupby("sensor_id").avg_cars_per_hour.mean()
    overall = train.avg_cars_per_hour.mean()

    def base(row):
        key = (row.sensor_id, row.window_start.hour)
        if key in by_hour.index:
            return by_hour[key]
        return by_sensor.get(row.sensor_id, overall)

    test = hourly[hourly.window_start >= split]
    assert len(pred) == len(test)
    baseline_mae = np.mean([abs(base(r) - r.avg_cars_per_hour) for r in test.itertuples()])
    mae = np.mean(np.abs(pred.predicted - pred.actual))
    assert mae <= baseline_mae + 1e-9
