"""Sensor clustering by daily profile and next-hour forecasting."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from roadpulse.config import ensure_checkpoint_dir
from roadpulse.operators import clusters, forecast, levels, profiling, road_classes
from roadpulse.operators import similar_days as days
from roadpulse.operators import week_forecast
from roadpulse.operators import window_metrics as wm
from roadpulse.sources.tables import read_readings, read_table

CLUSTERS = 4
FORECAST_FROM = datetime(2025, 5, 18, tzinfo=timezone.utc)
#: The coming week, and before it the two weeks that show how good such forecasts are.
FORECAST_WEEKS = [FORECAST_FROM + timedelta(weeks=n) for n in range(3)]


def sensor_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors grouped into four clusters by the shape of their daily profile."""
    ensure_checkpoint_dir(spark)
    vectors = clusters.profile_vectors(profiling.daily_profile(read_readings(spark, tables_dir)))
    # Iterations rescan the vectors; cut their lineage back to the readings once.
    return clusters.kmeans(vectors.checkpoint(eager=True), CLUSTERS)


def next_hour_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of hourly means for the last two weeks, learned from the earlier windows."""
    ensure_checkpoint_dir(spark)
    hourly = wm.window_aggregates(read_readings(spark, tables_dir)) \
        .select("sensor_id", "window_start", "avg_cars_per_hour").checkpoint(eager=True)
    return forecast.next_hour_forecast(hourly, FORECAST_FROM)


def similar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sensor and day, the earlier day at any sensor whose traffic had the most similar shape."""
    return days.similar_days(levels.filled_hourly_series(wm.window_aggregates(read_readings(spark, tables_dir))))


def next_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of each sensor for the coming week and, as a proof, for the two weeks before."""
    ensure_checkpoint_dir(spark)
    hourly = wm.window_aggregates(read_readings(spark, tables_dir)) \
        .select("sensor_id", "window_start", "avg_cars_per_hour").checkpoint(eager=True)
    return week_forecast.forecast_weeks(hourly, FORECAST_WEEKS)


def road_class_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how well its daily profile fits its road class, and which class it fits best."""
    stations = read_table(spark, tables_dir, "stations", ["sensor_id", "road_class"])
    return road_classes.class_fit(profiling.daily_profile(read_readings(spark, tables_dir)), stations)


def road_class_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profile to expect at each station from other stations of its road class and lanes."""
    stations = read_table(spark, tables_dir, "stations", ["sensor_id", "road_class", "lanes"])
    return road_classes.class_forecast(profiling.daily_profile(read_readings(spark, tables_dir)), stations)
