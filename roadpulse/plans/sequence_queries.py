"""Sequence and trend analyses of the readings and of their hourly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import fit_quality, influence, levels, overlaps, profiling, sequences, trends
from roadpulse.operators import window_metrics as wm
from roadpulse.operators.measurements import filter_valid
from roadpulse.sources.tables import read_readings, read_table

GAP_SECONDS = 600
SESSION_GAP_SECONDS = 300
MIN_OUTAGE_READINGS = 3


def _hourly_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wm.local_regression(read_readings(spark, tables_dir))


def _hourly_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wm.window_aggregates(read_readings(spark, tables_dir))


def gap_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences over ten minutes between a sensor's consecutive valid readings."""
    return sequences.reporting_gaps(filter_valid(read_readings(spark, tables_dir)), GAP_SECONDS)


def session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting sessions split by silences of five minutes or more."""
    return sequences.sessions(filter_valid(read_readings(spark, tables_dir)), SESSION_GAP_SECONDS)


def outage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least three consecutive zero readings (detector outages)."""
    valid = sequences.bucket_by_time(filter_valid(read_readings(spark, tables_dir, with_arrival=True)))
    latest = profiling.latest_per_instant(valid, extra_keys=["_b"])
    return sequences.zero_runs(latest, MIN_OUTAGE_READINGS)


def simultaneous_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times at which several sensors were out at once, with these sensors: network faults rather than single defects."""
    return overlaps.simultaneous_groups(outage_periods(spark, tables_dir))


def trend_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hourly trend labels change from one hour to the next, counted."""
    return trends.trend_transitions(_hourly_regression(spark, tables_dir))


def trend_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and label, the longest run of consecutive hours with that label."""
    return trends.trend_streaks(_hourly_regression(spark, tables_dir))


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day, the hour with the highest mean intensity."""
    return trends.peak_hour_per_day(_hourly_aggregates(spark, tables_dir))


def top_slope_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten hours over all sensors with the steepest rising trend."""
    return trends.top_slope_windows(_hourly_regression(spark, tables_dir), k=10)


def rolling_day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor hour, the mean of the readings in the trailing 24 hours."""
    return trends.rolling_day_average(_hourly_aggregates(spark, tables_dir))


def anomaly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose mean departs more than three deviations from the sensor's usual level at that hour."""
    return trends.anomaly_windows(_hourly_aggregates(spark, tables_dir))


def hour_of_day_trend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day, windows by label over all sensors and the growing share."""
    return trends.hour_of_day_trend_share(_hourly_regression(spark, tables_dir))


def residual_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three residual deviations off their window's fitted line."""
    return fit_quality.residual_outliers(read_readings(spark, tables_dir))


def global_vs_local_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, one line over all readings against the mean R² of the hourly lines."""
    return fit_quality.global_vs_local_fit(read_readings(spark, tables_dir))


def sensor_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily review per sensor: hourly windows by label, mean R² and mean intensity."""
    return trends.sensor_day_report(wm.window_metrics(read_readings(spark, tables_dir)))


def long_term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, whether traffic grows or falls over the months once the weekly rhythm is taken out."""
    return levels.long_term_trend(_hourly_aggregates(spark, tables_dir))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the moment its level changed most for good."""
    return levels.level_shifts(_hourly_aggregates(spark, tables_dir))


def filled_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means without missing hours, for forecasts, correlation and export."""
    return levels.filled_hourly_series(_hourly_aggregates(spark, tables_dir))


def delayed_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For stations within three kilometres, the delay at which unusual traffic at one best follows that at the other."""
    stations = read_table(spark, tables_dir, "stations", ["sensor_id", "latitude", "longitude"])
    return influence.delayed_influence(filled_hourly_series(spark, tables_dir), stations)
