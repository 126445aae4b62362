"""Dashboard, status and audit-log queries over stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import asof, audit_log, reports, stored
from roadpulse.operators import window_metrics as wm
from roadpulse.operators.measurements import filter_valid
from roadpulse.sources.tables import read_readings, read_table

# Dashboard defaults: the sensors and week the panels show.
REPORT_SENSORS = [3, 4, 5]
REPORT_FROM = datetime(2025, 3, 1, tzinfo=timezone.utc)
REPORT_TO = datetime(2025, 3, 7, tzinfo=timezone.utc)
# Period in which stored statistics are reconciled with the readings.
RECONCILE_FROM = datetime(2025, 3, 1, tzinfo=timezone.utc)
RECONCILE_TO = datetime(2025, 4, 16, tzinfo=timezone.utc)


def avg_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series of stored hourly means for the report sensors and week, ordered by time and series."""
    return reports.avg_series(read_table(spark, tables_dir, "stored_aggregates"),
                              REPORT_SENSORS, REPORT_FROM, REPORT_TO)


def slope_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series of stored local slopes for the report sensors and week."""
    return reports.slope_series(read_table(spark, tables_dir, "stored_regression"),
                                REPORT_SENSORS, REPORT_FROM, REPORT_TO)


def r2_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series of stored R² for the report sensors and week."""
    return reports.r2_series(read_table(spark, tables_dir, "stored_regression"),
                             REPORT_SENSORS, REPORT_FROM, REPORT_TO)


def trend_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored regression windows per trend label for the report sensors, largest first."""
    return reports.trend_distribution(read_table(spark, tables_dir, "stored_regression"), REPORT_SENSORS)


def window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total stored regression windows for the report sensors, as one row."""
    return reports.window_count(read_table(spark, tables_dir, "stored_regression"), REPORT_SENSORS)


def latest_window_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored regression window: the latest run's result."""
    return stored.latest_window_results(read_table(spark, tables_dir, "stored_regression"))


def latest_trend_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status board: each sensor's most recent one-hour window, its label and fit."""
    return stored.latest_trend_per_sensor(read_table(spark, tables_dir, "stored_regression"))


def window_results_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest statistics and latest fit of every stored window side by side, with which side exists."""
    return stored.window_results_view(read_table(spark, tables_dir, "stored_aggregates"),
                                      read_table(spark, tables_dir, "stored_regression"))


def reconcile_stored_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly statistics against a fresh computation: missing, stale or differing windows."""
    # The period is whole hours, so windows starting in it hold exactly the readings
    # measured in it: filtering the readings first lets the scan skip the rest.
    readings = reports.filter_time_range(read_readings(spark, tables_dir), RECONCILE_FROM, RECONCILE_TO,
                                         column="measured_at", inclusive_end=False)
    fresh = wm.window_aggregates(readings)
    return stored.reconcile_aggregates(read_table(spark, tables_dir, "stored_aggregates"), fresh,
                                       RECONCILE_FROM, RECONCILE_TO)


def stored_regression_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly fits against a fresh computation: missing windows and outdated slopes, fits or labels."""
    readings = reports.filter_time_range(read_readings(spark, tables_dir), RECONCILE_FROM, RECONCILE_TO,
                                         column="measured_at", inclusive_end=False)
    return stored.regression_drift(read_table(spark, tables_dir, "stored_regression"), wm.local_regression(readings),
                                   RECONCILE_FROM, RECONCILE_TO)


def trend_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid reading with the trend label that was stored last for its sensor before the reading arrived."""
    stored_trends = read_table(spark, tables_dir, "stored_regression",
                               ["sensor_id", "window_start", "window_end", "trend_label", "calculated_at"])
    known = asof.last_known_before(filter_valid(read_readings(spark, tables_dir, with_arrival=True)), stored_trends, "sensor_id",
                                   "ingested_at", "calculated_at", order=["window_start", "window_end", "trend_label"])
    return known.select("sensor_id", "measured_at", "value", "ingested_at", "known.trend_label",
                        F.col("known.window_start").alias("trend_window_start"), F.col("known.calculated_at").alias("stored_at"))


def check_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quality check: attempts, failures and the latest outcome."""
    return audit_log.check_log_summary(read_table(spark, tables_dir, "check_log"))


def check_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive failed attempts of each quality check."""
    return audit_log.check_failure_streaks(read_table(spark, tables_dir, "check_log"))


def parse_check_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log's key=value details as numeric columns for trend charts."""
    return audit_log.parse_check_details(read_table(spark, tables_dir, "check_log"))
