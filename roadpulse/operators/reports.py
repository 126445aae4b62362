"""Dashboard queries over the stored result tables.

The series and the label distribution filter on ``sensor_id`` (and on
``window_start`` for the series) with literal values, which Spark pushes into
the Parquet scan as row-group filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import timestamp_lit
from roadpulse.functions.labels import series_name


def filter_sensors(df: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Rows of the listed sensors."""
    return df.where(F.col("sensor_id").isin(list(ids)))


def filter_time_range(df: DataFrame, lo: datetime, hi: datetime, column: str = "window_start",
                      inclusive_end: bool = True) -> DataFrame:
    """Rows with ``column`` from ``lo`` to ``hi``; both ends inclusive unless ``inclusive_end`` is False."""
    c = F.col(column)
    upper = c <= timestamp_lit(hi) if inclusive_end else c < timestamp_lit(hi)
    return df.where((c >= timestamp_lit(lo)) & upper)


def metric_series(table: DataFrame, metric: str, sensors: Sequence[int], lo: datetime,
                  hi: datetime) -> DataFrame:
    """``(time, metric, value)`` rows of one stored column, ordered by time then series."""
    rows = filter_time_range(filter_sensors(table, sensors), lo, hi)
    return rows.select(
        F.col("window_start").alias("time"),
        series_name("sensor_id").alias("metric"),
        F.col(metric).alias("value"),
    ).orderBy("time", "metric")


def avg_series(aggregates: DataFrame, sensors: Sequence[int], lo: datetime, hi: datetime) -> DataFrame:
    """Stored mean intensity per window as chart series."""
    return metric_series(aggregates, "avg_cars_per_hour", sensors, lo, hi)


def slope_series(regression: DataFrame, sensors: Sequence[int], lo: datetime, hi: datetime) -> DataFrame:
    """Stored local slope per window as chart series."""
    return metric_series(regression, "slope_per_second", sensors, lo, hi)


def r2_series(regression: DataFrame, sensors: Sequence[int], lo: datetime, hi: datetime) -> DataFrame:
    """Stored R² per window as chart series."""
    return metric_series(regression, "r2_score", sensors, lo, hi)


def trend_distribution(regression: DataFrame, sensors: Sequence[int]) -> DataFrame:
    """Stored windows per label, largest first; absent labels give no row."""
    return (
        filter_sensors(regression, sensors)
        .groupBy("trend_label").agg(F.count(F.lit(1)).alias("windows_count"))
        .orderBy(F.desc("windows_count"), F.asc("trend_label"))
    )


def window_count(regression: DataFrame, sensors: Sequence[int]) -> DataFrame:
    """Total stored windows as one row, 0 when nothing matches."""
    return filter_sensors(regression, sensors).agg(F.count(F.lit(1)).alias("windows_count"))
