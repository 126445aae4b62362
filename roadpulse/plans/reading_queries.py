"""Profiles of the readings table: validation, duplicates, arrival delays, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.config import fresh_work_dir
from roadpulse.functions.timeparts import utc_date
from roadpulse.operators import profiling, summaries
from roadpulse.operators.measurements import filter_valid
from roadpulse.schemas import READINGS
from roadpulse.sources.tables import read_readings, read_written

QUARANTINE = T.StructType(READINGS.fields + [T.StructField("reason", T.StringType())])


def _all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, tables_dir, with_arrival=True)


def quarantine_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid rows to the clean table and rejected rows with their reason to the quarantine."""
    root = fresh_work_dir(spark, "quarantine_invalid_readings") + "/split"
    for name, rows in zip(("clean", "quarantine"), profiling.quarantine_split(_all(spark, tables_dir))):
        rows.write.parquet(f"{root}/{name}")
    return read_written(spark, f"{root}/quarantine", QUARANTINE)


def reading_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: rows failing each validation rule, and valid rows."""
    return profiling.validation_summary(read_readings(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor and time pairs reported more than once: plain repeats or conflicting values."""
    return profiling.duplicate_readings(read_readings(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid reading per sensor and time, the latest received."""
    return profiling.dedupe_readings(_all(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings received after their hour window closed, and arrival delays."""
    return profiling.late_arrivals(_all(spark, tables_dir))


def sensor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: first and last valid reading, readings, active hours and days."""
    return profiling.sensor_coverage(read_readings(spark, tables_dir))


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: valid readings in bins of 250 cars per hour."""
    return profiling.value_histogram(read_readings(spark, tables_dir))


def daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC hour of day: mean value, readings and days (daily seasonality)."""
    return profiling.daily_profile(read_readings(spark, tables_dir))


def rollup_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading statistics per sensor and day, per sensor and overall in one result."""
    return profiling.rollup_stats(read_readings(spark, tables_dir))


def approx_hourly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and hour: exact count, approximate median and 95th percentile."""
    return profiling.approx_hourly_quantiles(read_readings(spark, tables_dir))


def approx_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: estimated active sensors and exact valid readings."""
    return profiling.approx_distinct_sensors(read_readings(spark, tables_dir))


def approx_frequent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors sending at least 5% of all rows: the hot keys."""
    return profiling.frequent_sensors(read_readings(spark, tables_dir))


def stored_period_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly summaries of all readings, and answer each day and month from them alone."""
    target = fresh_work_dir(spark, "stored_period_summaries") + "/hours"
    summaries.hourly_summaries(filter_valid(read_readings(spark, tables_dir))).write.parquet(target)
    hours = read_written(spark, target, summaries.SUMMARIES).withColumn("date", utc_date("hour"))
    days = summaries.merge_summaries(hours, "date")
    # Months are merged from the days, which are sketches like any other.
    months = summaries.merge_summaries(days, F.trunc("date", "month").alias("date"))
    return days.select(F.lit("day").alias("period"), "*").unionByName(months.select(F.lit("month").alias("period"), "*")).select(
        "period", F.col("date").alias("period_start"), "readings", summaries.quantile(0.5).alias("p50"),
        summaries.quantile(0.95).alias("p95"), summaries.active_sensors().alias("active_sensors"))
