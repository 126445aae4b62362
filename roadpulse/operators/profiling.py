"""Validation, duplicate and coverage profiles of the readings.

Where a per-sensor figure needs distinct hours or days, readings are first
reduced to one row per (sensor, hour) with partial aggregation, so the second
level works on data about 3,600 times smaller and a hot sensor never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timeparts import hour_window_start, utc_date, utc_hour
from roadpulse.operators.measurements import INF, filter_valid, is_valid_reading, with_rejection_reason

HOUR_SECONDS = 3600


def quarantine_split(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows as they are, and rejected rows with the first rule they fail in ``reason``."""
    return filter_valid(readings), with_rejection_reason(readings).where("reason IS NOT NULL")


def validation_summary(readings: DataFrame) -> DataFrame:
    """Per sensor (NULL sensors together): rows failing each rule, and valid rows."""
    v = F.col("value")
    finite = ~F.isnan(v) & (F.abs(v) < INF)
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("measured_at").isNull()).alias("null_time"),
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(v.isNotNull() & ~finite).alias("not_finite"),
        F.count_if(finite & (v < 0.0)).alias("negative"),
        F.count_if(v == 0.0).alias("zero"),
        F.count_if(is_valid_reading()).alias("valid"),
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """(sensor, time) pairs reported more than once: plain repeats or conflicting values.

    Distinct values are counted from a first aggregation at (sensor, time, value)
    grain; grouping keys treat every NaN as one value and skip NULL in the count.
    """
    keyed = readings.where(F.col("sensor_id").isNotNull() & F.col("measured_at").isNotNull())
    per_value = keyed.groupBy("sensor_id", "measured_at", "value").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_value.groupBy("sensor_id", "measured_at").agg(
        F.sum("n").alias("rows"), F.count("value").alias("distinct_values"))
    return pairs.where(F.col("rows") >= 2).withColumn(
        "kind", F.when(F.col("distinct_values") <= 1, F.lit("repeat")).otherwise(F.lit("conflict")))


def latest_per_instant(valid: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (sensor, time) of already valid rows: the latest received, ties to the greater value."""
    keys = ["sensor_id", *(extra_keys or []), "measured_at"]
    best = F.max(F.struct("ingested_at", "value")).alias("b")
    return valid.groupBy(*keys).agg(best).select(
        *keys, F.col("b.value").alias("value"), F.col("b.ingested_at").alias("ingested_at"))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One valid reading per (sensor, time): the latest received, ties to the greater value."""
    return latest_per_instant(filter_valid(readings))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per sensor: rows arriving at or after the end of their hour window, and delays in seconds."""
    rows = readings.where(F.col("sensor_id").isNotNull() & F.col("measured_at").isNotNull())
    delay = (F.unix_micros("ingested_at") - F.unix_micros("measured_at")) / F.lit(1e6)
    window_end = hour_window_start("measured_at") + F.expr("INTERVAL 1 HOUR")
    return rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ingested_at") >= window_end).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
        F.avg(delay).alias("avg_delay_seconds"),
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Valid readings reduced to (sensor, hour window): count, sum, min, max, first and last time."""
    return filter_valid(readings).groupBy("sensor_id", hour_window_start("measured_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"), F.min("value").alias("lo"),
        F.max("value").alias("hi"), F.min("measured_at").alias("first"), F.max("measured_at").alias("last"))


def sensor_coverage(readings: DataFrame) -> DataFrame:
    """Per sensor: first and last valid reading, readings, active hours and active days."""
    hourly = hourly_rollup(readings)
    return hourly.groupBy("sensor_id").agg(
        F.min("first").alias("first_reading"),
        F.max("last").alias("last_reading"),
        F.sum("n").alias("valid_readings"),
        F.count(F.lit(1)).alias("active_hours"),
        F.count_distinct(utc_date("hour")).alias("active_days"),
    )


def value_histogram(readings: DataFrame, width: float = 250.0) -> DataFrame:
    """Per sensor, valid readings per fixed-width value bin (empty bins give no row)."""
    # A remainder is exact at any size, where a whole number of bins may not fit 64 bits.
    lower = F.col("value") - F.col("value") % F.lit(width)
    return filter_valid(readings).groupBy("sensor_id", lower.alias("bin_lower")).agg(
        F.count(F.lit(1)).alias("readings"))


def daily_profile(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour of day: mean value, readings and distinct days."""
    hourly = hourly_rollup(readings)
    return hourly.groupBy("sensor_id", utc_hour("hour").alias("hour_of_day")).agg(
        (F.sum("s") / F.sum("n")).alias("avg_value"),
        F.sum("n").alias("readings"),
        F.count_distinct(utc_date("hour")).alias("days"),
    )


def rollup_stats(readings: DataFrame) -> DataFrame:
    """Reading statistics per (sensor, day), per sensor and overall, in one result.

    Readings are first reduced to (sensor, day); the three-level rollup then runs
    on that small table.
    """
    daily = filter_valid(readings).groupBy("sensor_id", utc_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = [F.coalesce(F.sum("n"), F.lit(0)).alias("readings"), F.try_divide(F.sum("s"), F.sum("n")).alias("avg_value"),
             F.min("lo").alias("min_value"), F.max("hi").alias("max_value")]
    rolled = daily.rollup("sensor_id", "day").agg(F.grouping_id().alias("_g"), *stats).where("_g < 3")
    # An ungrouped total has its row even when there is no reading.
    total = daily.agg(*stats).withColumns({"sensor_id": F.lit(None).cast("long"), "day": F.lit(None).cast("date"),
                                           "_g": F.lit(3).cast("long")})
    rolled = rolled.unionByName(total)
    level = F.when(F.col("_g") == 0, F.lit("sensor_day")).when(F.col("_g") == 1, F.lit("sensor")).otherwise(F.lit("all"))
    return rolled.select(level.alias("level"), "sensor_id", "day", "readings", "avg_value", "min_value", "max_value")


def approx_hourly_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per sensor and hour: exact count, approximate median and 95th percentile (rank error <= n/accuracy)."""
    pts = filter_valid(readings).withColumn("window_start", hour_window_start("measured_at"))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return pts.groupBy("sensor_id", "window_start").agg(F.count(F.lit(1)).alias("records_count"), q.alias("q")) \
        .select("sensor_id", "window_start", "records_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of active sensors and the exact valid reading count."""
    return filter_valid(readings).groupBy(utc_date("measured_at").alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("active_sensors"),
        F.count(F.lit(1)).alias("valid_readings"))


def frequent_sensors(readings: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sensors holding at least ``min_share`` of all rows with a sensor id (the hot keys).

    Per-sensor counts come from a partially aggregated group-by; the total is a
    scalar subquery over those counts (Spark reuses their shuffle), so the
    readings are scanned once and nothing is collected to the driver.
    """
    keyed = readings.where(F.col("sensor_id").isNotNull())
    counts = keyed.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("sensor_id", (F.col("rows") / total).alias("share_estimate")) \
        .where(F.col("share_estimate") >= min_share)

