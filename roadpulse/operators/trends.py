"""Analyses of hourly window results (one row per sensor and hour).

These inputs are already reduced about 3,600-fold from the readings, so a
window per sensor over its hourly rows stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timeparts import utc_date, utc_hour



def _one_hour() -> F.Column:
    return F.expr("INTERVAL 1 HOUR")


def _hour_index(c: str = "window_start") -> F.Column:
    return F.floor(F.unix_seconds(c) / F.lit(3600))


def trend_transitions(regression: DataFrame) -> DataFrame:
    """Label pairs of the same sensor's windows exactly one hour apart, counted.

    ``lead`` over each sensor's hourly rows (their number is bounded by the hours
    in the data, not by the readings) replaces a self-join, so the windows are
    computed once.
    """
    w = Window.partitionBy("sensor_id").orderBy("window_start")
    pairs = regression.select(
        "sensor_id", "window_start", F.col("trend_label").alias("from_label"),
        F.lead("window_start").over(w).alias("_next"), F.lead("trend_label").over(w).alias("to_label"))
    return pairs.where(F.col("_next") == F.col("window_start") + _one_hour()).groupBy("from_label", "to_label").agg(
        F.count(F.lit(1)).alias("transitions"))


def trend_streaks(regression: DataFrame) -> DataFrame:
    """Per sensor and label, the longest run of consecutive hours with that label (earliest on ties).

    Along a run, hour index minus the row's position among the sensor's windows
    with that label is constant (gaps-and-islands).
    """
    w = Window.partitionBy("sensor_id", "trend_label").orderBy("window_start")
    islands = regression.withColumn("_island", _hour_index() - F.row_number().over(w))
    runs = islands.groupBy("sensor_id", "trend_label", "_island").agg(
        F.count(F.lit(1)).alias("streak_hours"), F.min("window_start").alias("streak_start"))
    best = F.min(F.struct((-F.col("streak_hours")).alias("neg"), F.col("streak_start"))).alias("b")
    return runs.groupBy("sensor_id", "trend_label").agg(best).select(
        "sensor_id", "trend_label", F.col("b.streak_start").alias("streak_start"),
        (-F.col("b.neg")).alias("streak_hours"))


def peak_hour_per_day(aggregates: DataFrame) -> DataFrame:
    """Per sensor and UTC day, the window with the highest mean (earliest on ties)."""
    key = F.struct(F.col("avg_cars_per_hour"), (-F.unix_seconds("window_start")).alias("neg"),
                   F.col("window_start"), F.col("records_count"))
    return aggregates.groupBy("sensor_id", utc_date("window_start").alias("day")).agg(F.max(key).alias("b")).select(
        "sensor_id", "day", F.col("b.window_start").alias("window_start"),
        F.col("b.avg_cars_per_hour").alias("peak_avg"), F.col("b.records_count").alias("records_count"))


def top_slope_windows(regression: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Per UTC day, the ``k`` windows with the steepest rising slope, ranked from 1.

    Two-stage top-k: the best ``k`` of each (day, sensor-hash bucket) first, then
    the best ``k`` among those candidates, so no task ranks a whole day of a
    large fleet.
    """
    order = [F.col("slope_per_second").desc(), F.col("sensor_id").asc(), F.col("window_start").asc()]
    rows = regression.select("sensor_id", "window_start", "slope_per_second", "r2_score",
                             utc_date("window_start").alias("day"))
    salt = F.pmod(F.xxhash64("sensor_id"), F.lit(salt_buckets))
    local = rows.withColumn("_salt", salt).withColumn(
        "_r", F.row_number().over(Window.partitionBy("day", "_salt").orderBy(*order))).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "day", "rank", "sensor_id", "window_start", "slope_per_second", "r2_score")


def rolling_day_average(aggregates: DataFrame) -> DataFrame:
    """Per sensor window: mean and count of readings in windows starting in (start - 24 h, start]."""
    w = Window.partitionBy("sensor_id").orderBy(F.unix_seconds("window_start")).rangeBetween(-86399, 0)
    total = F.sum(F.col("avg_cars_per_hour") * F.col("records_count")).over(w)
    count = F.sum("records_count").over(w)
    return aggregates.select("sensor_id", "window_start", (total / count).alias("rolling_avg"),
                             count.alias("rolling_count"))


def anomaly_windows(aggregates: DataFrame, min_windows: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Windows whose mean departs more than ``z_limit`` deviations from the sensor's usual level at that hour."""
    w = Window.partitionBy("sensor_id", "_hod")
    rows = aggregates.withColumn("_hod", utc_hour("window_start")).select(
        "sensor_id", "window_start", "avg_cars_per_hour",
        F.avg("avg_cars_per_hour").over(w).alias("hour_mean"),
        F.stddev_samp("avg_cars_per_hour").over(w).alias("hour_stddev"),
        F.count(F.lit(1)).over(w).alias("_n"))
    ok = (F.col("_n") >= min_windows) & (F.col("hour_stddev") > 0)
    z = F.when(ok, F.try_divide(F.col("avg_cars_per_hour") - F.col("hour_mean"), F.col("hour_stddev")))
    return rows.withColumn("z_score", z).where(F.abs("z_score") > z_limit).drop("_n")


def hour_of_day_trend_share(regression: DataFrame) -> DataFrame:
    """Per UTC hour of day: windows by label over all sensors, and the growing share."""
    lab = F.col("trend_label")
    g = regression.groupBy(utc_hour("window_start").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(lab == "growing").alias("growing"),
        F.count_if(lab == "falling").alias("falling"),
        F.count_if(lab == "stable").alias("stable"))
    return g.withColumn("windows", F.col("growing") + F.col("falling") + F.col("stable")).withColumn(
        "growing_share", F.try_divide(F.col("growing").cast("double"), F.col("windows").cast("double")))


def sensor_day_report(metrics: DataFrame) -> DataFrame:
    """Per sensor and UTC day: windows by trend label, mean R² and reading-weighted mean intensity.

    ``metrics`` holds one row per sensor window with statistics and fit (window_metrics).
    """
    lab = F.col("trend_label")
    n = F.col("records_count")
    return metrics.groupBy("sensor_id", utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(lab == "growing").alias("growing"),
        F.count_if(lab == "falling").alias("falling"),
        F.count_if(lab == "stable").alias("stable"),
        F.avg("r2_score").alias("mean_r2"),
        F.sum(n).alias("valid_readings"),
        (F.sum(F.col("avg_cars_per_hour") * n) / F.sum(n)).alias("avg_cars_per_hour"),
    )
