"""Queries over result tables that earlier runs appended to.

Reruns append the same window again, so most readers first keep the latest row
per window. That is one hash aggregate of ``max(struct(order keys, payload))``:
partial maxima are merged map-side, no sort and no window function is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import timestamp_lit

WINDOW_KEY = ["sensor_id", "window_start", "window_end"]
# Tie-break order after calculated_at when one run stored a window twice.
REGRESSION_ORDER = ["calculated_at", "records_count", "slope_per_second", "r2_score"]
AGGREGATES_ORDER = ["calculated_at", "records_count", "avg_cars_per_hour", "stddev_cars_per_hour"]


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, columns unchanged."""
    payload = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + payload]) \
        .select(*df.columns)


def latest_window_results(regression: DataFrame) -> DataFrame:
    """Latest run's row of every stored regression window (windows of other lengths are distinct)."""
    return latest_per_key(regression, WINDOW_KEY, REGRESSION_ORDER)


def latest_window_aggregates(aggregates: DataFrame) -> DataFrame:
    """Latest run's row of every stored statistics window."""
    return latest_per_key(aggregates, WINDOW_KEY, AGGREGATES_ORDER)


def one_hour_windows(df: DataFrame) -> DataFrame:
    """Rows whose window is exactly one hour long."""
    return df.where(F.col("window_end") == F.col("window_start") + F.expr("INTERVAL 1 HOUR"))


def latest_trend_per_sensor(regression: DataFrame) -> DataFrame:
    """For each sensor, label and fit of its most recent one-hour window."""
    latest = latest_window_results(one_hour_windows(regression))
    best = F.max(F.struct("window_start", "trend_label", "slope_per_second", "r2_score", "calculated_at"))
    return latest.groupBy("sensor_id").agg(best.alias("b")).select(
        "sensor_id", "b.window_start", "b.trend_label", "b.slope_per_second", "b.r2_score", "b.calculated_at")


def window_results_view(aggregates: DataFrame, regression: DataFrame) -> DataFrame:
    """One row per stored window with its latest statistics and latest fit, and which side exists."""
    a = latest_window_aggregates(aggregates).select(
        *WINDOW_KEY, "avg_cars_per_hour", "stddev_cars_per_hour",
        F.col("calculated_at").alias("agg_calculated_at"), F.lit(True).alias("_a"))
    r = latest_window_results(regression).select(
        *WINDOW_KEY, "slope_per_second", "r2_score", "trend_label",
        F.col("calculated_at").alias("reg_calculated_at"), F.lit(True).alias("_r"))
    joined = a.join(r, WINDOW_KEY, "full_outer")
    status = (F.when(F.col("_a") & F.col("_r"), F.lit("both"))
              .when(F.col("_a"), F.lit("aggregates_only")).otherwise(F.lit("regression_only")))
    return joined.select(
        *WINDOW_KEY, "avg_cars_per_hour", "stddev_cars_per_hour", "slope_per_second", "r2_score",
        "trend_label", "agg_calculated_at", "reg_calculated_at", status.alias("status"))


def reconcile_aggregates(stored: DataFrame, fresh: DataFrame, lo: datetime, hi: datetime,
                         rel_tol: float = 1e-6) -> DataFrame:
    """Compare stored one-hour statistics (latest run) with freshly computed ones over [lo, hi)."""
    def in_period(df):
        return df.where((F.col("window_start") >= timestamp_lit(lo)) & (F.col("window_start") < timestamp_lit(hi)))

    s = in_period(latest_window_aggregates(one_hour_windows(stored))).select(
        "sensor_id", "window_start", F.col("records_count").alias("stored_count"),
        F.col("avg_cars_per_hour").alias("stored_avg"))
    f = in_period(fresh).select(
        "sensor_id", "window_start", F.col("records_count").alias("fresh_count"),
        F.col("avg_cars_per_hour").alias("fresh_avg"))
    j = s.join(f, ["sensor_id", "window_start"], "full_outer")
    scale = F.greatest(F.abs("stored_avg"), F.abs("fresh_avg"))
    status = (
        F.when(F.col("stored_count").isNull(), F.lit("missing_stored"))
        .when(F.col("fresh_count").isNull(), F.lit("missing_fresh"))
        .when(F.col("stored_count") != F.col("fresh_count"), F.lit("count_differs"))
        .when(F.abs(F.col("stored_avg") - F.col("fresh_avg")) > F.lit(rel_tol) * scale, F.lit("value_differs"))
        .otherwise(F.lit("match"))
    )
    return j.select("sensor_id", "window_start", "stored_count", "fresh_count", "stored_avg", "fresh_avg",
                    status.alias("status"))


def regression_drift(stored: DataFrame, fresh: DataFrame, lo: datetime, hi: datetime, noise: float = 1e-6) -> DataFrame:
    """Compare stored one-hour fits (latest run) with fresh ones for windows starting in [lo, hi).

    Differences are fresh minus stored; up to ``noise`` they count as 0.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        inside = (F.col("window_start") >= timestamp_lit(lo)) & (F.col("window_start") < timestamp_lit(hi))
        return df.where(inside).select(
            "sensor_id", "window_start", F.col("records_count").alias(f"{name}_count"),
            F.col("slope_per_second").alias(f"{name}_slope"), F.col("r2_score").alias(f"{name}_r2"),
            F.col("trend_label").alias(f"{name}_label"))

    def difference(of: str) -> Column:
        raw = F.col(f"fresh_{of}") - F.col(f"stored_{of}")
        return F.when(F.abs(raw) <= noise, 0.0).otherwise(raw)

    joined = side(latest_window_results(one_hour_windows(stored)), "stored") \
        .join(side(fresh, "fresh"), ["sensor_id", "window_start"], "full_outer") \
        .withColumns({"slope_diff": difference("slope"), "r2_diff": difference("r2")})
    status = (F.when(F.col("stored_count").isNull(), "missing_stored")
              .when(F.col("fresh_count").isNull(), "missing_fresh")
              .when(F.col("stored_count") != F.col("fresh_count"), "count_differs")
              .when((F.col("slope_diff") != 0) | (F.col("r2_diff") != 0), "fit_differs")
              .otherwise("match"))
    return joined.select("sensor_id", "window_start", "stored_count", "fresh_count", "stored_slope", "fresh_slope",
                         "slope_diff", "stored_r2", "fresh_r2", "r2_diff", "stored_label", "fresh_label",
                         status.alias("status"))
