"""How well straight lines describe the readings: residual outliers and global against local fits."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.labels import TREND_THRESHOLD
from roadpulse.operators import window_metrics as wm

GLOBAL_ORIGIN = datetime(2025, 1, 1, tzinfo=timezone.utc)


#: Residuals below this share of the fitted value are rounding, not deviation.
ROUNDING = 1e-9
#: Share of a window's squares below which what the line leaves of them is not known from sums.
BLURRED = 1e-6


def residual_outliers(readings: DataFrame, size: str = wm.HOUR, k: float = 3.0) -> DataFrame:
    """Valid readings more than ``k`` residual deviations off their window's fitted line, from three readings on.

    The deviation s = sqrt(SSR / (n - 2)) comes from the window's sums, so that each reading is joined to its window's fit once. Where
    the line explains nearly everything, little is left of these sums but rounding; there the squared residuals
    themselves are summed. The join can be split when one window is large.
    """
    pts = wm.windowed_points(readings, size)
    moments = pts.groupBy(*wm.KEY).agg(*wm.window_aggregate_columns())
    left = F.col("syy") - F.col("slope_per_second") * F.col("sxy")
    blurred = left <= F.lit(BLURRED) * (F.col("syy") + F.col("records_count") * F.col("mean_y") * F.col("mean_y") * F.lit(BLURRED))
    fits = wm.with_fit(moments, TREND_THRESHOLD).where("records_count >= 3").select(
        "sensor_id", "window_start", "intercept", "slope_per_second", blurred.alias("_blurred"),
        F.sqrt(F.greatest(left, F.lit(0.0)) / (F.col("records_count") - 2)).alias("_s"))
    off = F.col("value") - F.col("fitted")

    def residuals(fit: DataFrame) -> DataFrame:
        return pts.join(fit, ["sensor_id", "window_start"]) \
            .withColumn("fitted", F.col("intercept") + F.col("slope_per_second") * F.col("x")) \
            .withColumn("residual", F.when(F.abs(off) > F.lit(ROUNDING) * (F.abs("fitted") + 1), off).otherwise(0.0))

    near = residuals(fits.where("_blurred").drop("_s"))
    spread = near.groupBy("sensor_id", "window_start").agg(
        F.sqrt(F.sum(F.col("residual") * F.col("residual")) / (F.count(F.lit(1)) - 2)).alias("_s"))
    return residuals(fits.where("NOT _blurred")).unionByName(near.join(spread, ["sensor_id", "window_start"])) \
        .where((F.col("_s") > 0) & (F.abs("residual") > F.lit(k) * F.col("_s"))).select(
        "sensor_id", "measured_at", "value", "window_start", "fitted", "residual")


def global_vs_local_fit(readings: DataFrame, origin: datetime = GLOBAL_ORIGIN) -> DataFrame:
    """Per sensor: slope and R² of one line over all readings, and the mean R² of its hourly fits.

    One scan: the hourly centred sums are merged per sensor with the parallel
    (Chan) update, after moving each window's x mean onto the global origin.
    """
    hourly = wm.with_fit(wm.window_moments(readings))
    offset = (F.unix_seconds("window_start") - F.lit(int(origin.timestamp()))).cast("double")
    w = hourly.select("sensor_id", "records_count", "r2_score", "sxx", "sxy", "syy",
                      (F.col("mean_x") + offset).alias("mx"), F.col("mean_y").alias("my"),
                      (F.col("min_x") + offset).alias("x0"), (F.col("max_x") + offset).alias("x1"),
                      F.col("min_cars_per_hour").alias("y0"), F.col("max_cars_per_hour").alias("y1"))
    per = Window.partitionBy("sensor_id")
    n_total = F.sum("records_count").over(per)
    w = w.withColumn("sensor_mx", F.sum(F.col("records_count") * F.col("mx")).over(per) / n_total) \
         .withColumn("sensor_my", F.sum(F.col("records_count") * F.col("my")).over(per) / n_total)
    dx, dy, n = F.col("mx") - F.col("sensor_mx"), F.col("my") - F.col("sensor_my"), F.col("records_count")
    g = w.groupBy("sensor_id").agg(
        (F.sum("sxx") + F.sum(n * dx * dx)).alias("sxx"),
        (F.sum("sxy") + F.sum(n * dx * dy)).alias("sxy"),
        (F.sum("syy") + F.sum(n * dy * dy)).alias("syy"),
        (F.max("x1") > F.min("x0")).alias("vx"), (F.max("y1") > F.min("y0")).alias("vy"),
        F.avg("r2_score").alias("mean_local_r2"), F.count(F.lit(1)).alias("windows"))
    ok = F.col("vx") & F.col("vy")
    slope = F.when(ok, F.coalesce(F.try_divide(F.col("sxy"), F.col("sxx")), F.lit(0.0))).otherwise(0.0)
    r2 = F.coalesce(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")), F.lit(0.0))
    return g.select("sensor_id", slope.alias("global_slope"),
                    F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(0.0), r2))).otherwise(0.0).alias("global_r2"),
                    "mean_local_r2", "windows")
