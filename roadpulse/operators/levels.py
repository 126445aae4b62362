"""The level of each sensor's traffic over weeks and months, from its hourly means.

Hourly tables hold one row per sensor and hour, so a sensor's whole history is a few thousand rows and can
be ordered in one task. ``hourly`` always has ``sensor_id, window_start, avg_cars_per_hour``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timeparts import epoch_seconds, utc_hour

#: Differences of hourly means up to this size are rounding, not traffic.
NOISE = 1e-6


def long_term_trend(hourly: DataFrame) -> DataFrame:
    """Change per day at a fixed weekday and hour, and how much of the remaining variation it explains.

    Each of the week's 168 hours is centred on its own mean, which removes the weekly rhythm. The centred
    sums of the hours simply add up, so this is two small aggregations without any ordering.
    """
    hour_of_week = F.pmod(F.floor(epoch_seconds("window_start") / 3600), F.lit(168))
    day, level = epoch_seconds("window_start") / 86_400, F.col("avg_cars_per_hour")
    slots = hourly.groupBy("sensor_id", hour_of_week.alias("slot")).agg(
        F.count("*").alias("n"), F.regr_sxx(level, day).alias("sxx"), F.regr_sxy(level, day).alias("sxy"),
        F.regr_syy(level, day).alias("syy"),
        F.greatest(F.max(level) - F.avg(level), F.avg(level) - F.min(level)).alias("spread"))
    sums = slots.groupBy("sensor_id").agg(
        F.sum("n").alias("windows"), *[F.sum(c).alias(c) for c in ("sxx", "sxy", "syy")], F.max("spread").alias("spread"))
    known = (F.col("sxx") > 0) & (F.col("spread") > NOISE)
    return sums.select(
        "sensor_id", "windows",
        F.when(known, F.col("sxy") / F.col("sxx")).otherwise(0.0).alias("slope_per_day"),
        F.when(known, F.least(F.lit(1.0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))))
        .otherwise(0.0).alias("r2_score"))


def level_shifts(hourly: DataFrame) -> DataFrame:
    """The one moment per sensor that best splits its history into a lower and a higher level.

    Means are compared with the sensor's usual mean at that hour of day. The best split explains most of the
    squared deviations; of equal ones the earliest counts. Sensors that never deviate are left out.
    """
    sensor = Window.partitionBy("sensor_id")
    in_time = sensor.orderBy("window_start")
    usual = F.avg("avg_cars_per_hour").over(Window.partitionBy("sensor_id", "hour"))
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    n1, s1 = F.col("n_before"), F.col("sum_before")
    n2, s2 = F.col("n") - n1, F.col("sum") - s1
    splits = (
        hourly.repartition("sensor_id").withColumn("hour", utc_hour("window_start"))
        .withColumn("d", F.col("avg_cars_per_hour") - usual)
        .withColumns({"n_before": F.count("d").over(before), "sum_before": F.sum("d").over(before),
                      "n": F.count("d").over(sensor), "sum": F.sum("d").over(sensor),
                      "squares": F.sum(F.col("d") * F.col("d")).over(sensor),
                      "largest": F.max(F.abs("d")).over(sensor)})
        .where((n1 > 0) & (F.col("largest") > NOISE))
        .select("sensor_id", "window_start", "squares", (s1 / n1).alias("level_before"), (s2 / n2).alias("level_after"),
                (n1 * n2 / F.col("n") * F.pow(s1 / n1 - s2 / n2, F.lit(2.0))).alias("gain")))
    best = splits.withColumn("best", F.max("gain").over(sensor)).where(F.col("gain") >= F.col("best") * (1 - 1e-9))
    return best.withColumn("place", F.row_number().over(in_time)).where("place = 1").select(
        "sensor_id", F.col("window_start").alias("shift_at"), "level_before", "level_after",
        F.least(F.lit(1.0), F.col("gain") / F.col("squares")).alias("explained_share"))


def filled_hourly_series(hourly: DataFrame) -> DataFrame:
    """Every hour from a sensor's first to its last, with missing means estimated.

    An estimate is the sensor's typical mean at that hour of day plus the departure from typical, drawn as a
    straight line between the known hours on both sides. ``filled`` marks estimates.
    """
    sensor = Window.partitionBy("sensor_id")
    in_time = sensor.orderBy("window_start")
    typical = F.avg("avg_cars_per_hour").over(Window.partitionBy("sensor_id", "hour"))
    known = (
        hourly.repartition("sensor_id").withColumn("hour", utc_hour("window_start")).withColumn("typical", typical)
        .withColumn("off", F.col("avg_cars_per_hour") - F.col("typical"))
        .withColumns({"by_hour": F.map_from_entries(F.collect_set(F.struct("hour", "typical")).over(sensor)),
                      "overall": F.avg("avg_cars_per_hour").over(sensor),
                      "next_off": F.lead("off").over(in_time),
                      "hours": F.coalesce((F.unix_seconds(F.lead("window_start").over(in_time))
                                           - F.unix_seconds("window_start")) / 3600, F.lit(1)).cast("int")}))
    step = F.col("step")
    hour = F.pmod(F.col("hour") + step, F.lit(24))
    estimate = (F.coalesce(F.element_at("by_hour", hour), "overall") + F.col("off")
                + (F.col("next_off") - F.col("off")) * step / F.col("hours"))
    return known.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("hours") - 1))).select(
        "sensor_id", F.timestamp_seconds(F.unix_seconds("window_start") + step * 3600).alias("window_start"),
        F.when(step == 0, F.col("avg_cars_per_hour")).when(estimate < NOISE, 0.0).otherwise(estimate)
        .alias("avg_cars_per_hour"),
        (step > 0).alias("filled"))
