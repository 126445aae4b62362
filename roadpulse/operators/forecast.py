"""Forecasting a sensor's next hourly mean from its daily profile, the weekday and the previous hour.

The forecast is what the sensor's profile says for that hour of day, times what is usual on that weekday over all
sensors, plus a share of the previous hour's departure from the same expectation. Whether the weekday helps and how large
the share is are chosen on weeks that the profile has not seen; then the profile is built from the whole
training period. Fitting is a few grouped aggregates over the hourly table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import timestamp_lit
from roadpulse.functions.timeparts import utc_date, utc_hour

#: Shares of the previous hour's departure that are tried.
SHARES = [i / 10 for i in range(10)]


def _features(hourly: DataFrame) -> DataFrame:
    prev = hourly.select("sensor_id", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_start"),
                         F.col("avg_cars_per_hour").alias("prev_avg"))
    weekday = F.weekday(utc_date("window_start"))
    return hourly.select("sensor_id", "window_start", "avg_cars_per_hour", utc_hour("window_start").alias("hod"),
                         weekday.alias("weekday")).join(prev, ["sensor_id", "window_start"], "left")


def _expected(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``base`` and ``base_prev``: what the profiles of ``train`` say for the row's hour and for the one before."""
    by_hour = train.groupBy("sensor_id", "hod").agg(F.avg("avg_cars_per_hour").alias("p_hour"))
    by_sensor = train.groupBy("sensor_id").agg(F.avg("avg_cars_per_hour").alias("p_sensor"))
    before = by_hour.select("sensor_id", F.pmod(F.col("hod") + 1, F.lit(24)).alias("hod"), F.col("p_hour").alias("p_prev_hour"))
    fallback = F.coalesce("p_sensor", F.lit(train.agg(F.avg("avg_cars_per_hour")).first()[0]))
    return rows.join(by_hour, ["sensor_id", "hod"], "left").join(before, ["sensor_id", "hod"], "left") \
        .join(by_sensor, "sensor_id", "left").withColumn("base", F.coalesce("p_hour", fallback)) \
        .withColumn("base_prev", F.coalesce("p_prev_hour", fallback))


def _weekday_factors(fitted: DataFrame) -> list[float]:
    """For Monday to Sunday, the traffic of all sensors as a multiple of what their profiles say."""
    sums = fitted.groupBy("weekday").agg((F.sum("avg_cars_per_hour") / F.nullif(F.sum("base"), F.lit(0.0))).alias("f")).collect()
    known = {r.weekday: r.f for r in sums}
    return [known.get(day) or 1.0 for day in range(7)]


def _prediction(share: float, weekdays: list[float] | None) -> Column:
    factor = F.lit(1.0) if weekdays is None else F.element_at(F.array(*map(F.lit, weekdays)), F.col("weekday") + 1)
    departure = F.coalesce(F.col("prev_avg") - F.col("base_prev") * factor, F.lit(0.0))
    return F.greatest(F.col("base") * factor + F.lit(share) * departure, F.lit(0.0))


def next_hour_forecast(hourly: DataFrame, split: datetime, validation: timedelta = timedelta(days=14)) -> DataFrame:
    """Predict hourly means of windows starting at or after ``split`` from windows before it.

    ``hourly`` holds ``sensor_id, window_start, avg_cars_per_hour``. Returns
    ``sensor_id, window_start, predicted, actual``.
    """
    rows = _features(hourly)
    train, test = (rows.where(c) for c in (F.col("window_start") < timestamp_lit(split), F.col("window_start") >= timestamp_lit(split)))
    early = F.col("window_start") < timestamp_lit(split - validation)
    seen = train.where(early)
    unseen = _expected(train.where(~early), seen)
    weekdays = _weekday_factors(_expected(seen, seen))
    options = [(share, days) for days in (None, weekdays) for share in SHARES]
    errors = unseen.agg(*[F.avg(F.abs(_prediction(*o) - F.col("avg_cars_per_hour"))) for o in options]).first()
    best = min(range(len(options)), key=lambda i: (errors[i] if errors[i] is not None else 0.0, i))
    share, days = options[best]
    if days is not None:
        days = _weekday_factors(_expected(train, train))
    return _expected(test, train).select("sensor_id", "window_start", _prediction(share, days).alias("predicted"),
                                         F.col("avg_cars_per_hour").alias("actual"))
