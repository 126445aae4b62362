"""Stations and the kind of road they stand on: the daily profile each class has, and which class a sensor fits.

Whatever is said about a sensor comes from the others: class sums hold every sensor's profile, and its own is taken off again.
``profile`` is the result of :func:`daily_profile`; ``stations`` has ``sensor_id`` and ``road_class``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sensors that a wider group counts for when a narrower one is estimated.
PRIOR_SENSORS = 1.0
_TIE = 1e-9


def full_profiles(profile: DataFrame) -> DataFrame:
    """``sensor_id``, ``hour_of_day`` and ``level`` for all 24 hours; hours without readings get the mean of all readings."""
    total = F.sum(F.col("avg_value") * F.col("readings")) / F.sum("readings")
    known = profile.groupBy("sensor_id").agg(total.alias("mean"), F.map_from_entries(F.collect_list(
        F.struct("hour_of_day", "avg_value"))).alias("known"))
    hours = known.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.select("sensor_id", "hour_of_day", F.coalesce(F.element_at("known", F.col("hour_of_day")), "mean").alias("level"))


def _distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, v: s + v))


def class_fit(profile: DataFrame, stations: DataFrame) -> DataFrame:
    """Per sensor, the distance of its daily profile to the mean one of its road class, and the class that is closest.

    A class is represented by its other sensors; without any it has no distance. Of equal distances the own class wins, then the
    first name. Sensors that are not registered, or without a class, have a null ``road_class`` and ``own_distance``.
    """
    levels = full_profiles(profile).join(stations.select("sensor_id", "road_class"), "sensor_id", "left")
    sensors = levels.groupBy("sensor_id", "road_class").agg(F.array_sort(F.collect_list(F.struct("hour_of_day", "level"))).alias("v")) \
        .select("sensor_id", "road_class", F.col("v.level").alias("v"))
    sums = levels.where("road_class IS NOT NULL").groupBy("road_class", "hour_of_day").agg(
        F.sum("level").alias("s"), F.count("*").alias("n"))
    classes = sums.groupBy("road_class").agg(F.array_sort(F.collect_list(F.struct("hour_of_day", "s"))).alias("s"), F.first("n").alias("n"))
    # One row with 24 sums for each class, of which there are a few.
    listed = classes.agg(F.array_sort(F.collect_list(F.struct("road_class", F.col("s.s").alias("s"), "n"))).alias("classes"))

    def measured(c: Column) -> Column:
        own = c["road_class"].eqNullSafe(F.col("road_class"))
        others = c["n"] - own.cast("int")
        without_own = F.zip_with(c["s"], F.col("v"), lambda s, v: (s - v) / others)
        centre = F.when(own, without_own).otherwise(F.transform(c["s"], lambda s: s / others))
        return F.struct(F.when(others > 0, _distance(centre, F.col("v"))).alias("distance"), (~own).alias("other"),
                        c["road_class"].alias("name"))

    found = sensors.join(F.broadcast(listed)) \
        .withColumn("found", F.filter(F.transform("classes", measured), lambda c: c["distance"].isNotNull())) \
        .withColumn("least", F.array_min(F.transform("found", lambda c: c["distance"])))
    near = F.filter("found", lambda c: c["distance"] <= F.col("least") + _TIE)
    best = F.array_min(F.transform(near, lambda c: F.struct(
        c["other"].alias("other"), c["name"].alias("name"), c["distance"].alias("distance"))))
    own = F.get(F.filter("found", lambda c: ~c["other"]), F.lit(0))
    return found.withColumn("best", best).select(
        "sensor_id", "road_class", own["distance"].alias("own_distance"), F.col("best.name").alias("closest_class"),
        F.col("best.distance").alias("closest_distance"))


def class_forecast(profile: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and hour of day, the mean value expected there from all other sensors, and the actual one if it has readings.

    The other sensors on roads of the same class and number of lanes say most, then those of the class, then all. ``stations`` also
    has ``lanes``. Unknown classes or lanes are no groups. A station is left out only if no other sensor has readings.
    """
    levels = full_profiles(profile)
    placed = levels.join(stations.select("sensor_id", "road_class", "lanes"), "sensor_id", "left")
    wanted = stations.select("sensor_id", "road_class", "lanes").withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))) \
        .join(levels, ["sensor_id", "hour_of_day"], "left")
    groups = {"all": [], "class": ["road_class"], "lanes": ["road_class", "lanes"]}
    for name, keys in groups.items():
        sums = placed.groupBy("hour_of_day", *keys).agg(F.sum("level").alias(f"sum_{name}"), F.count("*").alias(f"n_{name}"))
        wanted = wanted.join(sums, ["hour_of_day", *keys], "left")
    own = F.col("level").isNotNull().cast("int")

    def others(name: str) -> tuple[Column, Column]:
        n = F.coalesce(f"n_{name}", F.lit(0)) - F.when(F.col(f"n_{name}").isNull(), 0).otherwise(own)
        return F.when(n > 0, F.col(f"sum_{name}") - F.coalesce("level", F.lit(0.0))).otherwise(0.0), n

    total, count = others("all")
    expected = F.when(count > 0, total / F.greatest(count, F.lit(1)))
    for name in ("class", "lanes"):
        total, count = others(name)
        expected = (total + PRIOR_SENSORS * expected) / (count + PRIOR_SENSORS)
    actual = profile.select("sensor_id", "hour_of_day", F.col("avg_value").alias("actual"))
    return wanted.withColumn("predicted", F.greatest(expected, F.lit(0.0))).where(expected.isNotNull()) \
        .join(actual, ["sensor_id", "hour_of_day"], "left").select("sensor_id", "hour_of_day", "predicted", "actual")
