"""How unusual traffic spreads between neighbouring stations: the delay at which one series follows another.

Only stations close to each other are paired, found by a grid over the globe. Each pair's two series then meet in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timeparts import utc_hour

EARTH_KM = 6371.0
MAX_LAG = 6
MIN_HOURS = 48
_LEAST_VARIATION = 1e-6
_TIE = 1e-9


def _on_globe() -> list[Column]:
    """A place in kilometres from the centre of the earth, which knows no date line and no poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(F.cos(lat) * F.cos(lon) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("y"),
            (F.sin(lat) * EARTH_KM).alias("z")]


def neighbours(stations: DataFrame, max_km: float) -> DataFrame:
    """Pairs ``sensor_a`` < ``sensor_b`` of stations at most ``max_km`` apart, with ``distance_km`` over the ground.

    Stations without a valid latitude and longitude have no neighbours.
    """
    placed = stations.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)) \
        .select("sensor_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"), *_on_globe())
    cell = [F.floor(F.col(c) / max_km).alias(f"c{c}") for c in "xyz"]
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    a = placed.select(F.col("sensor_id").alias("sensor_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), *cell)
    for c in "xyz":
        a = a.withColumn("step", F.explode(near)).withColumn(f"c{c}", F.col(f"c{c}") + F.col("step")).drop("step")
    b = placed.select(F.col("sensor_id").alias("sensor_b"), "lat", "lon", *cell)
    across = F.pow(F.sin((F.col("lat") - F.col("lat_a")) / 2), F.lit(2)) + F.cos("lat") * F.cos("lat_a") * F.pow(
        F.sin((F.col("lon") - F.col("lon_a")) / 2), F.lit(2))
    return a.join(b, ["cx", "cy", "cz"]).where("sensor_a < sensor_b") \
        .select("sensor_a", "sensor_b", (2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))).alias("distance_km")) \
        .where(F.col("distance_km") <= max_km)


def best_lag(a: np.ndarray, b: np.ndarray, start: int) -> tuple[int, float, int] | None:
    """Lag, correlation and common hours at which ``b`` follows ``a`` best; ``b`` begins ``start`` hours after ``a``."""
    found = []
    for lag in sorted(range(-MAX_LAG, MAX_LAG + 1), key=lambda lag: (abs(lag), -lag)):
        first, last = max(0, start - lag), min(len(a), start - lag + len(b))
        x, y = a[first:last], b[first + lag - start:last + lag - start]
        if last - first >= MIN_HOURS and min(np.ptp(x), np.ptp(y)) > _LEAST_VARIATION:
            found.append((lag, float(np.corrcoef(x, y)[0, 1]), last - first))
    best = max((r for _, r, _ in found), default=0.0)
    return next((f for f in found if f[1] >= best - _TIE), None)


def delayed_influence(series: DataFrame, stations: DataFrame, max_km: float = 3.0) -> DataFrame:
    """Per pair of neighbours, the delay in hours at which unusual traffic at one best follows that at the other.

    ``series`` has ``sensor_id``, ``window_start`` and ``avg_cars_per_hour`` for every hour from a sensor's first to its last.
    Unusual is what departs from the sensor's mean at that hour of day. A positive ``lag_hours`` means that
    ``sensor_b`` follows ``sensor_a``; of equal correlations the lag nearest to 0 holds, then the positive one. ``hours`` counts
    the hours compared. Pairs with too few common hours, or without variation, are left out.
    """
    usual = F.avg("avg_cars_per_hour").over(Window.partitionBy("sensor_id", utc_hour("window_start")))
    hour = F.floor(F.unix_seconds("window_start") / 3600)
    unusual = series.select("sensor_id", hour.alias("hour"), (F.col("avg_cars_per_hour") - usual).alias("d"))
    whole = unusual.groupBy("sensor_id").agg(F.min("hour").alias("start"), F.array_sort(F.collect_list(F.struct("hour", "d"))).alias("d")) \
        .select("sensor_id", "start", F.col("d.d").alias("d"))
    sides = [whole.select(*[F.col(c).alias(f"{new}_{side}") for c, new in (("sensor_id", "sensor"), ("start", "start"), ("d", "d"))])
             for side in "ab"]
    pairs = neighbours(stations, max_km).join(sides[0], "sensor_a").join(sides[1], "sensor_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("d_a", "d_b", "start_a", "start_b")]
            best = [best_lag(a.values.to_numpy(), b.values.to_numpy(), t.as_py() - s.as_py()) for a, b, s, t in zip(*columns)]
            kept = np.flatnonzero([f is not None for f in best])
            rows = [best[i] for i in kept]
            yield pa.record_batch({**{c: batch.column(c).take(pa.array(kept)) for c in ("sensor_a", "sensor_b", "distance_km")},
                                   "lag_hours": pa.array([r[0] for r in rows], pa.int32()),
                                   "correlation": pa.array([r[1] for r in rows], pa.float64()),
                                   "hours": pa.array([r[2] for r in rows], pa.int64())})

    return pairs.mapInArrow(run, "sensor_a long, sensor_b long, distance_km double, lag_hours int, correlation double, hours long")
