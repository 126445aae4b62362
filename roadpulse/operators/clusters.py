"""Grouping sensors by the shape of their daily profile with k-means.

Each sensor is one 24-entry vector. Lloyd's iterations run as Spark jobs over the
sensor vectors: distances to the current centroids are higher-order array
expressions, the new centroids one grouped average. Only the k centroids
(k x 24 numbers) travel to the driver between iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24


def profile_vectors(profile: DataFrame) -> DataFrame:
    """``sensor_id, v``: mean per hour of day divided by the sensor's overall mean; 1 for silent hours.

    ``profile`` is one row per (sensor, hour of day) with ``avg_value`` and ``readings``.
    Sensors whose overall mean is 0 are left out.
    """
    per_sensor = profile.groupBy("sensor_id").agg(
        (F.sum(F.col("avg_value") * F.col("readings")) / F.sum("readings")).alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "avg_value"))).alias("by_hour"))
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    vec = F.transform(hours, lambda h: F.coalesce(F.col("by_hour")[h] / F.col("mean"), F.lit(1.0)))
    return per_sensor.where(F.col("mean") != 0).select("sensor_id", vec.alias("v"))


def _distance(v: Column, centroid: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centroid])
    sq = F.zip_with(v, c, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def assign(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Adds ``cluster`` (nearest centroid, lowest index on ties) and ``distance`` to it."""
    dists = [_distance(F.col("v"), c) for c in centroids]
    with_d = vectors.withColumn("_d", F.array(*dists))
    nearest = F.array_min("_d")
    cluster = F.array_position("_d", nearest) - 1
    return with_d.select("sensor_id", "v", cluster.cast("int").alias("cluster"), nearest.alias("distance"))


def centroids_of(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    """Mean vector of every non-empty cluster."""
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.col("v")[i]).alias(f"c{i}") for i in range(HOURS)]).collect()
    return {r["cluster"]: [r[f"c{i}"] for i in range(HOURS)] for r in means}


def farthest_first(vectors: DataFrame, k: int) -> list[list[float]]:
    """Deterministic seeds: the lowest sensor id, then repeatedly the sensor farthest from all seeds."""
    first = vectors.orderBy("sensor_id").select("v").first()
    seeds = [list(first["v"])]
    while len(seeds) < k:
        d = F.array_min(F.array(*[_distance(F.col("v"), s) for s in seeds]))
        far = vectors.select("sensor_id", "v", d.alias("d")).orderBy(F.desc("d"), "sensor_id").first()
        seeds.append(list(far["v"]))
    return seeds


def _fill_empty(assigned: DataFrame, empty: list[int]) -> DataFrame:
    """Move the farthest sensors of clusters with several into the empty ones."""
    place = Window.partitionBy("cluster").orderBy("distance", "sensor_id")
    spare = assigned.withColumn("n", F.row_number().over(place)).where("n > 1") \
        .orderBy(F.desc("distance"), F.desc("sensor_id")).limit(len(empty)).collect()
    cluster, distance = F.col("cluster"), F.col("distance")
    for row, target in zip(spare, empty):
        moved = F.col("sensor_id") == row["sensor_id"]
        cluster, distance = F.when(moved, target).otherwise(cluster), F.when(moved, 0.0).otherwise(distance)
    return assigned.withColumns({"cluster": cluster, "distance": distance})


def kmeans(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Lloyd's algorithm until no sensor changes its cluster; no cluster is empty.

    An emptied cluster takes over the farthest sensor of a larger one. Returns ``sensor_id, cluster, distance``.
    """
    k = min(k, vectors.count())
    if k == 0:
        return vectors.select("sensor_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    centroids, seen = farthest_first(vectors, k), set()
    while True:
        assigned = assign(vectors, centroids)
        filled = sorted(r.cluster for r in assigned.select("cluster").distinct().collect())
        if len(filled) < k:
            assigned = _fill_empty(assigned, [i for i in range(k) if i not in filled])
        state = assigned.agg(F.sum(F.xxhash64("sensor_id", "cluster").cast("decimal(38,0)"))).first()[0]
        if state in seen:
            return assigned.select("sensor_id", "cluster", "distance")
        seen.add(state)
        means = centroids_of(assigned, k)
        centroids = [means[i] for i in range(k)]
