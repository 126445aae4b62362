"""For each sensor and day, the earlier day with the most similar traffic, by an index of random projections.

A day is the shape of its 24 hourly means. Each table of the index cuts the days into leaves of equal size along random
directions, so that similar days often meet in a leaf, where all are compared exactly. Tables are added until the nearest
days of a sample, which are searched among all days, are found as often as wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import fresh_work_dir
from roadpulse.functions.timeparts import utc_date, utc_hour

HOURS = 24
LEAF = 2048
TABLES_AT_ONCE = 8
SAMPLE = 400
_CLOSE = 1e-6
_FOUND = "id long, match long, distance double"


def day_shapes(series: DataFrame) -> DataFrame:
    """``sensor_id``, ``day`` and ``shape`` (hourly means divided by the day's mean) of each full day with traffic."""
    days = series.groupBy("sensor_id", utc_date("window_start").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct(utc_hour("window_start").alias("h"), F.col("avg_cars_per_hour").alias("v")))).alias("v"),
        F.avg("avg_cars_per_hour").alias("mean"))
    return days.where((F.size("v") == HOURS) & (F.col("mean") > 0)) \
        .select("sensor_id", "day", F.transform("v.v", lambda v: v / F.col("mean")).alias("shape"))


def _arrays(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shape = batch.column("shape")
    shape = shape.combine_chunks() if isinstance(shape, pa.ChunkedArray) else shape
    return batch.column("id").to_numpy(), batch.column("day").to_numpy(), shape.flatten().to_numpy().reshape(batch.num_rows, HOURS)


def nearest_earlier(days: np.ndarray, shapes: np.ndarray, among: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the place and distance of the nearest of ``others`` with an earlier day; infinite if there is none."""
    squares = (others ** 2).sum(axis=1) - 2 * shapes @ others.T
    squares[among >= days[:, None]] = np.inf
    best = squares.argmin(axis=1)
    distance = np.sqrt(((shapes - others[best]) ** 2).sum(axis=1))
    return best, np.where(np.isinf(squares[np.arange(len(days)), best]), np.inf, distance)


def _answers(ids: np.ndarray, matches: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    known = np.isfinite(distance)
    return pa.record_batch({"id": ids[known], "match": matches[known], "distance": distance[known]})


def _search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the days of each leaf: consecutive rows of one table, half of which also meet the next rows."""
    held: list[pa.RecordBatch] = []

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for start in range(0, rows.num_rows, LEAF // 2):
            ids, days, shapes = _arrays(rows.slice(start, LEAF))
            best, distance = nearest_earlier(days, shapes, days, shapes)
            yield _answers(ids, ids[best], distance)

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 16 * LEAF:
            yield from search(pa.Table.from_batches(held))
            held = []
    if held:
        yield from search(pa.Table.from_batches(held))


def _index_round(days: DataFrame, number: int) -> DataFrame:
    """Matches found by the next tables of the index."""
    pick = np.random.default_rng(number)
    directions = pick.standard_normal((TABLES_AT_ONCE, 3, HOURS))
    total = days.count()
    # Two directions cut the days into strips, the third one puts those of a strip in order.
    strips = max(1, round((total / LEAF) ** (1 / 3)))

    def along(direction: np.ndarray) -> Column:
        weights = F.array(*[F.lit(float(w)) for w in direction])
        return F.aggregate(F.zip_with("shape", weights, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)

    projected = days.withColumn("p", F.array(*[F.array(*[along(d) for d in table]) for table in directions]))
    tables = projected.select("id", "day", "shape", F.posexplode("p").alias("table", "p"))
    if strips > 1:
        shares = [i / strips for i in range(1, strips)]
        edges = tables.groupBy("table").agg(*[F.percentile_approx(F.col("p")[i], shares).alias(f"e{i}") for i in (0, 1)])
        strip = [F.size(F.filter(f"e{i}", lambda e, i=i: e < F.col("p")[i])).alias(f"s{i}") for i in (0, 1)]
        tables = tables.join(F.broadcast(edges), "table").select("id", "day", "shape", "table", *strip, "p")
    else:
        tables = tables.withColumns({"s0": F.lit(0), "s1": F.lit(0)})
    order = ["table", "s0", "s1", F.col("p")[2]]
    return tables.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "day", "shape").mapInArrow(_search_leaves, _FOUND)


def _sample_truth(days: DataFrame) -> DataFrame:
    """The nearest earlier day of a fixed number of days, each compared with all others."""
    asked = _arrays(days.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LEAF):
                ids, among, others = _arrays(batch.slice(start, LEAF))
                best, distance = nearest_earlier(asked[1], asked[2], among, others)
                yield _answers(asked[0], ids[best], distance)

    return _best(days.mapInArrow(search, _FOUND))


def _best(found: DataFrame) -> DataFrame:
    return found.groupBy("id").agg(F.min(F.struct("distance", "match")).alias("b")).select("id", "b.match", "b.distance")


def similar_days(series: DataFrame, recall: float = 0.95, max_rounds: int = 12) -> DataFrame:
    """Per sensor and full day, ``match_sensor_id`` and ``match_day`` of the most similar earlier day and its ``distance``.

    ``series`` has ``sensor_id``, ``window_start`` and ``avg_cars_per_hour`` without missing hours. A match can be of any sensor. The
    distance is exact; in a share of 1 - ``recall`` of the rows, as measured on a sample, some earlier day may be
    closer. Days before which there is no full day are left out.
    """
    spark = series.sparkSession
    work = fresh_work_dir(spark, "similar-days")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    shapes = kept(day_shapes(series).withColumn("id", F.xxhash64("sensor_id", "day")), "shapes")
    # Days of one shape would crowd a leaf. The earliest of them stands for all: for the others it is the match.
    first = shapes.groupBy("shape").agg(F.min(F.struct("day", "sensor_id", "id")).alias("f"))
    days = kept(first.select("f.id", F.unix_date("f.day").alias("day"), "shape"), "days")
    truth = kept(_sample_truth(days), "sample")
    found = None
    for number in range(max_rounds):
        more = _index_round(days, number)
        found = kept(_best(more if found is None else found.unionByName(more)), f"found-{number}")
        missed = truth.withColumnRenamed("distance", "least").join(found, "id", "left") \
            .agg(F.avg((F.coalesce("distance", F.lit(np.inf)) > F.col("least") + _CLOSE).cast("double"))).first()[0]
        if (missed or 0.0) <= 1 - recall:
            break
    leaders = first.select("shape", F.col("f.day").alias("first_day"), F.col("f.sensor_id").alias("first_sensor"),
                           F.col("f.id").alias("leader"))
    matched = found.join(shapes.select(F.col("id").alias("match"), F.col("sensor_id").alias("match_sensor_id"),
                                       F.col("day").alias("match_day")), "match").select(
        F.col("id").alias("leader"), "match_sensor_id", "match_day", "distance")
    later = F.col("day") > F.col("first_day")
    return shapes.join(leaders, "shape").join(matched, "leader", "left").select(
        "sensor_id", "day", F.when(later, F.col("first_sensor")).otherwise(F.col("match_sensor_id")).alias("match_sensor_id"),
        F.when(later, F.col("first_day")).otherwise(F.col("match_day")).alias("match_day"),
        F.when(later, F.lit(0.0)).otherwise(F.col("distance")).alias("distance")).where("match_day IS NOT NULL")
