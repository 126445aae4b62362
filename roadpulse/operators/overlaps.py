"""Outages of several sensors at the same time, found by sweeping over time instead of comparing all pairs.

Each outage goes to all time buckets that it touches. A bucket's outages are swept in order of their start, with those
still running on a heap by their end. A group is complete when the next outage anywhere starts after the first of
its members has ended.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 6 * 3600


def _sweep(table: pa.Table) -> pa.Table:
    """Complete groups whose latest start lies in this bucket."""
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("start", "end", "sensor_id", "next_start", "here"))),
                  key=lambda r: r[:3])
    running: list[tuple[int, int]] = []
    found: dict[str, list] = {"start": [], "end": [], "sensors": []}
    for i, (start, end, sensor, following, here) in enumerate(rows):
        heapq.heappush(running, (end, sensor))
        if not here or i + 1 < len(rows) and rows[i + 1][0] == start:
            continue
        while running[0][0] < start:
            heapq.heappop(running)
        if following is not None and following <= running[0][0]:
            continue  # the next outage joins all of these
        sensors = sorted({s for _, s in running})
        if len(sensors) > 1:
            for name, value in zip(found, (start, running[0][0], sensors)):
                found[name].append(value)
    return pa.table(found, pa.schema([("start", pa.int64()), ("end", pa.int64()), ("sensors", pa.list_(pa.int64()))]))


def simultaneous_groups(outages: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Largest sets of outages of two or more sensors that share an instant.

    Reads ``sensor_id``, ``outage_start`` and ``outage_end``; both instants belong to the outage, and those of one sensor don't
    overlap. Returns ``common_start`` and ``common_end``, the first and last instant that all members share, and
    ``sensors``, ascending. An outage can be in several groups. Without overlaps, or without outages, there is no row.
    """
    size = bucket_seconds * 1_000_000
    spans = outages.select("sensor_id", F.unix_micros("outage_start").alias("start"), F.unix_micros("outage_end").alias("end")) \
        .withColumn("bucket", F.floor(F.col("start") / size))
    # The start that follows each start, over all sensors: from the same bucket, else from the next one that has any.
    starts = spans.select("bucket", "start").distinct()
    first = starts.groupBy("bucket").agg(F.min("start").alias("first"))
    later = first.select("bucket", F.lead("first").over(Window.orderBy("bucket")).alias("later"))
    following = starts.join(later, "bucket").select("start", F.coalesce(
        F.lead("start").over(Window.partitionBy("bucket").orderBy("start")), "later").alias("next_start"))
    touched = F.explode(F.sequence("bucket", F.floor(F.col("end") / size)))
    spread = spans.join(following, "start").withColumn("at", touched).select(
        "at", "sensor_id", "start", "end", "next_start", (F.col("at") == F.col("bucket")).alias("here"))
    return spread.groupBy("at").applyInArrow(_sweep, "start long, end long, sensors array<long>").select(
        F.timestamp_micros("start").alias("common_start"), F.timestamp_micros("end").alias("common_end"), "sensors")
