"""Gaps, sessions and outages: each sensor's readings cut into segments, in one scan.

Ordering all readings of a busy sensor would be one endless task. Here rows are ordered within a time bucket
only and reduced to the segments of that bucket. The few segments of all buckets are then put in order
per sensor, and those that the turn of a bucket has cut apart are joined again.

Where only silences cut, readings are not ordered at all: :func:`bursts` first reduces them to one row per time slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600
DAY_MICROS = 86_400_000_000


def bucket_by_time(df: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds the time bucket ``_b`` and hash-partitions by sensor and bucket.

    Collapsing repeated rows and the ordered work of :func:`segments` share this one shuffle.
    """
    bucket = F.floor(F.unix_micros("measured_at") / F.lit(bucket_seconds * 1_000_000))
    return df.withColumn("_b", bucket).repartition("sensor_id", "_b")


def bursts(valid: DataFrame, silence_micros: int) -> DataFrame:
    """Readings of each sensor reduced to one row per time slot as long as the silence looked for.

    Such a silence does not fit between two readings of one slot, so the slot's ``first`` and ``last`` time,
    its ``n`` readings and their ``total`` are enough. Each task sums up its own readings before the shuffle.
    """
    at = F.unix_micros("measured_at")
    return valid.groupBy("sensor_id", (at - F.pmod(at, F.lit(silence_micros))).alias("slot")).agg(
        F.min("measured_at").alias("first"), F.max("measured_at").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")) \
        .withColumn("_b", F.floor(F.col("slot") / F.lit(DAY_MICROS))).drop("slot")


def segments(parts: DataFrame, kind: Column | None = None, silence_micros: int | None = None,
             totals: Sequence[str] = ()) -> DataFrame:
    """Longest runs of ``parts`` of one ``kind`` without a silence of ``silence_micros`` or more.

    A part lasts from ``first`` to ``last`` in the time bucket ``_b``; the parts of a sensor don't overlap.
    Returns ``sensor_id, kind, first, last``, the sum of each column in ``totals``, and ``previous``: the
    sensor's last instant before the segment, null for its first segment.
    """
    def opens(order: Window) -> Column:
        before = F.lag("last").over(order)
        new = before.isNull() | (F.lag("kind").over(order) != F.col("kind"))
        if silence_micros is None:
            return new
        return new | (F.unix_micros("first") - F.unix_micros(before) >= silence_micros)

    def numbered(df: DataFrame, order: Window) -> DataFrame:
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn("opens", opens(order)) \
            .withColumn("number", F.sum(F.col("opens").cast("int")).over(so_far))

    sums = [F.sum(c).alias(c) for c in totals]
    parts = parts.withColumn("kind", F.lit(True) if kind is None else kind)
    parts = numbered(parts, Window.partitionBy("sensor_id", "_b").orderBy("first")) \
        .groupBy("sensor_id", "_b", "number", "kind") \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums).drop("number")
    in_time = Window.partitionBy("sensor_id").orderBy("first")
    return numbered(parts.withColumn("previous", F.lag("last").over(in_time)), in_time) \
        .groupBy("sensor_id", "number", "kind") \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"),
             F.min(F.when(F.col("opens"), F.col("previous"))).alias("previous"), *sums).drop("number")


def reporting_gaps(valid: DataFrame, min_gap_seconds: float = 600.0) -> DataFrame:
    """Consecutive distinct times of a sensor's valid readings more than ``min_gap_seconds`` apart."""
    silence = int(min_gap_seconds * 1_000_000) + 1
    found = segments(bursts(valid, silence), silence_micros=silence).where("previous IS NOT NULL")
    return found.select("sensor_id", F.col("previous").alias("gap_start"), F.col("first").alias("gap_end"),
                        ((F.unix_micros("first") - F.unix_micros("previous")) / F.lit(1e6)).alias("gap_seconds"))


def sessions(valid: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Sessions of valid readings: a new one starts at a sensor's first reading and after each silence >= gap."""
    silence = int(gap_seconds * 1_000_000)
    found = segments(bursts(valid, silence), silence_micros=silence, totals=["n", "total"])
    return found.select("sensor_id", F.col("first").alias("first_reading"), F.col("last").alias("last_reading"),
                        F.col("n").alias("readings"), (F.col("total") / F.col("n")).alias("avg_value"))


def zero_runs(instants: DataFrame, min_readings: int = 3) -> DataFrame:
    """Maximal runs of consecutive zero readings per sensor with at least ``min_readings``.

    ``instants`` holds one row per sensor and time, spread by :func:`bucket_by_time`.
    """
    time = F.col("measured_at")
    parts = instants.withColumns({"first": time, "last": time, "n": F.lit(1)})
    found = segments(parts, kind=F.col("value") == 0.0, totals=["n"])
    return found.where(F.col("kind") & (F.col("n") >= min_readings)).select(
        "sensor_id", F.col("first").alias("outage_start"), F.col("last").alias("outage_end"),
        F.col("n").alias("zero_readings"))
