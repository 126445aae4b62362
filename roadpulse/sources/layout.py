"""Readings laid out so that a query for one sensor and a query for one day both skip most files.

Sensors and times are cut into ranges of equal numbers of rows. Interleaving the bits of a row's two ranges gives its place on
a Z-shaped curve through the plane of both; a file holds a stretch of that curve, which is a small box of that plane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import READINGS
from roadpulse.sources.runs import commit_run, read_all_runs

#: Each side is cut into up to 2 to this power ranges.
BITS = 6
MIN_FILES = 96
ROWS_PER_FILE = 5_000_000


def _range_number(value: Column, edges: list[float]) -> Column:
    """How many of the ascending ``edges`` lie below ``value``, by halving."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value <= edges[middle], search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(edges))


def curve_place(rows: DataFrame, bits: int = BITS) -> Column:
    """Place of each row on the curve through ranges of ``sensor_id`` and ``measured_at``."""
    sides = {"sensor_id": F.col("sensor_id").cast("double"), "measured_at": F.unix_seconds("measured_at").cast("double")}
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    edges = rows.select(*[c.alias(n) for n, c in sides.items()]).approxQuantile(list(sides), shares, 1 / 2 ** (bits + 2))
    place = F.lit(0)
    for side, (column, found) in enumerate(zip(sides.values(), edges)):
        number = _range_number(column, sorted(set(found)))
        for bit in range(bits):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), 2 * bit + side))
    return place


def write_two_ways(readings: DataFrame, target: str, files: int | None = None) -> None:
    """Replace the readings in ``target``, one table for queries by sensor and by day.

    A table has at least ``MIN_FILES`` files of rows sorted by sensor and time, more if they would grow too large. Readers see
    the earlier contents until the new ones are complete.
    """
    files = files or max(MIN_FILES, readings.count() // ROWS_PER_FILE)
    # Rows of one place are told apart by sensor and time, so that a busy sensor fills several files.
    order = ["place", "sensor_id", "measured_at"]
    laid_out = readings.withColumn("place", curve_place(readings)).repartitionByRange(files, *order) \
        .sortWithinPartitions("sensor_id", "measured_at").drop("place")
    commit_run(laid_out, target, complete=True)


def read_two_ways(spark: SparkSession, target: str) -> DataFrame:
    """The readings last written to ``target``."""
    return read_all_runs(spark, target, READINGS).select(*READINGS.fieldNames())
