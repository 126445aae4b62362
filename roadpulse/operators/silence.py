"""Silences of sensors, judged by the clock that all arriving rows move.

What is kept of a sensor is its periods of life: stretches without a silence. Merging periods gives the same result in any
order and however often a row is seen, so late rows close a gap between two periods and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SILENCE_SECONDS = 600

LIFE = T.StructType([T.StructField("sensor_id", T.LongType()), T.StructField("first_seen", T.TimestampType()),
                     T.StructField("last_seen", T.TimestampType())])


def signs_of_life(rows: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Arriving rows as short periods of life, at most one for each sensor and ``silence_seconds``.

    Rows without a sensor are kept under a null one: they move the clock.
    """
    part = F.floor(F.unix_micros("ingested_at") / F.lit(silence_seconds * 1_000_000))
    return rows.where("ingested_at IS NOT NULL").groupBy("sensor_id", part.alias("part")).agg(
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen")).drop("part")


def merge_life(periods: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Join each sensor's periods that no silence of more than ``silence_seconds`` separates."""
    in_time = Window.partitionBy("sensor_id").orderBy("first_seen", "last_seen")
    reached = F.max("last_seen").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.unix_micros("first_seen") - F.unix_micros(reached) > silence_seconds * 1_000_000)
    number = F.sum(F.col("opens").cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return periods.withColumn("opens", opens).withColumn("number", number).groupBy("sensor_id", "number").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).select(*LIFE.fieldNames())


def silences(life: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Each silence in merged periods of life: ``sensor_id``, ``last_seen``, and ``alert_at`` when it had lasted long enough.

    A sensor's last period is followed by a silence only if the latest row of any sensor came long enough after it.
    """
    clock = life.agg(F.max("last_seen").alias("clock"))
    returned = F.lead("first_seen").over(Window.partitionBy("sensor_id").orderBy("first_seen"))
    lasted = F.unix_micros("clock") - F.unix_micros("last_seen") > silence_seconds * 1_000_000
    return life.where("sensor_id IS NOT NULL").withColumn("returned", returned).join(F.broadcast(clock)) \
        .where(F.col("returned").isNotNull() | lasted) \
        .select("sensor_id", "last_seen", (F.col("last_seen") + F.make_dt_interval(secs=F.lit(silence_seconds))).alias("alert_at"))
