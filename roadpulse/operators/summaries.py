"""Small mergeable summaries of an hour's readings, from which any longer period is answered.

A summary holds the exact number of readings, a KLL sketch of their values and a HyperLogLog sketch of the sensors. Merging
sketches gives the sketch of all their readings, so a month is computed from some hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.timeparts import hour_window_start

#: Ranks of a quantile are off by about 0.5 per cent at this size, and counts of sensors by 0.8 per cent.
VALUE_SKETCH_SIZE = 800
SENSOR_SKETCH_BITS = 14

SUMMARIES = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("readings", T.LongType()),
                          T.StructField("value_sketch", T.BinaryType()), T.StructField("sensor_sketch", T.BinaryType())])


def hourly_summaries(valid: DataFrame) -> DataFrame:
    """One row for each UTC hour with a reading, over all sensors."""
    return valid.groupBy(hour_window_start("measured_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.kll_sketch_agg_double("value", F.lit(VALUE_SKETCH_SIZE)).alias("value_sketch"),
        F.hll_sketch_agg("sensor_id", F.lit(SENSOR_SKETCH_BITS)).alias("sensor_sketch"))


def merge_summaries(summaries: DataFrame, *period: Column | str) -> DataFrame:
    """Combine hourly summaries into one for each ``period``; no reading is needed again."""
    return summaries.groupBy(*period).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("value_sketch", F.lit(VALUE_SKETCH_SIZE)).alias("value_sketch"),
        F.hll_union_agg("sensor_sketch").alias("sensor_sketch"))


def quantile(share: float) -> Column:
    """The value below which about ``share`` of a summary's readings lie."""
    return F.kll_sketch_get_quantile_double("value_sketch", F.lit(share))


def active_sensors() -> Column:
    """About how many sensors a summary's readings come from."""
    return F.hll_sketch_estimate("sensor_sketch")
