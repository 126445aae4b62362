"""Column names and Spark schemas of the stored tables."""

from pyspark.sql import types as T

MEASUREMENTS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

READINGS = T.StructType(MEASUREMENTS.fields + [T.StructField("ingested_at", T.TimestampType())])

WINDOW_KEY = ["sensor_id", "window_start", "window_end"]

AGGREGATES = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("records_count", T.LongType()),
    T.StructField("avg_cars_per_hour", T.DoubleType()),
    T.StructField("min_cars_per_hour", T.DoubleType()),
    T.StructField("max_cars_per_hour", T.DoubleType()),
    T.StructField("stddev_cars_per_hour", T.DoubleType()),
    T.StructField("calculated_at", T.TimestampType()),
])

REGRESSION = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("records_count", T.LongType()),
    T.StructField("slope_per_second", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("r2_score", T.DoubleType()),
    T.StructField("trend_label", T.StringType()),
    T.StructField("calculated_at", T.TimestampType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("check_status", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("checked_at", T.TimestampType()),
])

FEED_COLUMNS = ["sensor_id", "measured_at", "value"]


def names(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
