"""Typing, validation and splitting of raw measurement rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

INF = float("inf")

# Rejection reasons in the order they are tested; the first that holds is reported.
REJECTION_REASONS = ["null_sensor", "null_time", "null_value", "not_finite", "negative"]


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly ``names`` (matched by name), failing with the missing ones listed."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    return df.select(*names)


def cast_measurements(df: DataFrame) -> DataFrame:
    """Normalise to ``sensor_id BIGINT, measured_at TIMESTAMP, value DOUBLE`` (bad casts -> NULL).

    Other columns are carried along unchanged.
    """
    rest = [c for c in df.columns if c not in ("sensor_id", "measured_at", "value")]
    return df.select(
        F.col("sensor_id").try_cast("long").alias("sensor_id"),
        # A timestamp stays the column it is, so that a stream's watermark survives.
        F.col("measured_at") if df.schema["measured_at"].dataType == TimestampType()
        else F.col("measured_at").try_cast("timestamp").alias("measured_at"),
        F.col("value").try_cast("double").alias("value"),
        *rest,
    )


def is_valid_reading(sensor: str = "sensor_id", time: str = "measured_at", value: str = "value") -> Column:
    """Sensor, time and value present; value finite and at least 0.

    ``value < inf`` also rejects NaN, which Spark orders above every number, so the
    whole predicate is a conjunction of simple comparisons that Parquet can push down.
    """
    v = F.col(value)
    return F.col(sensor).isNotNull() & F.col(time).isNotNull() & (v >= 0.0) & (v < INF)


def filter_valid(df: DataFrame) -> DataFrame:
    """Rows the window job may use. Zeros and repeated rows stay."""
    return df.where(is_valid_reading())


def rejection_reason(sensor: str = "sensor_id", time: str = "measured_at", value: str = "value") -> Column:
    """The first validation rule a row fails, or NULL for a valid row."""
    v = F.col(value)
    return (
        F.when(F.col(sensor).isNull(), F.lit("null_sensor"))
        .when(F.col(time).isNull(), F.lit("null_time"))
        .when(v.isNull(), F.lit("null_value"))
        .when(F.isnan(v) | (F.abs(v) == INF), F.lit("not_finite"))
        .when(v < 0.0, F.lit("negative"))
    )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``; valid rows get NULL. Every row keeps its identity."""
    return df.withColumn("reason", rejection_reason())
