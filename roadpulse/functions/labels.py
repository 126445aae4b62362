"""Labels derived from fitted values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TREND_THRESHOLD = 0.01  # cars/hour per second; both comparisons are strict


def trend_label(slope: Column | str, threshold: float = TREND_THRESHOLD) -> Column:
    """'growing' above ``threshold``, 'falling' below its negative, else 'stable'."""
    s = F.col(slope) if isinstance(slope, str) else slope
    return (
        F.when(s > threshold, F.lit("growing"))
        .when(s < -threshold, F.lit("falling"))
        .otherwise(F.lit("stable"))
    )


def series_name(sensor_id: Column | str) -> Column:
    """Chart series name: 'sensor_' followed by the id in plain digits."""
    c = F.col(sensor_id) if isinstance(sensor_id, str) else sensor_id
    return F.concat(F.lit("sensor_"), c.cast("string"))
