"""Time windows over measurement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timeparts import whole_seconds

HOUR = "1 hour"


def tumbling_window(df: DataFrame, size: str = HOUR, slide: str | None = None,
                    time: str = "measured_at") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of the epoch-aligned half-open window.

    With ``slide`` each row is emitted once for every sliding window holding it.
    Empty windows produce no row.
    """
    w = F.window(time, size) if slide is None else F.window(time, size, slide)
    rest = [F.col(c) for c in df.columns]
    return (
        df.select(*rest, w.alias("_w"))
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def window_offset(df: DataFrame, time: str = "measured_at") -> DataFrame:
    """Adds ``x``: whole seconds of ``time`` (fraction dropped) since ``window_start``."""
    x = (whole_seconds(time) - whole_seconds("window_start")).cast("double")
    return df.withColumn("x", x)
