"""Tables partitioned by UTC day.

``write_days`` replaces the days present in its input with Spark's dynamic partition overwrite. Spark
swaps the day folders one after another when the job commits, so a stop in that moment leaves
some days new and others old; running the job again completes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timeparts import utc_date

DAY = "day"


def with_day(df: DataFrame, time: str) -> DataFrame:
    """Adds ``day``, the UTC date of ``time``."""
    return df.withColumn(DAY, utc_date(time))


def write_days(df: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Replace the day partitions present in ``df``; other days stay as they are.

    Rows are gathered by day, and Spark splits days too large for one task, so that the number of files follows
    the size of the data. Each file is sorted by ``sort_by``.
    """
    (df.hint("rebalance", F.col(DAY)).sortWithinPartitions(DAY, *sort_by).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path))
