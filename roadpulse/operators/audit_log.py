"""Analyses of the quality-check audit log.

The log may hold rows inserted twice; identical rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Integer fields that check details carry as comma-separated name=value pairs.
DETAIL_FIELDS = ["rows_count", "total_rows", "negative_values", "null_timestamps", "aggregates",
                 "regression_rows"]


def check_log_summary(log: DataFrame) -> DataFrame:
    """Per check: attempts, failures, latest time and the status then ('failed' wins a tie)."""
    rows = log.distinct()
    failed = F.col("check_status") == "failed"
    last = F.max(F.struct(F.col("checked_at"), failed.alias("f"), F.col("check_status")))
    return rows.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        last.alias("_last"),
    ).select("check_name", "attempts", "failures",
             F.col("_last.check_status").alias("last_status"),
             F.col("_last.checked_at").alias("last_checked_at"))


def check_failure_streaks(log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed attempts per check (failed first at equal times).

    Gaps-and-islands: an attempt's position among all attempts minus its position
    among failed attempts is constant along a run of failures.
    """
    rows = log.distinct().withColumn("_failed", F.col("check_status") == "failed")
    order = [F.col("checked_at"), F.col("_failed").desc(), F.col("check_status"), F.col("details")]
    pos_all = F.row_number().over(Window.partitionBy("check_name").orderBy(*order))
    pos_failed = F.row_number().over(Window.partitionBy("check_name", "_failed").orderBy(*order))
    runs = rows.withColumn("_island", pos_all - pos_failed).where("_failed")
    return runs.groupBy("check_name", "_island").agg(
        F.min("checked_at").alias("streak_start"),
        F.max("checked_at").alias("streak_end"),
        F.count(F.lit(1)).alias("failures"),
    ).drop("_island")


def detail_value(details: str, name: str) -> F.Column:
    """Integer of the ``name=<int>`` item in a comma-separated details text, else NULL."""
    pattern = rf"(?:^|,)\s*{name}=([+-]?[0-9]+)\s*(?:,|$)"
    text = F.regexp_extract(F.col(details), pattern, 1)
    return F.when(text != "", text.try_cast("long"))


def parse_check_details(log: DataFrame) -> DataFrame:
    """The audit log's detail text as numeric columns, one row per distinct entry."""
    rows = log.distinct()
    return rows.select("check_name", "check_status", "checked_at",
                       *[detail_value("details", n).alias(n) for n in DETAIL_FIELDS])
