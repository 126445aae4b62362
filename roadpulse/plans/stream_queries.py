"""Streaming jobs run over the readings table until it is consumed, their sinks read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.config import fresh_work_dir
from roadpulse.schemas import AGGREGATES, READINGS, REGRESSION
from roadpulse.sources.tables import table_path
from roadpulse.streaming import alerts, jobs

Starter = Callable[[DataFrame, str, str], StreamingQuery]


def run_to_end(spark: SparkSession, source: str, name: str, start: Starter) -> str:
    """Run a streaming job over everything now in ``source``; returns its sink folder."""
    work = fresh_work_dir(spark, name)
    query = start(jobs.reading_stream(spark, source), f"{work}/sink", f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return f"{work}/sink"


def _readings(tables_dir: str) -> str:
    # The file stream source watches folders or glob patterns; a one-character
    # class turns the single table file into a pattern that matches only it.
    path = table_path(tables_dir, "readings")
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings into the measurements folder, valid rows only, exactly once."""
    sink = run_to_end(spark, _readings(tables_dir), "stream_ingest_readings",
                      lambda s, out, ck: jobs.ingest_readings(s, out, ck, available_now=True))
    return spark.read.schema(READINGS).parquet(sink)


def stream_window_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings into hourly statistics kept current by window key."""
    sink = run_to_end(spark, _readings(tables_dir), "stream_window_aggregates",
                      lambda s, out, ck: jobs.window_aggregates_stream(s, out, ck, available_now=True))
    return jobs.read_windows(spark, sink, AGGREGATES)


def stream_local_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings into hourly local fits kept current by window key."""
    sink = run_to_end(spark, _readings(tables_dir), "stream_local_regression",
                      lambda s, out, ck: jobs.local_regression_stream(s, out, ck, available_now=True))
    return jobs.read_windows(spark, sink, REGRESSION)


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings into running source-quality counters and gate status."""
    sink = run_to_end(spark, _readings(tables_dir), "stream_quality_counts",
                      lambda s, out, ck: jobs.quality_counts_stream(s, out, ck, available_now=True))
    return spark.read.parquet(sink).select("total_rows", "negative_values", "null_timestamps", "check_status")


def stream_dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings keeping the earliest received copy of each reading."""
    sink = run_to_end(spark, _readings(tables_dir), "stream_dedupe_readings",
                      lambda s, out, ck: jobs.dedupe_stream(s, out, ck, available_now=True))
    return jobs.read_distinct_readings(spark, sink)


def stream_watermarked_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream hourly statistics emitted once per window after an hour of allowed lateness."""
    sink = run_to_end(spark, _readings(tables_dir), "stream_watermarked_windows",
                      lambda s, out, ck: jobs.watermarked_windows_stream(s, out, ck, available_now=True))
    return spark.read.parquet(sink)


def silent_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings and alert once for each silence of a sensor of more than ten minutes."""
    sink = run_to_end(spark, _readings(tables_dir), "silent_sensor_alerts",
                      lambda s, out, ck: alerts.silence_alerts_stream(s, out, ck, available_now=True))
    return alerts.read_silence_alerts(spark, sink)
