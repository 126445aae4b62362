"""Streaming jobs over a stream of readings in arrival order.

Sinks are Parquet folders. Appending sinks use Spark's file sink, which commits
each micro-batch once through its metadata log. Keyed sinks gain one committed run
per batch from ``foreachBatch`` and are merged when read, so a batch replayed after a
restart replaces its own rows instead of adding them twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from roadpulse.config import timestamp_lit
from roadpulse.functions.labels import TREND_THRESHOLD
from roadpulse.operators import checks
from roadpulse.operators import window_metrics as wm
from roadpulse.operators.measurements import filter_valid
from roadpulse.schemas import AGGREGATES, READINGS, REGRESSION, names
from roadpulse.sources.runs import MAX_RUNS, commit_bounded, commit_run, committed_runs, read_all_runs, read_latest

WINDOW_KEY = ["sensor_id", "window_start"]
COPY_KEY = ["sensor_id", "measured_at", "value"]


def reading_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Readings arriving as Parquet files under ``path``, oldest file first."""
    reader = spark.readStream.schema(READINGS).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_query(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that reads what there is and ends, or one that looks for new rows every half minute."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _batch_time() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def ingest_readings(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append valid readings, unchanged, to the measurements folder exactly once."""
    valid = filter_valid(stream).select(*names(READINGS))
    return start_query(valid.writeStream.format("parquet").option("path", sink).outputMode("append"),
                  checkpoint, available_now)


def _window_upsert(target: str, schema: StructType):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("calculated_at", timestamp_lit(_batch_time())).select(*names(schema))
        commit_bounded(rows, target, WINDOW_KEY, schema)
    return upsert


def read_windows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The current windows of a table that a window stream keeps."""
    return read_latest(spark, target, WINDOW_KEY, schema)


def _window_metrics(stream: DataFrame, size: str, threshold: float, retention: str | None) -> DataFrame:
    """Metrics of each window so far.

    Without ``retention`` every window stays open for late rows, and state grows with the windows. With it,
    windows that start more than ``retention`` before the latest one are closed, and rows for them are dropped.
    """
    points = wm.windowed_points(stream, size)
    if retention is not None:
        points = points.withWatermark("window_start", retention)
    return wm.with_fit(points.groupBy(*wm.KEY).agg(*wm.window_aggregate_columns()), threshold)


def window_aggregates_stream(stream: DataFrame, target: str, checkpoint: str, size: str = wm.HOUR,
                             available_now: bool = False, retention: str | None = None) -> StreamingQuery:
    """Hourly statistics kept current in ``target``; by default late rows update their window, none is dropped."""
    metrics = _window_metrics(stream, size, TREND_THRESHOLD, retention)
    cols = [c for c in names(AGGREGATES) if c != "calculated_at"]
    updates = metrics.select(*cols)
    writer = updates.writeStream.outputMode("update").foreachBatch(_window_upsert(target, AGGREGATES))
    return start_query(writer, checkpoint, available_now)


def local_regression_stream(stream: DataFrame, target: str, checkpoint: str, size: str = wm.HOUR,
                            threshold: float = TREND_THRESHOLD, available_now: bool = False,
                            retention: str | None = None) -> StreamingQuery:
    """Hourly local fits kept current in ``target`` from the running centred sums of each window."""
    metrics = _window_metrics(stream, size, threshold, retention)
    cols = [c for c in names(REGRESSION) if c != "calculated_at"]
    writer = metrics.select(*cols).writeStream.outputMode("update").foreachBatch(
        _window_upsert(target, REGRESSION))
    return start_query(writer, checkpoint, available_now)


def quality_counts_stream(stream: DataFrame, target: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Running source-quality counters and the gate status they imply, as one replaced row."""
    counts = stream.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("value") < 0.0).alias("negative_values"),
        F.count_if(F.col("measured_at").isNull()).alias("null_timestamps"),
    )
    status = F.when((F.col("negative_values") > 0) | (F.col("null_timestamps") > 0),
                    F.lit(checks.FAILED)).otherwise(F.lit(checks.SUCCESS))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("check_status", status).coalesce(1).write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("update").foreachBatch(replace)
    return start_query(writer, checkpoint, available_now)


def _earliest(readings: DataFrame) -> DataFrame:
    """One row per sensor, time and value: the first received. NULL equals NULL and NaN equals NaN."""
    return readings.groupBy(*COPY_KEY).agg(F.min("ingested_at").alias("ingested_at")).select(*names(READINGS))


def dedupe_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep one row per copy key (sensor, time, value): the earliest received.

    Each batch adds its distinct readings as one run; :func:`read_distinct_readings` joins the runs, so a
    copy that arrives later but was received earlier still wins, and a replayed batch changes nothing.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        commit_run(_earliest(batch), target)
        if len(committed_runs(batch.sparkSession, target)) > MAX_RUNS:
            commit_run(read_distinct_readings(batch.sparkSession, target), target, complete=True)

    return start_query(stream.writeStream.foreachBatch(add), checkpoint, available_now)


def read_distinct_readings(spark: SparkSession, target: str) -> DataFrame:
    """The readings that :func:`dedupe_stream` has kept in ``target``."""
    return _earliest(read_all_runs(spark, target, READINGS))


def watermarked_windows_stream(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "1 hour",
                               size: str = wm.HOUR, available_now: bool = False) -> StreamingQuery:
    """Emit each window's statistics once, when the event-time watermark passes its end plus ``lateness``.

    Rows arriving after that are dropped; state of closed windows is freed.
    """
    valid = filter_valid(stream).withWatermark("measured_at", lateness)
    grouped = valid.groupBy("sensor_id", F.window("measured_at", size).alias("w")).agg(
        F.count(F.lit(1)).alias("records_count"), F.avg("value").alias("avg_cars_per_hour"),
        F.min("value").alias("min_cars_per_hour"), F.max("value").alias("max_cars_per_hour"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("stddev_cars_per_hour"))
    out = grouped.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "records_count", "avg_cars_per_hour", "min_cars_per_hour", "max_cars_per_hour",
                         "stddev_cars_per_hour")
    return start_query(out.writeStream.format("parquet").option("path", sink).outputMode("append"),
                  checkpoint, available_now)
