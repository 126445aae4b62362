"""Keeping result tables current: range replacement, keyed merges, incremental runs,
and day-partitioned measurement storage."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from roadpulse.config import fresh_work_dir, timestamp_lit
from roadpulse.functions.timeparts import hour_window_start, month_floor, shift_months, utc_date
from roadpulse.operators import window_metrics as wm
from roadpulse.operators.measurements import filter_valid, is_valid_reading
from roadpulse.operators.stored import latest_window_aggregates, latest_window_results
from roadpulse.schemas import AGGREGATES, READINGS, REGRESSION, WINDOW_KEY
from roadpulse.sources.layout import read_two_ways, write_two_ways
from roadpulse.sources.runs import commit_run, last_cut, read_all_runs, read_latest, read_ranges
from roadpulse.sources.tables import read_readings, read_written
from roadpulse.sources.days import DAY, with_day, write_days

REGRESSION_KEY = ["sensor_id", "window_start", "window_end"]
READINGS_BY_DAY = T.StructType(READINGS.fields + [T.StructField(DAY, T.DateType())])


def replace_regression_range(readings: DataFrame, target: str, lo: datetime, hi: datetime,
                             run_at: datetime | None = None) -> None:
    """Recompute regression windows starting in [lo, hi); they replace all earlier rows of that range.

    Only the fresh rows are written. :func:`read_regression_ranges` reads the table.
    """
    # Readings outside the range cannot fall into a window that starts inside it.
    start, end = timestamp_lit(lo), timestamp_lit(hi)
    relevant = readings.where((F.col("measured_at") >= start) & (F.col("measured_at") < end + F.expr("INTERVAL 1 HOUR")))
    fresh = wm.local_regression(relevant, run_at=run_at)
    commit_run(fresh.where((F.col("window_start") >= start) & (F.col("window_start") < end)), target, replaces=(lo, hi))


def read_regression_ranges(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a regression table that :func:`replace_regression_range` keeps up to date."""
    return read_ranges(spark, target, "window_start", REGRESSION)


def upsert_regression(fresh: DataFrame, target: str) -> None:
    """Merge regression rows into ``target`` by window key: every older row of a recomputed window gives way."""
    commit_run(fresh, target)


def read_regression_target(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a regression table that :func:`upsert_regression` fills."""
    return read_latest(spark, target, REGRESSION_KEY, REGRESSION)


def on_days(time: str, days: list[date]) -> Column:
    """Whether ``time`` lies on one of ``days``, as plain ranges that reach the scan."""
    spans: list[list[date]] = []
    for day in sorted(days):
        if spans and day == spans[-1][1]:
            spans[-1][1] += timedelta(days=1)
        else:
            spans.append([day, day + timedelta(days=1)])
    found = F.lit(False)
    for first, end in spans:
        low, high = (timestamp_lit(datetime(d.year, d.month, d.day)) for d in (first, end))
        found |= (F.col(time) >= low) & (F.col(time) < high)
    return found


def incremental_regression_run(readings: DataFrame, target: str, until: datetime | None = None,
                               run_at: datetime | None = None) -> int | None:
    """Process the readings that arrived after the last committed cut (up to ``until``).

    Every hourly window that a new valid reading falls in is recomputed from all
    valid readings received up to this run's cut. Its rows and the cut are
    committed in one record: a run stopped earlier changes nothing, and the next
    one does its work. Only the days of the touched windows are read. Returns the new cut.
    """
    prev = last_cut(readings.sparkSession, target)
    arrived = readings
    if prev is not None:
        arrived = arrived.where(F.col("ingested_at") > F.timestamp_micros(F.lit(prev)))
    if until is not None:
        arrived = arrived.where(F.col("ingested_at") <= timestamp_lit(until))
    day = F.when(is_valid_reading(), utc_date("measured_at"))
    cut, days = arrived.agg(F.max(F.unix_micros("ingested_at")), F.collect_set(day)).first()
    if cut is None:
        return prev
    received = readings.where((F.col("ingested_at") <= F.timestamp_micros(F.lit(cut))) & on_days("measured_at", days))
    affected = received.withColumn("window_start", hour_window_start("measured_at")) \
        .join(touched_windows(arrived), ["sensor_id", "window_start"], "left_semi").drop("window_start")
    commit_run(wm.local_regression(affected, run_at=run_at), target, cut)
    return cut


def catch_up(readings: DataFrame, target: str, steps: int = 4,
             run_at: datetime | None = None) -> int | None:
    """Process the backlog since the last committed cut in ``steps`` bounded runs.

    Cut points are approximate quantiles of the pending arrival times, so each run
    handles a similar share of the backlog; the last run takes everything left.
    Returns the final cut.
    """
    spark = readings.sparkSession
    prev = last_cut(spark, target)
    pending = readings if prev is None else readings.where(F.col("ingested_at") > F.timestamp_micros(F.lit(prev)))
    arrival = pending.select(F.unix_micros("ingested_at").cast("double").alias("t"))
    cuts = arrival.approxQuantile("t", [i / steps for i in range(1, steps)], 0.001) if steps > 1 else []
    for c in cuts:
        until = datetime.fromtimestamp(c / 1e6, tz=timezone.utc)
        incremental_regression_run(readings, target, until, run_at)
    return incremental_regression_run(readings, target, None, run_at)


def incremental_window_metrics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring an empty regression table up to date in four incremental runs; read it back."""
    work = fresh_work_dir(spark, "incremental_window_metrics")
    catch_up(read_readings(spark, tables_dir, with_arrival=True), f"{work}/regression", steps=4)
    return read_regression_target(spark, f"{work}/regression")


def archive_results(table: str, archive: str, latest: Callable[[DataFrame], DataFrame], schema: T.StructType, spark: SparkSession,
                    cutoff: datetime) -> None:
    """Keep only each window's latest result in ``table``, and move windows that start before ``cutoff`` to ``archive``.

    The archive is written first: a run that stops in between leaves windows in both, and the next run puts that right.
    """
    kept = latest(read_all_runs(spark, table, schema).select(*schema.fieldNames()))
    old = F.col("window_start") < timestamp_lit(cutoff)
    commit_run(kept.where(old), archive)
    commit_run(kept.where(~old), table, complete=True)


def archive_cutoff(*tables: DataFrame) -> datetime | None:
    """The first day of the month before the one with the latest window; None if there is no window."""
    starts = [t.select("window_start") for t in tables]
    latest = reduce(DataFrame.unionByName, starts).agg(F.max("window_start").alias("t"))
    micros = latest.select(F.unix_micros(shift_months(month_floor("t"), -1))).first()[0]
    return None if micros is None else datetime.fromtimestamp(micros / 1e6, tz=timezone.utc)


def archive_result_windows(spark: SparkSession, aggregates: str, regression: str, archive: str) -> DataFrame:
    """Archive both result tables, which hold committed runs, and list where each window's latest result now lies."""
    parts = {"aggregates": (aggregates, AGGREGATES, latest_window_aggregates),
             "regression": (regression, REGRESSION, latest_window_results)}
    cutoff = archive_cutoff(*[read_all_runs(spark, table, schema) for table, schema, _ in parts.values()])
    listed = []
    for result, (table, schema, latest) in parts.items():
        if cutoff is not None:
            archive_results(table, f"{archive}/{result}", latest, schema, spark, cutoff)
        for archived, place in ((False, table), (True, f"{archive}/{result}")):
            rows = read_latest(spark, place, WINDOW_KEY, schema)
            listed.append(rows.select(F.lit(result).alias("result"), *WINDOW_KEY, F.lit(archived).alias("archived"),
                                      "records_count", "calculated_at"))
    return reduce(DataFrame.unionByName, listed)


def touched_windows(arrived: DataFrame) -> DataFrame:
    """Distinct (sensor, hour window) of the valid readings among ``arrived``."""
    return filter_valid(arrived).select(
        "sensor_id", hour_window_start("measured_at").alias("window_start")).distinct()


def write_measurements_by_day(readings: DataFrame, target: str) -> None:
    """Write valid readings into day partitions, replacing the days present in the input and no others.

    Files are sorted by (sensor_id, measured_at). A stored day whose readings have all become invalid is left with a
    single row without values, since Spark replaces no partition by nothing; :func:`read_measurements_by_day` skips it.
    """
    spark = readings.sparkSession
    rows = with_day(readings.where("measured_at IS NOT NULL"), "measured_at")
    valid = filter_valid(rows)
    stored_days = read_written(spark, target, READINGS_BY_DAY).select(DAY).distinct().collect()
    if stored_days:
        emptied = rows.groupBy(DAY).agg(F.max(F.coalesce(is_valid_reading(), F.lit(False))).alias("any")).where("NOT any") \
            .join(spark.createDataFrame(stored_days, f"{DAY} date"), DAY, "left_semi")
        valid = valid.unionByName(emptied.select(DAY), allowMissingColumns=True)
    write_days(valid, target, ["sensor_id", "measured_at"])


def read_measurements_by_day(spark: SparkSession, target: str) -> DataFrame:
    """The readings of a day-partitioned table with their ``day``."""
    return read_written(spark, target, READINGS_BY_DAY).where("measured_at IS NOT NULL")


def write_measurements_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the day-partitioned write once into an empty folder and read it back."""
    target = fresh_work_dir(spark, "write_measurements_by_day") + "/measurements"
    write_measurements_by_day(read_readings(spark, tables_dir, with_arrival=True), target)
    return read_measurements_by_day(spark, target)


def write_measurements_two_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid readings so that queries by sensor and by day both skip most files, and read them back."""
    target = fresh_work_dir(spark, "write_measurements_two_ways") + "/measurements"
    write_two_ways(filter_valid(read_readings(spark, tables_dir, with_arrival=True)), target)
    return read_two_ways(spark, target)
