"""Streaming jobs: results equal the batch queries, whatever the batches and restarts."""

import os
import shutil

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from roadpulse.operators import window_metrics as wm
from roadpulse.operators.measurements import filter_valid
from roadpulse.schemas import AGGREGATES, READINGS, REGRESSION
from roadpulse.streaming import jobs
from tests.helpers import rows_of, split_in_arrival_order


def _run_in_two_stages(spark, data_root, tmp, start, parts=6, first=2):
    """Feed the odd readings as ``parts`` files, one per batch; stop after ``first`` files, then resume."""
    staged, source = f"{tmp}/staged", f"{tmp}/source"
    os.makedirs(staged)
    os.makedirs(source)
    files = split_in_arrival_order(f"{data_root}/odd/readings.parquet", staged, parts)
    sink, ck = f"{tmp}/sink", f"{tmp}/ck"
    for batch in (files[:first], files[first:]):
        for f in batch:
            shutil.copy(f, source)
        q = start(jobs.reading_stream(spark, source, files_per_batch=1), sink, ck)
        q.awaitTermination()
        assert q.exception() is None
    return sink


def _batch(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/readings.parquet")


def test_window_aggregates_stream_equals_batch(spark, data_root, tmp_path):
    sink = _run_in_two_stages(spark, data_root, str(tmp_path),
                              lambda s, o, c: jobs.window_aggregates_stream(s, o, c, available_now=True))
    got = jobs.read_windows(spark, sink, AGGREGATES)
    want = wm.window_aggregates(_batch(spark, data_root))
    a, b = rows_of(got, ("calculated_at",)), rows_of(want, ("calculated_at",))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4]
        assert x[4:] == pytest.approx(y[4:], rel=1e-9, abs=1e-9)


def test_local_regression_stream_equals_batch(spark, data_root, tmp_path):
    sink = _run_in_two_stages(spark, data_root, str(tmp_path),
                              lambda s, o, c: jobs.local_regression_stream(s, o, c, available_now=True))
    got = rows_of(jobs.read_windows(spark, sink, REGRESSION), ("calculated_at",))
    want = rows_of(wm.local_regression(_batch(spark, data_root)), ("calculated_at",))
    assert len(got) == len(want)
    for x, y in zip(got, want):
        assert x[:4] == y[:4] and x[7] == y[7]
        assert x[4:7] == pytest.approx(y[4:7], rel=1e-7, abs=1e-7)


def test_ingest_stream_is_exactly_once(spark, data_root, tmp_path):
    sink = _run_in_two_stages(spark, data_root, str(tmp_path),
                              lambda s, o, c: jobs.ingest_readings(s, o, c, available_now=True))
    got = rows_of(spark.read.schema(READINGS).parquet(sink))
    assert got == rows_of(filter_valid(_batch(spark, data_root)))


def test_dedupe_stream_keeps_first_arrival(spark, data_root, tmp_path):
    sink = _run_in_two_stages(spark, data_root, str(tmp_path),
                              lambda s, o, c: jobs.dedupe_stream(s, o, c, available_now=True))
    got = rows_of(jobs.read_distinct_readings(spark, sink))
    want = _batch(spark, data_root).groupBy("sensor_id", "measured_at", "value").agg(
        F.min("ingested_at").alias("ingested_at"))
    assert got == rows_of(want)


def test_watermarked_windows_emit_each_window_once(spark, data_root, tmp_path):
    sink = _run_in_two_stages(spark, data_root, str(tmp_path),
                              lambda s, o, c: jobs.watermarked_windows_stream(s, o, c, available_now=True))
    out = spark.read.parquet(sink)
    assert out.count() > 0
    assert out.count() == out.select("sensor_id", "window_start").distinct().count()


def test_bounded_state_keeps_on_time_rows(spark, data_root, tmp_path):
    sink = _run_in_two_stages(spark, data_root, str(tmp_path),
                              lambda s, o, c: jobs.window_aggregates_stream(s, o, c, available_now=True,
                                                                            retention="400 days"))
    got = jobs.read_windows(spark, sink, AGGREGATES).agg(F.sum("records_count")).first()[0]
    assert got == filter_valid(_batch(spark, data_root)).count()


def test_retention_closes_old_windows(spark, tmp_path):
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    source = f"{tmp_path}/source"
    for hour in (0, 30, 60, 0):  # the last reading comes days after its window
        at = start + timedelta(hours=hour)
        spark.createDataFrame([(1, at, 5.0, at)], READINGS).coalesce(1).write.mode("append").parquet(source)
        jobs.window_aggregates_stream(jobs.reading_stream(spark, source), f"{tmp_path}/sink", f"{tmp_path}/ck",
                                      available_now=True, retention="2 hours").awaitTermination()
    got = jobs.read_windows(spark, f"{tmp_path}/sink", AGGREGATES).select("records_count").collect()
    assert [r.records_count for r in got] == [1, 1, 1]
