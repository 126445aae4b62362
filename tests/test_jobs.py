"""Sinks and jobs: gates, audit log, preparation, file splits, day partitions, merges."""

import glob
import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from roadpulse.functions.timeparts import shift_months
from roadpulse.operators import prepare as prep_ops
from roadpulse.operators import window_metrics as wm
from roadpulse.operators.clusters import kmeans
from roadpulse.operators.fit_quality import residual_outliers
from roadpulse.operators.forecast import next_hour_forecast
from roadpulse.operators.profiling import rollup_stats, value_histogram
from roadpulse.plans import gate_queries, maintenance, prepare_queries
from roadpulse.schemas import MEASUREMENTS, READINGS
from tests.helpers import rows_of

UTC = timezone.utc


def _clean(spark, data_root):
    r = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    return r.where("sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value >= 0 AND value < double('inf')")


# Made-up export lines for the preparation rules; each row notes why it is kept or dropped.
FEED = [
    ("9", "2023-01-31 23:59:59", "10"),       # before the period
    ("9", "2023-02-01 00:00:00", "10"),       # start is inclusive -> 1, 02-01 00:00
    ("9", "2023-03-31 12:00:00", "20"),       # overflows February -> 2, 03-03 12:00
    ("", "2023-04-02T06:00:00", " 1.0 "),     # id ignored, minimum inclusive -> 3, 02-02 06:00
    ("9", "2023-05-05 00:00:00", "0"),        # outage zero
    ("9", "not-a-date", "5"),                 # bad time
    ("9", "2023-05-06 00:00:00", "abc"),      # bad value
    ("9", "2023-05-07 00:00:00", "NaN"),      # NaN dropped
    ("9", "2023-06-30 23:59:59.25", "30"),    # last second -> 5, 03-02 23:59:59.25
    ("9", "2023-07-01 00:00:00", "40"),       # end is exclusive
    ("9", "2023-02-30 00:00:00", "40"),       # impossible date
    ("9", "2023-03-01 00:00:00", "1,234.5"),  # junk number
]


def test_preparation_requires_columns(spark):
    raw = spark.createDataFrame([("1", "x")], "sensor_id string, measured_at string")
    with pytest.raises(ValueError, match="value"):
        prep_ops.virtual_sensors(raw, prep_ops.Preparation(start=date(2023, 2, 1)))


def test_load_measurements_table_appends(spark, data_root, tmp_path):
    from roadpulse.sources.catalog import append_sorted, create_table
    rows = prepare_queries.prepared(spark, f"{data_root}/sf0.001")
    table = create_table(spark, "measurements_history", f"{tmp_path}/m", database="loadtest")
    append_sorted(rows, table, "measurements_history")
    append_sorted(rows, table, "measurements_history")
    assert spark.table(table).count() == 2 * rows.count()


def test_day_partitions_replace_only_input_days(spark, data_root, tmp_path):
    src = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    target = f"{tmp_path}/by_day"
    maintenance.write_measurements_by_day(src, target)
    first = rows_of(spark.read.parquet(target))
    maintenance.write_measurements_by_day(src.where(F.dayofmonth("measured_at") == 2), target)
    assert rows_of(spark.read.parquet(target)) == first
    assert len({os.path.basename(p) for p in glob.glob(f"{target}/day=*")}) > 1


def test_a_day_without_valid_readings_loses_its_stored_rows(spark, tmp_path):
    target = f"{tmp_path}/by_day"
    first, second = datetime(2025, 3, 1, 12), datetime(2025, 3, 2, 12)
    both = spark.createDataFrame([(1, first, 5.0, first), (1, second, 6.0, second)], READINGS)
    maintenance.write_measurements_by_day(both, target)
    maintenance.write_measurements_by_day(spark.createDataFrame([(1, second, -1.0, second)], READINGS), target)
    assert [r.value for r in maintenance.read_measurements_by_day(spark, target).collect()] == [5.0]


def test_export_to_trends_holds_every_prepared_row(spark, data_root):
    d = f"{data_root}/sf0.001"
    found = gate_queries.export_to_trends(spark, d)
    assert found.agg(F.sum("records_count")).first()[0] == prepare_queries.prepared(spark, d).count() > 0


@pytest.mark.parametrize("cuts", [1, 3])
def test_incremental_runs_equal_full_computation(spark, data_root, tmp_path, cuts):
    d = f"{data_root}/odd"
    readings = spark.read.parquet(f"{d}/readings.parquet")
    t = readings.select(F.unix_micros("ingested_at").cast("double").alias("t"))
    points = t.approxQuantile("t", [i / cuts for i in range(1, cuts)], 0.0) if cuts > 1 else []
    target = f"{tmp_path}/reg"
    for p in points:
        maintenance.incremental_regression_run(readings, target,
                                               datetime.fromtimestamp(p / 1e6, tz=UTC))
    maintenance.incremental_regression_run(readings, target)
    maintenance.incremental_regression_run(readings, target)  # nothing new: no change
    got = maintenance.read_regression_target(spark, target)
    want = wm.local_regression(readings)
    a, b = rows_of(got, ("calculated_at",)), rows_of(want, ("calculated_at",))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x[7] == y[7]
        assert x[4:7] == pytest.approx(y[4:7], rel=1e-9, abs=1e-9)


def test_arrival_filter_reaches_the_scan(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/odd/readings.parquet")
    new = readings.where((F.col("ingested_at") > F.timestamp_micros(F.lit(5))) & maintenance.on_days(
        "measured_at", [date(2025, 3, 2), date(2025, 3, 1), date(2025, 5, 1)]))
    pushed = new._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    assert "GreaterThan(ingested_at" in pushed and "Or(And(GreaterThanO" in pushed


def test_create_tables_declares_the_four_tables(spark, tmp_path):
    from roadpulse.sources.catalog import create_tables
    names = create_tables(spark, str(tmp_path), database="declared")
    assert set(names) == {"measurements_history", "traffic_window_aggregates", "traffic_local_regression",
                          "pipeline_quality_checks"}
    cols = spark.table(names["traffic_local_regression"]).columns
    assert cols[-2:] == ["trend_label", "calculated_at"]
    create_tables(spark, str(tmp_path), database="declared")  # idempotent


def test_catch_up_in_steps_then_resume(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    readings = spark.read.parquet(f"{d}/readings.parquet")
    first = readings.where(F.col("ingested_at") < F.lit(datetime(2025, 4, 15, tzinfo=UTC)))
    target = f"{tmp_path}/reg"
    maintenance.catch_up(first, target, steps=3)  # backlog up to mid-April
    maintenance.catch_up(readings, target, steps=2)  # the rest arrives later
    got = rows_of(maintenance.read_regression_target(spark, target), ("calculated_at",))
    want = rows_of(wm.local_regression(readings), ("calculated_at",))
    assert [r[:4] + r[7:] for r in got] == [r[:4] + r[7:] for r in want]
    for x, y in zip(got, want):
        assert x[4:7] == pytest.approx(y[4:7], rel=1e-9, abs=1e-9)


def test_twelve_months_give_twelve_series(spark):
    lines = [("f", i, "1", f"2024-{i:02d}-03 00:00:00", "5.0", None, None) for i in range(1, 13)]
    raw = spark.createDataFrame(lines, "file_name string, line_no long, sensor_id string, measured_at string, value string, "
                                       "lane string, note string")
    got = prep_ops.virtual_sensors(raw, prep_ops.Preparation(start=date(2024, 1, 1), months=12, max_sensors=None))
    assert sorted(r.sensor_id for r in got.collect()) == list(range(1, 13))


def test_preparation_without_kept_rows_warns(spark, data_root, caplog):
    raw = spark.read.parquet(f"{data_root}/odd/feed_rows.parquet").limit(0)
    assert tuple(prep_ops.preparation_totals(raw, prep_ops.Preparation(start=date(2024, 1, 1))).first()) == (0, 0)
    assert "kept no rows" in caplog.text


def test_every_cluster_has_a_sensor(spark):
    same = spark.createDataFrame([(i, [1.0] * 24) for i in range(6)], "sensor_id long, v array<double>")
    assert {r.cluster for r in kmeans(same).collect()} == {0, 1, 2, 3}


def test_small_spike_on_a_steep_line_is_found(spark):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [(1, start + timedelta(seconds=i), 1000.0 * i + (0.001 if i == 50 else 0.0)) for i in range(100)]
    readings = spark.createDataFrame(rows, MEASUREMENTS)
    assert [r.value for r in residual_outliers(readings).collect()] == [50000.001]
    assert residual_outliers(readings.where("value != 50000.001")).count() == 0


def test_totals_of_no_readings_are_one_row(spark):
    got = rollup_stats(spark.createDataFrame([], MEASUREMENTS)).collect()
    assert [(r.level, r.sensor_id, r.readings) for r in got] == [("all", None, 0)]


def test_sliding_windows_have_the_asked_length(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/odd/readings.parquet")
    got = wm.sliding_window_regression(readings, size="2 hours", slide="30 minutes")
    assert {r[0].total_seconds() for r in got.select(F.expr("window_end - window_start")).distinct().collect()} == {7200}


def test_months_shift_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        at = spark.range(1).select(F.expr("timestamp'2025-03-01 03:00:00Z'").alias("t"))
        assert at.select(F.unix_seconds(shift_months("t", 1))).first()[0] == datetime(2025, 4, 1, 3, tzinfo=UTC).timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("limit, sensors", [(5, 5), (None, 7)])
def test_seven_months_give_as_many_sensors_as_allowed(spark, limit, sensors):
    rows = [("x", f"2025-0{month}-10 00:00:00", "5.0") for month in range(1, 9)]
    prep = prep_ops.Preparation(date(2025, 1, 1), months=7, max_sensors=limit)
    found = prep_ops.virtual_sensors(spark.createDataFrame(rows, "sensor_id string, measured_at string, value string"), prep)
    assert sorted(r.sensor_id for r in found.collect()) == list(range(1, sensors + 1))


def test_bins_of_any_size_of_value(spark):
    values = [0.0, 249.9, 250.0, 1e22, 749.9999999999999]
    rows = [(1, datetime(2025, 3, 1, tzinfo=UTC), v) for v in values]
    found = value_histogram(spark.createDataFrame(rows, MEASUREMENTS)).collect()
    assert sorted((r.bin_lower, r.readings) for r in found) == [(0.0, 2), (250.0, 1), (500.0, 1), (1e22, 1)]


def test_forecast_learns_the_weekday(spark):
    start = datetime(2025, 3, 3, tzinfo=UTC)
    rows = [(s, start + timedelta(hours=h), (100.0 + 10 * (h % 24)) * (0.3 if h // 24 % 7 >= 5 else 1.0) * s)
            for s in (1, 2) for h in range(0, 24 * 70, 2)]
    hourly = spark.createDataFrame(rows, "sensor_id long, window_start timestamp, avg_cars_per_hour double")
    found = next_hour_forecast(hourly, start + timedelta(days=56)).toPandas()
    assert len(found) == 2 * 12 * 14 and (found.predicted - found.actual).abs().mean() < 0.05 * found.actual.mean()
