"""Laws that tie queries together: idempotence and totals that must agree."""

from pyspark.sql import functions as F

from roadpulse.operators import stored
from roadpulse.plans import prepare_queries, reading_queries, stored_queries
from tests.helpers import rows_of


def test_latest_window_results_is_idempotent_and_a_subset(spark, data_root):
    d = f"{data_root}/odd"
    once = stored_queries.latest_window_results(spark, d)
    assert rows_of(stored.latest_window_results(once)) == rows_of(once)
    stored_rows = spark.read.parquet(f"{d}/stored_regression.parquet")
    assert once.exceptAll(stored_rows).count() == 0


def test_parse_failure_counts_add_up(spark, data_root):
    d = f"{data_root}/odd"
    f = prepare_queries.feed_parse_failures(spark, d)
    bad = f.where(F.col("lines") != F.col("bad_time") + F.col("bad_value") + F.col("out_of_period")
                  + F.col("below_min") + F.col("kept")).count()
    assert bad == 0
    kept = f.agg(F.sum("kept")).first()[0]
    totals = prepare_queries.preparation_totals(spark, d).first()
    assert kept == totals.output_rows
    assert f.agg(F.sum("lines")).first()[0] == totals.input_rows
    assert prepare_queries.sensor_row_counts(spark, d).agg(F.sum("rows")).first()[0] == totals.output_rows


def test_rollup_levels_agree(spark, data_root):
    r = reading_queries.rollup_window_stats(spark, f"{data_root}/odd")
    total = r.where("level = 'all'").first().readings
    assert r.where("level = 'sensor'").agg(F.sum("readings")).first()[0] == total
    assert r.where("level = 'sensor_day'").agg(F.sum("readings")).first()[0] == total


def test_validation_summary_partitions_each_sensor(spark, data_root):
    s = reading_queries.reading_validation_summary(spark, f"{data_root}/odd").where("sensor_id IS NOT NULL")
    failing = F.col("null_time") + F.col("null_value") + F.col("not_finite") + F.col("negative")
    # Rules can overlap only through the sensor or time, which are present here except null_time.
    assert s.where(F.col("valid") + failing < F.col("total_rows")).count() == 0
