"""Physical plan shape of the core jobs: pushed filters, one shuffle, no Python evaluation."""

import pytest

from roadpulse.operators import prepare as prep_ops
from roadpulse.operators import window_metrics as wm
from roadpulse.plans import prepare_queries, sequence_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _readings(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")


@pytest.mark.parametrize("job", [wm.local_regression, wm.window_aggregates, wm.regression_moments])
def test_window_job_has_one_exchange_and_pushed_filters(spark, data_root, job):
    plan = _plan(job(_readings(spark, data_root)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    pushed = plan.split("PushedFilters: [")[1]
    for f in ("IsNotNull(sensor_id)", "IsNotNull(measured_at)", "GreaterThanOrEqual(value,0.0)"):
        assert f in pushed
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_preparation_has_no_exchange(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/feed_rows.parquet")
    plan = _plan(prep_ops.virtual_sensors(raw, prepare_queries.PREPARATION))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_reports_push_sensor_filter_into_scan(spark, data_root):
    from roadpulse.plans import stored_queries
    plan = _plan(stored_queries.avg_series(spark, f"{data_root}/sf0.001"))
    assert "In(sensor_id, [3,4,5])" in plan


@pytest.mark.parametrize("query", [sequence_queries.gap_detection, sequence_queries.session_windows])
def test_silences_shuffle_time_slots_instead_of_readings(spark, data_root, query):
    below_first_shuffle = _plan(query(spark, f"{data_root}/sf0.001")).split("Exchange ")[-1]
    assert "partial_min(measured_at" in below_first_shuffle
