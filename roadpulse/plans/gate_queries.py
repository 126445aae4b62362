"""Quality gates and the gated window job over a folder of stored tables.

Each query runs its job into fresh folders under the session's shared
checkpoint folder and returns what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import fresh_work_dir
from roadpulse.operators import checks
from roadpulse.plans import prepare_queries
from roadpulse.plans.window_job import ResultTables, gated_run as run_gated, matched_results
from roadpulse.plans.window_job import write_window_metrics as run_write
from roadpulse.schemas import MEASUREMENTS
from roadpulse.sources import audit
from roadpulse.sources.audit import CheckFailed, gate, read_audit_log
from roadpulse.sources.tables import read_readings, read_table, read_written

SOURCE = "readings"


def _gate_into_fresh_log(spark: SparkSession, name: str, check: DataFrame) -> DataFrame:
    log = fresh_work_dir(spark, name) + "/audit_log"
    try:
        gate(check, log)
    except CheckFailed:
        pass  # the failed row is logged; the query reports it
    return read_audit_log(spark, log)


def check_source_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the existence gate on the readings and return the audit row it logged."""
    src = read_table(spark, tables_dir, SOURCE, ["sensor_id"])
    return _gate_into_fresh_log(spark, "check_source_exists", checks.check_source_exists(src, SOURCE))


def check_source_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the source-quality gate on the readings and return the audit row it logged."""
    src = read_readings(spark, tables_dir)
    return _gate_into_fresh_log(spark, "check_source_quality", checks.check_source_quality(src))


def check_results_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the result gate on the stored result tables and return the audit row it logged."""
    agg = read_table(spark, tables_dir, "stored_aggregates", ["sensor_id"])
    reg = read_table(spark, tables_dir, "stored_regression", ["sensor_id"])
    return _gate_into_fresh_log(spark, "check_results_written", checks.check_results_written(agg, reg))


def append_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the stored audit log, append both source checks over the readings, read it back."""
    log = fresh_work_dir(spark, "append_audit_log") + "/audit_log"
    read_table(spark, tables_dir, "check_log").write.mode("append").parquet(log)
    src = read_readings(spark, tables_dir)
    audit.append_audit_log(checks.check_source_exists(src, SOURCE), log)
    audit.append_audit_log(checks.check_source_quality(src), log)
    return read_audit_log(spark, log)


def write_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the window job once into empty tables; return both tables matched per window."""
    work = fresh_work_dir(spark, "write_window_metrics")
    targets = ResultTables(f"{work}/aggregates", f"{work}/regression")
    run_write(read_readings(spark, tables_dir), targets)
    return matched_results(spark, targets)


def export_to_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw export lines to stored trends: prepare virtual sensors, load them, and run the gated job on them.

    Returns both result tables matched per window; they stay empty when a check fails.
    """
    work = fresh_work_dir(spark, "export_to_trends")
    targets = ResultTables(f"{work}/aggregates", f"{work}/regression")
    prepare_queries.prepared(spark, tables_dir).write.parquet(f"{work}/measurements_history")
    measurements = read_written(spark, f"{work}/measurements_history", MEASUREMENTS)
    try:
        run_gated(measurements, "measurements_history", targets, f"{work}/audit_log")
    except CheckFailed:
        pass  # logged; the result tables show that nothing was written
    return matched_results(spark, targets)


def gated_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gated job; return the audit rows it logged, in order."""
    work = fresh_work_dir(spark, "gated_run")
    targets = ResultTables(f"{work}/aggregates", f"{work}/regression")
    log = f"{work}/audit_log"
    try:
        run_gated(read_readings(spark, tables_dir), SOURCE, targets, log)
    except CheckFailed:
        pass  # logged; the returned audit rows show where the run stopped
    order = F.array_position(F.array(*[F.lit(n) for n in (checks.SOURCE_EXISTS, checks.SOURCE_QUALITY,
                                                           checks.RESULTS_WRITTEN)]), F.col("check_name"))
    return read_audit_log(spark, log).orderBy("checked_at", order)
