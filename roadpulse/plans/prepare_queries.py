"""Preparation queries over the raw export lines (``feed_rows``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadpulse.config import fresh_work_dir
from roadpulse.operators import prepare as prep_ops
from roadpulse.plans.prepare_job import prepare_to_csv
from roadpulse.schemas import MEASUREMENTS
from roadpulse.sources.catalog import append_sorted, create_table
from roadpulse.sources.csv import read_typed_csv
from roadpulse.sources.tables import read_table

# Five calendar months from November 2024 (the start snaps to the first of its month).
PREPARATION = prep_ops.Preparation(start=date(2024, 11, 15), months=5, min_value=1.0)
SPLIT_MAX_ROWS = 500_000


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_rows")


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The virtual-sensor rows of the export lines (no files written)."""
    return prep_ops.virtual_sensors(_raw(spark, tables_dir), PREPARATION)


def prepare_virtual_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the preparation job into a fresh CSV folder and return the rows it wrote."""
    out = fresh_work_dir(spark, "prepare_virtual_sensors") + "/prepared"
    prepare_to_csv(_raw(spark, tables_dir), PREPARATION, out)
    return read_typed_csv(spark, out, MEASUREMENTS)


def split_prepared_files(spark: SparkSession, tables_dir: str, max_rows: int = SPLIT_MAX_ROWS) -> DataFrame:
    """Write the prepared rows as CSV parts of at most ``max_rows`` rows; read the folder back."""
    out = fresh_work_dir(spark, "split_prepared_files") + "/parts"
    prepare_to_csv(_raw(spark, tables_dir), PREPARATION, out, max_rows=max_rows)
    return read_typed_csv(spark, out, MEASUREMENTS)


def load_measurements_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the prepared rows to the typed measurements table (created when absent)."""
    work = fresh_work_dir(spark, "load_measurements_table")
    location = f"{work}/measurements_history"
    # A database of its own per run, so an earlier run's table is never the one appended to.
    table = create_table(spark, "measurements_history", location, database=f"roadpulse_{work[-32:]}")
    append_sorted(prepared(spark, tables_dir), table, "measurements_history")
    return spark.read.schema(MEASUREMENTS).parquet(location)


def sensor_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows per virtual sensor, ascending."""
    return prep_ops.sensor_row_counts(prepared(spark, tables_dir))


def preparation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read and rows kept by the preparation, as one row."""
    return prep_ops.preparation_totals(_raw(spark, tables_dir), PREPARATION)


def feed_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines dropped for each reason and lines kept."""
    return prep_ops.parse_failures_by_file(_raw(spark, tables_dir), PREPARATION)


def virtual_sensor_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of the five virtual sensors side by side on the shared time axis."""
    return prep_ops.virtual_sensor_pivot(prepared(spark, tables_dir))


def virtual_sensor_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly means for each pair of virtual sensors."""
    return prep_ops.virtual_sensor_correlation(prep_ops.virtual_sensor_pivot(prepared(spark, tables_dir)))
