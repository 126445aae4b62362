"""Typed Parquet tables registered in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import AGGREGATES, AUDIT_LOG, MEASUREMENTS, REGRESSION

TABLES = {
    "measurements_history": MEASUREMENTS,
    "traffic_window_aggregates": AGGREGATES,
    "traffic_local_regression": REGRESSION,
    "pipeline_quality_checks": AUDIT_LOG,
}
SORT_KEYS = {
    "measurements_history": ["sensor_id", "measured_at"],
    "traffic_window_aggregates": ["sensor_id", "window_start"],
    "traffic_local_regression": ["sensor_id", "window_start"],
    "pipeline_quality_checks": ["checked_at"],
}


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, location: str, database: str | None = None) -> str:
    """Declare one of the pipeline's tables at ``location`` unless it already exists."""
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(TABLES[name])}) USING parquet "
              f"LOCATION '{location}'")
    return qualified


def create_tables(spark: SparkSession, root: str, database: str | None = None) -> dict[str, str]:
    """Declare all four tables under ``root``; returns their qualified names."""
    return {n: create_table(spark, n, f"{root.rstrip('/')}/{n}", database) for n in TABLES}


def append_sorted(df: DataFrame, table: str, name: str) -> None:
    """Append rows to a declared table, sorted within each file by the table's sort key."""
    cols = [f.name for f in TABLES[name].fields]
    df.select(*cols).sortWithinPartitions(*SORT_KEYS[name]).write.insertInto(table)
