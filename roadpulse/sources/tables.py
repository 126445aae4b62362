"""Stored tables as Parquet under one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table's Parquet file in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a stored table, keeping only ``columns`` so the scan reads nothing else."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_readings(spark: SparkSession, tables_dir: str, with_arrival: bool = False) -> DataFrame:
    """Scan the readings, keeping sensor, time and value (and arrival time when asked)."""
    cols = ["sensor_id", "measured_at", "value"] + (["ingested_at"] if with_arrival else [])
    return read_table(spark, tables_dir, "readings", cols)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder a job wrote, typed by ``schema``; empty when the job wrote no row.

    Jobs write nothing for empty input, so the folder may not exist.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
