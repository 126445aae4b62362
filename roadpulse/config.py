"""Session-level settings the jobs rely on.

Jobs never change the caller's session except where stated. Working folders for
sinks and lineage cuts live under the shared checkpoint folder that the cluster
names in ``spark.checkpoint.dir``; a machine-local folder would vanish with its
executor.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session, else a folder beside the warehouse's tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/roadpulse-work/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def run_timestamp(at: datetime | None = None) -> datetime:
    """One whole-second UTC instant that stamps every row a run writes."""
    at = at or datetime.now(timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc).replace(microsecond=0)


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(at: datetime) -> int:
    """Microseconds since the epoch of an instant; naive values are taken as UTC."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return (at - _EPOCH) // timedelta(microseconds=1)


def timestamp_lit(at: datetime) -> Column:
    """A timestamp literal for an instant (naive values are taken as UTC), independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(at)))
