"""Alerts for sensors that fall silent, raised while the silence lasts.

Every batch moves the clock for all sensors, also for those it holds no row of. Two tables grow by one committed run for each
batch: the periods in which sensors were alive, and the alerts raised or withdrawn. Both are compacted from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.silence import LIFE, SILENCE_SECONDS, merge_life, signs_of_life, silences
from roadpulse.sources.runs import MAX_RUNS, commit_bounded, commit_run, committed_runs, read_all_runs, read_latest
from roadpulse.streaming.jobs import start_query

ALERT_KEY = ["sensor_id", "last_seen"]
ALERTS = T.StructType([T.StructField("sensor_id", T.LongType()), T.StructField("last_seen", T.TimestampType()),
                       T.StructField("alert_at", T.TimestampType()), T.StructField("raised", T.BooleanType())])


def _update(batch: DataFrame, target: str, silence_seconds: int) -> None:
    spark = batch.sparkSession
    life, alerts = f"{target}/life", f"{target}/alerts"
    commit_run(signs_of_life(batch, silence_seconds), life)
    alive = merge_life(read_all_runs(spark, life, LIFE), silence_seconds)
    if len(committed_runs(spark, life)) > MAX_RUNS:
        commit_run(alive, life, complete=True)
        alive = read_all_runs(spark, life, LIFE)
    now = silences(alive, silence_seconds).withColumn("now", F.lit(True))
    before = read_latest(spark, alerts, ALERT_KEY, ALERTS).withColumnRenamed("alert_at", "told")
    changed = now.join(before, ALERT_KEY, "full_outer").select(
        *ALERT_KEY, F.coalesce("alert_at", "told").alias("alert_at"), F.coalesce("now", F.lit(False)).alias("is_silent"),
        F.coalesce("raised", F.lit(False)).alias("was_raised")).where("is_silent != was_raised")
    commit_bounded(changed.select(*ALERT_KEY, "alert_at", F.col("is_silent").alias("raised")), alerts, ALERT_KEY, ALERTS)


def silence_alerts_stream(stream: DataFrame, target: str, checkpoint: str, silence_seconds: int = SILENCE_SECONDS,
                          available_now: bool = False) -> StreamingQuery:
    """Raise one alert for each silence of a sensor of more than ``silence_seconds``, by the arrival times of all rows.

    An alert is raised in the first batch whose rows show that the silence has lasted long enough. If a row delivered later
    proves that there was no silence, or that it began later, the alert is withdrawn or moved. A batch that is repeated after
    a stop finds its own changes made and adds none.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        _update(batch, target, silence_seconds)

    return start_query(stream.select("sensor_id", "ingested_at").writeStream.foreachBatch(update), checkpoint, available_now)


def read_silence_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand: ``sensor_id``, ``last_seen`` and ``alert_at``."""
    return read_latest(spark, f"{target}/alerts", ALERT_KEY, ALERTS).where("raised").drop("raised")
