"""As-of joins, simultaneous outages, silences and stored summaries against plain searches over made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.timeparts import utc_date
from roadpulse.operators.asof import last_known_before
from roadpulse.operators.measurements import filter_valid
from roadpulse.operators.overlaps import simultaneous_groups
from roadpulse.operators.sequences import reporting_gaps, sessions
from roadpulse.operators.silence import merge_life, signs_of_life, silences
from roadpulse.operators.summaries import active_sensors, hourly_summaries, merge_summaries, quantile
from roadpulse.schemas import READINGS
from roadpulse.streaming.alerts import read_silence_alerts, silence_alerts_stream
from roadpulse.streaming.jobs import reading_stream

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def seconds(time):
    return None if time is None else round((time.replace(tzinfo=timezone.utc) - START).total_seconds())


@pytest.mark.parametrize("bucket", [7, 10**6])
def test_last_known_equals_a_plain_search(spark, bucket):
    pick = random.Random(bucket)
    facts = [(pick.choice([1, 2, None]), pick.choice([pick.randrange(90), None]), pick.randrange(3), str(i)) for i in range(25)]
    rows = [(pick.choice([1, 2, 3, None]), pick.choice([pick.randrange(100), None]), i) for i in range(80)] + [(1, 50, 0)] * 3
    found = last_known_before(
        spark.createDataFrame([(k, at(t), i) for k, t, i in rows], "k int, t timestamp, i int"),
        spark.createDataFrame([(k, at(t), rank, name) for k, t, rank, name in facts], "k int, since timestamp, rank int, name string"),
        "k", "t", "since", order=["rank", "name"], bucket_seconds=bucket)

    def known(k, t):
        earlier = [f[1:] for f in facts if k is not None and t is not None and f[0] == k and f[1] is not None and f[1] < t]
        return max(earlier)[2] if earlier else None

    got = [(r.k, seconds(r.t), r.i, r.known and r.known.name) for r in found.collect()]
    assert sorted(got, key=str) == sorted([(*r, known(*r[:2])) for r in rows], key=str)


@pytest.mark.parametrize("bucket", [5, 60, 10**6])
def test_simultaneous_groups_equal_a_plain_search(spark, bucket):
    pick = random.Random(bucket)
    outages = []
    for sensor in range(12):
        time = pick.randrange(20)
        while time < 200:
            end = time + pick.choice([0, 3, 10, 60])
            outages.append((sensor, time, end))
            time = end + pick.randrange(1, 40)
    cliques = {frozenset(o for o in outages if o[1] <= t <= o[2]) for _, t, _ in outages}
    want = [(max(o[1] for o in c), min(o[2] for o in c), sorted(o[0] for o in c))
            for c in cliques if len(c) > 1 and not any(c < other for other in cliques)]
    table = spark.createDataFrame([(s, at(a), at(b)) for s, a, b in outages], "sensor_id long, outage_start timestamp, outage_end timestamp")
    got = [(seconds(r.common_start), seconds(r.common_end), r.sensors) for r in simultaneous_groups(table, bucket).collect()]
    assert sorted(got) == sorted(want)
    assert simultaneous_groups(table.where("sensor_id = 1")).collect() == simultaneous_groups(table.limit(0)).collect() == []


def _arrivals(spark, folder, *rows):
    """Add a file of readings: sensor and arrival in seconds."""
    spark.createDataFrame([(s, None, None, at(t)) for s, t in rows], READINGS).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_are_raised_in_silence_kept_over_restarts_and_withdrawn(spark, tmp_path):
    source, sink = f"{tmp_path}/in", f"{tmp_path}/out"

    def run():
        silence_alerts_stream(reading_stream(spark, source, 1), sink, f"{tmp_path}/state", available_now=True).awaitTermination()
        return sorted((r.sensor_id, seconds(r.last_seen), seconds(r.alert_at)) for r in read_silence_alerts(spark, sink).collect())

    _arrivals(spark, source, (1, 0), (2, 0), (1, 500))
    assert run() == []
    _arrivals(spark, source, (None, 600))
    assert run() == []  # exactly ten minutes are no silence yet
    _arrivals(spark, source, (1, 601))
    assert run() == [(2, 0, 600)]  # sensor 2 has not returned, and the stream was stopped in between
    _arrivals(spark, source, (2, 5000), (1, 1201))
    assert run() == [(1, 1201, 1801), (2, 0, 600)]
    assert run() == [(1, 1201, 1801), (2, 0, 600)]
    _arrivals(spark, source, (2, 300))  # delivered late: the silence began later
    assert run() == [(1, 1201, 1801), (2, 300, 900)]
    raised = spark.read.parquet(f"{sink}/alerts/rows/*").groupBy("sensor_id", "last_seen", "raised").count()
    assert raised.where("count > 1").count() == 0


def test_silences_do_not_depend_on_batches(spark):
    pick = random.Random(4)
    rows = [(pick.choice([1, 2, 3, None]), at(pick.randrange(0, 20_000))) for _ in range(90)]
    everything = spark.createDataFrame(rows, "sensor_id long, ingested_at timestamp")
    at_once = silences(merge_life(signs_of_life(everything)))
    parts = [signs_of_life(spark.createDataFrame(rows[i::4], everything.schema)) for i in range(4)]
    joined = merge_life(parts[3].unionByName(parts[0]))
    for part in (parts[1], parts[2], parts[1]):
        joined = merge_life(joined.unionByName(part))
    want = []
    clock = max(t for _, t in rows)
    for sensor in (1, 2, 3):
        times = sorted({t for s, t in rows if s == sensor})
        want += [(sensor, seconds(a)) for a, b in zip(times, [*times[1:], clock]) if (b - a).total_seconds() > 600]
    for found in (at_once, silences(joined)):
        assert sorted((r.sensor_id, seconds(r.last_seen)) for r in found.collect()) == want


def test_periods_from_stored_summaries_are_close_to_exact(spark, data_root):
    valid = filter_valid(spark.read.parquet(f"{data_root}/sf0.01/readings.parquet")).withColumn("day", utc_date("measured_at"))
    hours = hourly_summaries(valid)
    merged = merge_summaries(merge_summaries(hours, utc_date("hour").alias("day")), F.trunc("day", "month").alias("month"))
    found = merged.select("month", "readings", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"), active_sensors().alias("sensors"))
    for r in found.collect():
        values = valid.where(F.trunc("day", "month") == F.lit(r.month))
        assert r.readings == values.count()
        sensors = values.select("sensor_id").distinct().count()
        assert abs(r.sensors - sensors) <= max(1, 0.05 * sensors)
        for p, value in ((0.5, r.p50), (0.95, r.p95)):
            assert values.where(F.col("value") < value).count() <= (p + 0.02) * r.readings
            assert values.where(F.col("value") <= value).count() >= (p - 0.02) * r.readings


def sparse_readings(seed, silence):
    """Microseconds since the epoch and values per sensor, with steps just below, at and above ``silence`` seconds."""
    pick = random.Random(seed)
    found = {}
    for sensor, time in ((1, -3 * 86_400_000_000), (2, 1_740_787_199_999_999), (3, 86_400_000_000 - silence * 1_000_000)):
        found[sensor] = rows = []
        for _ in range(400):
            rows.append((time, float(pick.randrange(9))))
            time += pick.choice([0, 1, 900_000, 40_000_000, *(silence * 1_000_000 + d for d in (-1, 0, 1)), 7 * silence * 1_000_000])
    return found


def reading_table(spark, readings):
    rows = [(sensor, *r) for sensor, found in readings.items() for r in found]
    return spark.createDataFrame(rows, "sensor_id long, us long, value double").selectExpr(
        "sensor_id", "timestamp_micros(us) AS measured_at", "value")


@pytest.mark.parametrize("silence", [1, 600])
def test_gaps_equal_a_plain_search(spark, silence):
    readings = sparse_readings(silence, silence)
    got = reporting_gaps(reading_table(spark, readings), silence).selectExpr(
        "sensor_id", "unix_micros(gap_start)", "unix_micros(gap_end)", "gap_seconds").collect()
    want = [(sensor, a, b, (b - a) / 1e6) for sensor, rows in readings.items() for (a, _), (b, _) in zip(rows, rows[1:])
            if b - a > silence * 1_000_000]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("silence", [1, 300])
def test_sessions_equal_a_plain_search(spark, silence):
    readings = sparse_readings(silence, silence)
    got = sessions(reading_table(spark, readings), silence).selectExpr(
        "sensor_id", "unix_micros(first_reading)", "unix_micros(last_reading)", "readings", "avg_value * readings").collect()
    want = []
    for sensor, rows in readings.items():
        starts = [i for i, (time, _) in enumerate(rows) if i == 0 or time - rows[i - 1][0] >= silence * 1_000_000]
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            want.append((sensor, rows[a][0], rows[b - 1][0], b - a, pytest.approx(sum(v for _, v in rows[a:b]))))
    assert sorted(map(tuple, got)) == want
