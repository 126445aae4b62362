"""Small named operators: parsing, period and outage filters, calendar helpers, labels."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from roadpulse.functions import month_floor, month_ordinal, rebase_time, series_name, shift_months, trend_label
from roadpulse.operators import prepare as prep_ops
from roadpulse.operators.window_metrics import distinct_sensors, stamp_time

UTC = timezone.utc


def test_parse_measurements_keeps_rows_without_sensor(spark):
    # Made-up export lines.
    raw = spark.createDataFrame([(None, "2024-01-01 00:00:01", "5"), ("3", "bad", "5"), ("3", "2024-01-01T00:00:02.5", "1e2")],
                                "sensor_id string, measured_at string, value string")
    got = sorted((r.value, r.sensor_id) for r in prep_ops.parse_measurements(raw).collect())
    assert got == [(5.0, None), (100.0, "3")]


def test_period_and_outage_filters(spark):
    t = [datetime(2023, 1, 31, 23, 59, 59, tzinfo=UTC), datetime(2023, 2, 1, tzinfo=UTC),
         datetime(2023, 6, 30, 23, 59, 59, tzinfo=UTC), datetime(2023, 7, 1, tzinfo=UTC)]
    df = spark.createDataFrame([(x, v) for x, v in zip(t, [5.0, 0.5, 1.0, 9.0])], "measured_at timestamp, value double")
    kept = prep_ops.drop_outages(prep_ops.filter_period(df, date(2023, 2, 15), 5), 1.0).collect()
    assert [r.value for r in kept] == [1.0]


def test_calendar_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime(2023, 3, 31, 12, 0, tzinfo=UTC),)], "t timestamp")
        r = df.select(F.unix_seconds(month_floor("t")).alias("m"), month_ordinal("t", date(2023, 2, 1)).alias("o"),
                      F.unix_seconds(rebase_time("t", date(2023, 2, 1))).alias("r"),
                      F.unix_seconds(shift_months(F.col("t"), 1)).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.m == int(datetime(2023, 3, 1, tzinfo=UTC).timestamp())
    assert r.o == 2
    assert r.r == int(datetime(2023, 3, 3, 12, tzinfo=UTC).timestamp())
    assert r.s == int(datetime(2023, 4, 30, 12, tzinfo=UTC).timestamp())


def test_labels_and_series_names(spark):
    df = spark.createDataFrame([(0.011,), (0.01,), (-0.01,), (-0.0100001,)], "s double")
    assert [r[0] for r in df.select(trend_label("s")).collect()] == ["growing", "stable", "stable", "falling"]
    big = spark.createDataFrame([(3000000020,)], "sensor_id long")
    assert big.select(series_name("sensor_id")).first()[0] == "sensor_3000000020"


def test_distinct_sensors_and_stamp(spark):
    df = spark.createDataFrame([(2,), (None,), (1,), (2,)], "sensor_id long")
    assert [r.sensor_id for r in distinct_sensors(df).collect()] == [1, 2]
    at = datetime(2025, 1, 2, 3, 4, 5, 678, tzinfo=UTC)
    assert stamp_time(df, "checked_at", at).first().checked_at == datetime(2025, 1, 2, 3, 4, 5)


def test_timestamp_literal_is_exact_before_and_after_the_epoch(spark):
    from roadpulse.config import timestamp_lit
    for at, micros in ((datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC), -500000),
                       (datetime(2025, 3, 1, 0, 0, 0, 1, tzinfo=UTC), 1740787200000001),
                       (datetime(2025, 3, 1), 1740787200000000)):
        assert spark.range(1).select(F.unix_micros(timestamp_lit(at))).first()[0] == micros
