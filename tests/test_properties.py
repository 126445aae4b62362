"""Property tests: the window fit equals a brute-force least-squares fit and ignores partitioning."""

from datetime import datetime, timedelta, timezone

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.operators import window_metrics as wm
from roadpulse.schemas import MEASUREMENTS

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Made-up readings: sensor 1 or 2, a time within three hours (tenths of seconds), a value.
reading = st.tuples(
    st.integers(1, 2),
    st.integers(0, 3 * 36000 - 1),
    st.one_of(st.sampled_from([0.0, 5.0, 5.0, 100.0]), st.floats(0, 5000, allow_nan=False).map(lambda v: round(v, 1))),
)


def brute_force(rows):
    groups = {}
    for s, tenths, v in rows:
        secs = tenths // 10
        groups.setdefault((s, secs // 3600), []).append((secs % 3600, v))
    out = {}
    for key, pts in groups.items():
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        if x.max() > x.min() and y.max() > y.min():
            slope, icpt = np.polyfit(x, y, 1)
            r2 = np.corrcoef(x, y)[0, 1] ** 2
        elif y.max() > y.min():
            slope, icpt, r2 = 0.0, y.mean(), 0.0
        else:
            slope, icpt, r2 = 0.0, y[0], 0.0
        out[key] = (len(pts), slope, icpt, r2)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_fit_matches_brute_force_and_partitioning(spark, rows):
    data = [(s, START + timedelta(seconds=t / 10), v) for s, t, v in rows]
    df = spark.createDataFrame(data, MEASUREMENTS)
    want = brute_force(rows)
    for frame in (df, df.repartition(3)):
        got = wm.local_regression(frame).collect()
        assert len(got) == len(want)
        for r in got:
            n, slope, icpt, r2 = want[(r.sensor_id, (r.window_start.replace(tzinfo=timezone.utc) - START).seconds // 3600
                                       + (r.window_start.replace(tzinfo=timezone.utc) - START).days * 24)]
            assert r.records_count == n
            assert abs(r.slope_per_second - slope) <= 1e-6 * max(1.0, abs(slope))
            assert abs(r.intercept - icpt) <= 1e-6 * max(1.0, abs(icpt))
            assert abs(r.r2_score - r2) <= 1e-6
            assert 0.0 <= r.r2_score <= 1.0
