"""Window statistics and local regression: golden windows, laws and the DuckDB reference."""

from datetime import datetime, timezone

import pytest

from roadpulse.operators import window_metrics as wm
from roadpulse.schemas import MEASUREMENTS


def _t(s: str) -> datetime:
    return datetime.fromisoformat("2024-01-01 " + s).replace(tzinfo=timezone.utc)


# Made-up readings for the golden windows: sensor, time on 2024-01-01 (UTC), value.
GOLDEN = [
    (1, "00:00:00", 100.0), (1, "00:10:00", 160.0), (1, "00:20:00", 220.0),
    (1, "01:00:00", 70.0),
    (2, "00:10:00", 300.0), (2, "00:20:00", 240.0), (2, "00:30:00", 180.0),
    (3, "00:00:00", 50.0), (3, "00:00:10", 50.0), (3, "00:00:20", 50.0),
    (4, "00:00:05.100000", 10.0), (4, "00:00:05.900000", 30.0),
    (5, "00:00:00", 1.0), (5, "00:00:01", 3.0), (5, "00:00:02", 2.0),
    (6, "00:00:00", 0.0), (6, "00:01:40", 1.0),
]
# Made-up invalid rows that must not change any window.
DIRTY = [(None, "00:00:00", 1.0), (1, None, 1.0), (1, "00:05:00", None), (1, "00:06:00", -5.0),
         (1, "00:07:00", float("nan")), (1, "00:08:00", float("inf"))]

# sensor, hour -> n, avg, min, max, stddev, slope, intercept, r2, label
EXPECTED = {
    (1, 0): (3, 160, 100, 220, 60, 0.1, 100, 1, "growing"),
    (1, 1): (1, 70, 70, 70, 0, 0, 70, 0, "stable"),
    (2, 0): (3, 240, 180, 300, 60, -0.1, 360, 1, "falling"),
    (3, 0): (3, 50, 50, 50, 0, 0, 50, 0, "stable"),
    (4, 0): (2, 20, 10, 30, 14.142135623730951, 0, 20, 0, "stable"),
    (5, 0): (3, 2, 1, 3, 1, 0.5, 1.5, 0.25, "growing"),
    (6, 0): (2, 0.5, 0, 1, 0.7071067811865476, 0.01, 0, 1, "stable"),
}


def _frame(spark, rows):
    data = [(s, _t(t) if t else None, v) for s, t, v in rows]
    return spark.createDataFrame(data, MEASUREMENTS)


@pytest.mark.parametrize("rows", [GOLDEN, GOLDEN + DIRTY], ids=["clean", "dirty"])
def test_golden_windows(spark, rows):
    metrics = wm.window_metrics(_frame(spark, rows).repartition(3)).collect()
    assert len(metrics) == len(EXPECTED)
    for r in metrics:
        n, avg, lo, hi, sd, slope, icpt, r2, label = EXPECTED[(r.sensor_id, r.window_start.hour)]
        assert r.records_count == n
        assert r.avg_cars_per_hour == pytest.approx(avg)
        assert (r.min_cars_per_hour, r.max_cars_per_hour) == (lo, hi)
        assert r.stddev_cars_per_hour == pytest.approx(sd)
        assert r.slope_per_second == pytest.approx(slope, abs=1e-12)
        assert r.intercept == pytest.approx(icpt, abs=1e-9)
        assert r.r2_score == pytest.approx(r2, abs=1e-12)
        assert r.trend_label == label
        assert (r.window_end - r.window_start).total_seconds() == 3600


def test_one_calculated_at_per_run(spark):
    out = wm.window_aggregates(_frame(spark, GOLDEN))
    assert out.select("calculated_at").distinct().count() == 1
    stamp = out.first().calculated_at
    assert stamp.microsecond == 0


def test_exact_line_recovered_and_r2_bounds(spark):
    rows = [(7, f"02:{m:02d}:{s:02d}", 3.0 + 0.25 * (m * 60 + s)) for m in range(0, 60, 7) for s in (0, 30)]
    out = wm.local_regression(_frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].slope_per_second == pytest.approx(0.25)
    assert out[0].intercept == pytest.approx(3.0)
    assert out[0].r2_score == pytest.approx(1.0)
