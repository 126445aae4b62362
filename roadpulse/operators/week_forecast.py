"""Forecast of a whole week by exponential smoothing: level, trend and rhythm of each sensor, corrected hour by hour.

A forecast is the level, moved on by a fading trend, times what is usual at that hour of day and on that weekday. A new sensor starts
with the rhythm of the whole fleet and replaces it as its own hours come in. How fast level, trend and rhythm follow new
readings is chosen for all sensors together, by the errors it would have given in the week before the forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import timestamp_lit
from roadpulse.functions.timeparts import utc_hour

WEEK_HOURS = 168
#: Each row: least weight of a new hour in the level and in the trend, and how many hours the rhythm of the day and of the week
#: that a sensor starts with count for.
SETTINGS = np.array([[0.0, 0.0, 1.0, 50.0], [0.0, 0.0, 3.0, 500.0], [0.0, 0.0, 0.3, 500.0], [0.02, 0.0, 1.0, 50.0],
                     [0.05, 0.0, 1.0, 500.0], [0.05, 0.02, 1.0, 50.0]])
#: What remains of the trend after an hour, and the factor by which a single hour may stand out.
_FADE = 0.98
_MOST = 3.0
_TINY = 1e-9
#: Hours after which a sensor's level counts as known.
_NEW = 8


class Smoother:
    """State of one sensor, side by side for each setting."""

    def __init__(self, fleet: np.ndarray, settings: np.ndarray) -> None:
        self.level_gain, self.trend_gain, self.day_weight, self.week_weight = settings.T
        self.fleet = fleet
        self.level, self.trend = np.zeros(len(settings)), np.zeros(len(settings))
        self.hours, self.days = np.ones((24, len(settings))), np.ones((7, len(settings)))
        self.seen_hours, self.seen_days, self.seen, self.last = np.zeros(24), np.zeros(7), 0, 0

    def _moved(self, hour: int) -> np.ndarray:
        """The level at ``hour``: the trend goes on from the last hour seen and fades."""
        return np.maximum(self.level + self.trend * (1 - _FADE ** (hour - self.last)) / (1 - _FADE), 0.0)

    def update(self, hour: int, value: float) -> None:
        """Learn from the next hour's mean."""
        at, day = hour % 24, hour // 24 % 7
        usual = np.maximum(self.fleet[at] * self.hours[at] * self.days[day], _TINY)
        expected = self._moved(hour) if self.seen else value / usual
        # Single hours may not bend a known level far, but a level that began too high or at nothing is no such measure.
        lowest = expected / _MOST if self.seen >= _NEW else 0.0
        found = np.where(expected > _TINY, np.clip(value / usual, lowest, expected * _MOST), value / usual)
        gain = np.maximum(1 / (self.seen + 1), self.level_gain)
        level = expected + gain * (found - expected)
        if self.seen:
            self.trend += self.trend_gain * ((level - self.level) / (hour - self.last) - self.trend)
        self.level, self.last = level, hour
        base = np.maximum(level * self.fleet[at], _TINY)
        of_day = np.clip(value / (base * self.days[day]), 0, _MOST)
        self.hours[at] += (of_day - self.hours[at]) / (self.seen_hours[at] + 1 + self.day_weight)
        of_week = np.clip(value / (base * np.maximum(self.hours[at], _TINY)), 0, _MOST)
        self.days[day] += (of_week - self.days[day]) / (self.seen_days[day] + 1 + self.week_weight)
        self.seen_hours[at] += 1
        self.seen_days[day] += 1
        self.seen += 1

    def predict(self, hour: int) -> np.ndarray:
        """Expected mean of a later hour under each setting."""
        return self._moved(hour) * self.fleet[hour % 24] * self.hours[hour % 24] * self.days[hour // 24 % 7]


def _smoothed(hours: np.ndarray, values: np.ndarray, until: int, fleet: np.ndarray, settings: np.ndarray) -> Smoother:
    state = Smoother(fleet, settings)
    for hour, value in zip(hours[hours < until].tolist(), values.tolist()):
        state.update(hour, value)
    return state


def _fleet_rhythm(hourly: DataFrame, start: datetime) -> np.ndarray:
    """How the hours of the day usually compare with a sensor's middle hour, from windows before ``start``."""
    before = hourly.where(F.col("window_start") < timestamp_lit(start))
    middle = before.groupBy("sensor_id").agg(F.percentile_approx("avg_cars_per_hour", 0.5).alias("middle")).where("middle > 0")
    shares = before.join(middle, "sensor_id").groupBy(utc_hour("window_start").alias("h")).agg(
        F.percentile_approx(F.col("avg_cars_per_hour") / F.col("middle"), 0.5).alias("share"))
    rhythm = np.ones(24)
    for row in shares.collect():
        rhythm[row.h] = max(row.share, 0.05)
    return rhythm


def forecast_weeks(hourly: DataFrame, starts: Sequence[datetime]) -> DataFrame:
    """Hourly means of the week from each of ``starts``, each forecast only from windows before it.

    ``hourly`` has ``sensor_id``, ``window_start`` and ``avg_cars_per_hour``; hours may be missing. Returns ``sensor_id``,
    ``window_start``, ``predicted`` and ``actual`` (null if the hour has no window) for each sensor with a window before the start.
    A sensor's hours must fit in a task.
    """
    begins = [int(s.astimezone(timezone.utc).timestamp()) // 3600 for s in starts]
    fleets = [_fleet_rhythm(hourly, s) for s in starts]
    series = hourly.select("sensor_id", F.floor(F.unix_seconds("window_start") / 3600).alias("hour"),
                           F.col("avg_cars_per_hour").alias("value"))

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("hour")
        return table.column("hour").to_numpy(), table.column("value").to_numpy()

    def backtest(table: pa.Table) -> pa.Table:
        hours, values = columns(table)
        rows: list[tuple[int, int, float]] = []
        for week, (begin, fleet) in enumerate(zip(begins, fleets)):
            state = _smoothed(hours, values, begin - WEEK_HOURS, fleet, SETTINGS)
            tried = np.flatnonzero((hours >= begin - WEEK_HOURS) & (hours < begin))
            if state.seen and len(tried):
                errors = sum(np.abs(state.predict(int(hours[i])) - values[i]) for i in tried)
                rows += [(week, setting, float(e)) for setting, e in enumerate(errors)]
        return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(
            (("week", pa.int32()), ("setting", pa.int32()), ("error", pa.float64())))})

    totals = series.groupBy("sensor_id").applyInArrow(backtest, "week int, setting int, error double") \
        .groupBy("week", "setting").agg(F.sum("error").alias("error")).collect()
    chosen = [min(((r.error, r.setting) for r in totals if r.week == week), default=(0.0, 0))[1] for week in range(len(starts))]

    def predict(table: pa.Table) -> pa.Table:
        hours, values = columns(table)
        actual = dict(zip(hours.tolist(), values.tolist()))
        rows: list[tuple[int, float, float | None]] = []
        for begin, fleet, setting in zip(begins, fleets, chosen):
            state = _smoothed(hours, values, begin, fleet, SETTINGS[setting:setting + 1])
            if state.seen:
                rows += [(h, float(state.predict(h)[0]), actual.get(h)) for h in range(begin, begin + WEEK_HOURS)]
        return pa.table({"sensor_id": pa.array([table.column("sensor_id")[0].as_py()] * len(rows), pa.int64()),
                         **{name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(
                             (("hour", pa.int64()), ("predicted", pa.float64()), ("actual", pa.float64())))}})

    found = series.groupBy("sensor_id").applyInArrow(predict, "sensor_id long, hour long, predicted double, actual double")
    return found.select("sensor_id", F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "predicted", "actual")
