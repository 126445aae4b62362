"""UTC calendar arithmetic on timestamp columns."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(t: Column | str) -> Column:
    """Seconds since the epoch as a double, fraction kept."""
    return F.unix_micros(_col(t)) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds(t: Column | str) -> Column:
    """Whole seconds since the epoch, fraction dropped (floored)."""
    return F.unix_seconds(_col(t))


def utc_date(t: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(t)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour(t: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(t)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def hour_window_start(t: Column | str) -> Column:
    """Start of the epoch-aligned UTC hour holding ``t``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(t)) / F.lit(MICROS_PER_HOUR)) * 3600)


def month_floor(t: Column | str) -> Column:
    """Midnight UTC on the first day of the month holding ``t``."""
    first = F.trunc(utc_date(t), "month")
    return F.timestamp_seconds(F.unix_date(first).cast("long") * 86400)


def shift_months(t: Column | str, n: int) -> Column:
    """Calendar-month addition in UTC that keeps the time of day (end of month clamps)."""
    day = F.unix_date(F.add_months(utc_date(t), n)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(day + F.pmod(F.unix_micros(_col(t)), F.lit(MICROS_PER_DAY)))


def month_ordinal(t: Column | str, start: date | datetime) -> Column:
    """1 for the month of ``start``, 2 for the next, and so on across year ends."""
    d = utc_date(t)
    return ((F.year(d) * 12 + F.month(d)) - (start.year * 12 + start.month) + 1).cast("long")


def rebase_time(t: Column | str, start: date | datetime) -> Column:
    """``start`` plus the time elapsed since the beginning of ``t``'s month.

    The month is not clamped: 31 March rebased onto February lands in March.
    """
    origin = datetime(start.year, start.month, start.day, tzinfo=timezone.utc)
    origin_micros = int(origin.timestamp()) * MICROS_PER_SECOND
    first = F.unix_date(F.trunc(utc_date(t), "month")).cast("long") * F.lit(MICROS_PER_DAY)
    elapsed = F.unix_micros(_col(t)) - first
    return F.timestamp_micros(F.lit(origin_micros) + elapsed)
