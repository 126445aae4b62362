"""Preparation of raw CSV export lines into month-long "virtual sensor" series.

Each calendar month of the input period becomes its own series (sensor 1 for the
first month, 2 for the next, ...) and is shifted onto the first month's time axis,
so months can be compared side by side. The original sensor id is ignored. All
steps are row-local (a single filter/projection, no shuffle).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import timestamp_lit
from roadpulse.functions.parsing import parse_decimal, parse_utc_timestamp
from roadpulse.functions.timeparts import hour_window_start, month_ordinal, rebase_time
from roadpulse.operators.measurements import require_columns
from roadpulse.schemas import FEED_COLUMNS

log = logging.getLogger("roadpulse.prepare")

# Reasons a raw line is dropped, in the order they are tested.
DROP_REASONS = ["bad_time", "bad_value", "out_of_period", "below_min"]


@dataclass(frozen=True)
class Period:
    """Half-open period of whole calendar months starting at the month of ``start``."""

    start: date
    months: int = 5

    @property
    def first(self) -> datetime:
        return datetime(self.start.year, self.start.month, 1, tzinfo=timezone.utc)

    @property
    def end(self) -> datetime:
        m = self.start.month - 1 + self.months
        return datetime(self.start.year + m // 12, m % 12 + 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Preparation:
    """Parameters of the preparation job.

    Each month becomes a virtual sensor; months after the first ``max_sensors`` are out of the period. None sets no limit.
    """

    start: date
    months: int = 5
    min_value: float = 1.0
    time_format: str | None = None
    max_sensors: int | None = 5

    @property
    def period(self) -> Period:
        return Period(self.start, self.months if self.max_sensors is None else min(self.months, self.max_sensors))


def parse_measurements(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse ``measured_at`` and ``value`` text; drop rows where either fails.

    A missing sensor id does not drop the row. Other columns are kept as they are.
    """
    rest = [c for c in raw.columns if c not in ("measured_at", "value")]
    parsed = raw.select(*rest, parse_utc_timestamp(F.col("measured_at").cast("string"), time_format).alias("measured_at"),
                        parse_decimal(F.col("value").cast("string")).alias("value"))
    return parsed.where(F.col("measured_at").isNotNull() & F.col("value").isNotNull())


def filter_period(df: DataFrame, start: date, months: int = 5, time: str = "measured_at") -> DataFrame:
    """Keep rows in [first of ``start``'s month, that plus ``months`` months)."""
    p = Period(start, months)
    return df.where((F.col(time) >= timestamp_lit(p.first)) & (F.col(time) < timestamp_lit(p.end)))


def drop_outages(df: DataFrame, min_value: float = 1.0, value: str = "value") -> DataFrame:
    """Keep ``value >= min_value``, removing the zeros detectors report during outages."""
    return df.where(F.col(value) >= F.lit(min_value))


def parsed_lines(raw: DataFrame, prep: Preparation, keep: Sequence[str] = ()) -> DataFrame:
    """Raw lines with parsed ``_t`` and ``_v`` and the first drop ``reason`` (NULL when kept)."""
    cols = require_columns(raw, list(FEED_COLUMNS) + [c for c in keep if c not in FEED_COLUMNS]).columns
    p = prep.period
    t = parse_utc_timestamp(F.col("measured_at").cast("string"), prep.time_format)
    v = parse_decimal(F.col("value").cast("string"))
    df = raw.select(*[F.col(c) for c in cols if c in keep], t.alias("_t"), v.alias("_v"))
    in_period = (F.col("_t") >= timestamp_lit(p.first)) & (F.col("_t") < timestamp_lit(p.end))
    reason: Column = (
        F.when(F.col("_t").isNull(), F.lit("bad_time"))
        .when(F.col("_v").isNull(), F.lit("bad_value"))
        .when(~in_period, F.lit("out_of_period"))
        .when(F.col("_v") < F.lit(prep.min_value), F.lit("below_min"))
    )
    return df.withColumn("reason", reason)


def virtual_sensors(raw: DataFrame, prep: Preparation) -> DataFrame:
    """Kept lines as ``sensor_id`` (month ordinal), rebased ``measured_at`` and parsed ``value``.

    Repeated lines stay repeated; fractions of seconds are kept.
    """
    return kept_rows(parsed_lines(raw, prep), prep)


def kept_rows(lines: DataFrame, prep: Preparation) -> DataFrame:
    """Project the kept rows of :func:`parsed_lines` to the measurements schema."""
    first = prep.period.first
    kept = lines.where(F.col("reason").isNull())
    return kept.select(
        month_ordinal("_t", first).alias("sensor_id"),
        rebase_time("_t", first).alias("measured_at"),
        F.col("_v").alias("value"),
    )


def sensor_row_counts(prepared: DataFrame) -> DataFrame:
    """Prepared rows per virtual sensor, ordered by sensor."""
    return prepared.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("rows")).orderBy("sensor_id")


def preparation_totals(raw: DataFrame, prep: Preparation) -> DataFrame:
    """Rows read and rows kept, from one pass over the raw lines; warns when none is kept."""
    totals = parsed_lines(raw, prep).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reason").isNull()).alias("output_rows"),
    )
    row = totals.first()
    if row.output_rows == 0:
        log.warning("preparation kept no rows out of %d", row.input_rows)
    return raw.sparkSession.createDataFrame([row], totals.schema)


def parse_failures_by_file(raw: DataFrame, prep: Preparation) -> DataFrame:
    """Per source file: lines, lines dropped for each reason, and lines kept."""
    lines = parsed_lines(raw, prep, keep=["file_name"])
    r = F.col("reason")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(r == name).alias(name) for name in DROP_REASONS],
        F.count_if(r.isNull()).alias("kept"),
    )


def virtual_sensor_pivot(prepared: DataFrame, sensors: int = 5) -> DataFrame:
    """Hourly mean of every virtual sensor side by side on the shared time axis."""
    ids = list(range(1, sensors + 1))
    hourly = prepared.withColumn("window_start", hour_window_start("measured_at"))
    wide = hourly.groupBy("window_start").pivot("sensor_id", ids).agg(F.avg("value"))
    return wide.select("window_start", *[F.col(str(i)).alias(f"sensor_{i}") for i in ids])


def virtual_sensor_correlation(pivot: DataFrame, sensors: int = 5) -> DataFrame:
    """Pearson correlation of hourly means for each sensor pair over hours both report.

    All pairs are reduced in one global aggregate of centred sums (mergeable, no
    division inside the aggregate); NULL when fewer than two hours or a side is constant.
    """
    pairs = [(a, b) for a in range(1, sensors + 1) for b in range(a + 1, sensors + 1)]
    aggs = []
    for a, b in pairs:
        both = F.col(f"sensor_{a}").isNotNull() & F.col(f"sensor_{b}").isNotNull()
        x, y = F.when(both, F.col(f"sensor_{a}")), F.when(both, F.col(f"sensor_{b}"))
        aggs += [
            F.count_if(both).alias(f"n_{a}_{b}"),
            F.regr_sxx(y, x).alias(f"sxx_{a}_{b}"),
            F.regr_syy(y, x).alias(f"syy_{a}_{b}"),
            F.regr_sxy(y, x).alias(f"sxy_{a}_{b}"),
            (F.max(x) > F.min(x)).alias(f"vx_{a}_{b}"),
            (F.max(y) > F.min(y)).alias(f"vy_{a}_{b}"),
        ]
    sums = pivot.agg(*aggs)
    rows = []
    for a, b in pairs:
        s = f"{a}_{b}"
        ok = (F.col(f"n_{s}") >= 2) & F.coalesce(F.col(f"vx_{s}") & F.col(f"vy_{s}"), F.lit(False))
        corr = F.when(ok, F.try_divide(F.col(f"sxy_{s}"), F.sqrt(F.col(f"sxx_{s}") * F.col(f"syy_{s}"))))
        rows.append(F.struct(F.lit(a).cast("long").alias("sensor_a"), F.lit(b).cast("long").alias("sensor_b"),
                             F.col(f"n_{s}").alias("hours_both"),
                             F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))
                             .alias("correlation")))
    return sums.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
