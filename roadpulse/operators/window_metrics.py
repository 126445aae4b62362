"""Per-sensor window statistics and local least-squares regression.

Both tables come from a single ``groupBy(sensor_id, window).agg(...)``: Spark
computes partial aggregates before the shuffle, so only one small buffer per
(sensor, window, map task) crosses the network, however hot a sensor is.
The fit uses Spark's centred ``regr_*`` aggregates rather than raw power sums,
which stay accurate for nearly constant windows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import run_timestamp, timestamp_lit
from roadpulse.functions.labels import TREND_THRESHOLD, trend_label
from roadpulse.operators.measurements import cast_measurements, filter_valid
from roadpulse.operators.windows import HOUR, tumbling_window, window_offset
from roadpulse.schemas import AGGREGATES, REGRESSION, names

KEY = ["sensor_id", "window_start", "window_end"]


def windowed_points(readings: DataFrame, size: str = HOUR, slide: str | None = None) -> DataFrame:
    """Valid readings with their window and regressor ``x``: the input of every window metric."""
    valid = filter_valid(cast_measurements(readings.select("sensor_id", "measured_at", "value")))
    return window_offset(tumbling_window(valid, size, slide))


def moment_expressions() -> list[tuple[str, F.Column]]:
    """Named aggregate functions of one window: statistics of ``value`` and centred sums of ``x``, ``value``.

    Plain aggregate functions, so they also work as window aggregates with ``.over``.
    """
    y, x = F.col("value"), F.col("x")
    return [
        ("records_count", F.count(F.lit(1))),
        ("avg_cars_per_hour", F.avg(y)),
        ("min_cars_per_hour", F.min(y)),
        ("max_cars_per_hour", F.max(y)),
        ("stddev_cars_per_hour", F.stddev_samp(y)),
        ("mean_x", F.regr_avgx(y, x)),
        ("mean_y", F.regr_avgy(y, x)),
        ("sxx", F.regr_sxx(y, x)),
        ("sxy", F.regr_sxy(y, x)),
        ("syy", F.regr_syy(y, x)),
        ("min_x", F.min(x)),
        ("max_x", F.max(x)),
    ]


def window_aggregate_columns() -> list[F.Column]:
    """The aggregate columns of one window, ready for ``agg``."""
    # The sample deviation of a single reading is reported as 0.
    return [(F.coalesce(e, F.lit(0.0)) if n == "stddev_cars_per_hour" else e).alias(n)
            for n, e in moment_expressions()]


def window_moments(readings: DataFrame, size: str = HOUR, slide: str | None = None) -> DataFrame:
    """One row per sensor and window: descriptive statistics and centred regression sums."""
    return windowed_points(readings, size, slide).groupBy(*KEY).agg(*window_aggregate_columns())


def with_fit(moments: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Adds slope, intercept, R² and trend label from the centred sums.

    Degenerate windows follow fixed rules: when every x is equal (one reading, or all
    in one second) the slope is 0, the intercept the mean of y and R² 0; when y is
    constant the slope is 0, the intercept that value and R² 0. The exact
    ``max > min`` guards avoid Spark's NULL slope and its R² of 1 for a flat line.
    """
    x_varies = F.col("max_x") > F.col("min_x")
    y_varies = F.col("max_cars_per_hour") > F.col("min_cars_per_hour")
    fitted = x_varies & y_varies
    slope = F.when(fitted, F.coalesce(F.try_divide(F.col("sxy"), F.col("sxx")), F.lit(0.0))).otherwise(F.lit(0.0))
    r2 = F.when(fitted, F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")))
    return (
        moments.withColumn("slope_per_second", slope)
        .withColumn(
            "intercept",
            F.when(fitted, F.col("mean_y") - F.col("slope_per_second") * F.col("mean_x"))
            .when(~y_varies, F.col("min_cars_per_hour"))
            .otherwise(F.col("mean_y")),
        )
        .withColumn("r2_score", F.least(F.greatest(F.coalesce(r2, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)))
        .withColumn("trend_label", trend_label("slope_per_second", threshold))
    )


def window_metrics(readings: DataFrame, size: str = HOUR, threshold: float = TREND_THRESHOLD,
                   slide: str | None = None) -> DataFrame:
    """Statistics and fit of every (sensor, window) in one aggregation."""
    return with_fit(window_moments(readings, size, slide), threshold)


def stamp_time(df: DataFrame, name: str = "calculated_at", at: datetime | None = None) -> DataFrame:
    """Adds the run time (whole seconds, UTC; ``at`` when given) as column ``name``."""
    return df.withColumn(name, timestamp_lit(run_timestamp(at)))


def _stamp(df: DataFrame, run_at: datetime | None) -> DataFrame:
    return stamp_time(df, "calculated_at", run_at)


def aggregates_table(metrics: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Project window metrics to the window statistics table schema."""
    return _stamp(metrics, run_at).select(*names(AGGREGATES))


def regression_table(metrics: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Project window metrics to the regression table schema."""
    return _stamp(metrics, run_at).select(*names(REGRESSION))


def window_aggregates(readings: DataFrame, size: str = HOUR, run_at: datetime | None = None) -> DataFrame:
    """Window statistics table: count, mean, min, max and sample deviation per sensor window."""
    return aggregates_table(window_metrics(readings, size), run_at)


def local_regression(readings: DataFrame, size: str = HOUR, threshold: float = TREND_THRESHOLD,
                     run_at: datetime | None = None) -> DataFrame:
    """Regression table: least-squares line of value over seconds into each window, R² and label."""
    return regression_table(window_metrics(readings, size, threshold), run_at)


def regression_moments(readings: DataFrame, size: str = HOUR) -> DataFrame:
    """Count, means and centred sums of squares and products per sensor window."""
    return window_moments(readings, size).select(
        *KEY,
        F.col("records_count").alias("n"),
        "mean_x", "mean_y",
        F.greatest(F.col("sxx"), F.lit(0.0)).alias("sxx"),
        "sxy",
        F.greatest(F.col("syy"), F.lit(0.0)).alias("syy"),
    )


def distinct_sensors(readings: DataFrame) -> DataFrame:
    """Distinct non-NULL sensor ids, ascending."""
    ids = readings.select("sensor_id")
    return ids.where(F.col("sensor_id").isNotNull()).distinct().orderBy("sensor_id")


def step_sums(readings: DataFrame, step: str) -> DataFrame:
    """Per sensor and tumbling ``step``: count, means and centred sums of (x, value), ranges of both.

    x is measured from the step's start. Every reading is aggregated exactly once.
    """
    return windowed_points(readings, step).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.regr_avgx("value", "x").alias("mx"), F.regr_avgy("value", "x").alias("my"),
        F.regr_sxx("value", "x").alias("sxx"), F.regr_sxy("value", "x").alias("sxy"),
        F.regr_syy("value", "x").alias("syy"), F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("value").alias("y0"), F.max("value").alias("y1"))


def merge_steps(steps: DataFrame, step_seconds: int, size_seconds: int, sliding: bool = True,
                carry: tuple[str, ...] = (), extra_aggs: tuple[F.Column, ...] = ()) -> DataFrame:
    """Window moments of ``size_seconds`` windows from the step sums of :func:`step_sums`.

    With ``sliding`` a window starts at every step; otherwise windows are
    tumbling (aligned to the epoch). Steps are merged with the exact parallel
    update after moving each step's x mean to the window's origin; only the small
    step table is replicated, never the readings. ``carry`` step columns reach
    ``extra_aggs``, which are evaluated per window alongside the merge.
    """
    if size_seconds % step_seconds:
        raise ValueError("window length must be a whole number of steps")
    k = size_seconds // step_seconds
    if sliding:
        js = F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    else:
        js = F.pmod(F.floor(F.unix_seconds("window_start") / F.lit(step_seconds)), F.lit(k))
    placed = steps.withColumn("j", js)
    shifted = placed.select(
        "sensor_id", (F.col("window_start") - F.make_dt_interval(secs=F.col("j") * step_seconds)).alias("ws"),
        "n", (F.col("mx") + F.col("j") * step_seconds).alias("mx"), "my", "sxx", "sxy", "syy",
        (F.col("x0") + F.col("j") * step_seconds).alias("x0"), (F.col("x1") + F.col("j") * step_seconds).alias("x1"),
        "y0", "y1", *carry)
    per = Window.partitionBy("sensor_id", "ws")
    total = F.sum("n").over(per)
    centred = shifted.withColumn("wmx", F.sum(F.col("n") * F.col("mx")).over(per) / total) \
        .withColumn("wmy", F.sum(F.col("n") * F.col("my")).over(per) / total)
    dx, dy, n = F.col("mx") - F.col("wmx"), F.col("my") - F.col("wmy"), F.col("n")
    merged = centred.groupBy("sensor_id", "ws").agg(
        F.sum("n").alias("records_count"), F.first("wmx").alias("mean_x"), F.first("wmy").alias("mean_y"),
        (F.sum("sxx") + F.sum(n * dx * dx)).alias("sxx"), (F.sum("sxy") + F.sum(n * dx * dy)).alias("sxy"),
        (F.sum("syy") + F.sum(n * dy * dy)).alias("syy"), F.min("x0").alias("min_x"), F.max("x1").alias("max_x"),
        F.min("y0").alias("min_cars_per_hour"), F.max("y1").alias("max_cars_per_hour"), *extra_aggs)
    return merged.withColumnRenamed("ws", "window_start").withColumn(
        "window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds)))


def seconds_of(length: str) -> int:
    """Seconds of a window length such as ``15 minutes``."""
    number, unit = length.split()
    return int(number) * {"second": 1, "minute": 60, "hour": 3600, "day": 86_400, "week": 604_800}[unit.rstrip("s")]


def sliding_window_regression(readings: DataFrame, size: str = HOUR, slide: str = "15 minutes",
                              threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Local regression over overlapping windows; x is measured from each window's own start.

    Each reading is aggregated once, into its ``slide``-long step; the step sums
    are merged into every window that holds the step (:func:`merge_steps`).
    """
    windows = merge_steps(step_sums(readings, slide), seconds_of(slide), seconds_of(size), sliding=True)
    return with_fit(windows, threshold).select(
        *KEY, "records_count", "slope_per_second", "intercept", "r2_score", "trend_label")


def window_size_agreement(readings: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Per sensor: how often an hour's trend label matches the labels of its two half hours.

    One scan: each half hour's own label is computed from its sums and carried
    into the merge that builds the hour, which counts the halves per label. Only
    hours with readings in both halves are compared.
    """
    halves = step_sums(readings, "30 minutes")
    fitted = (F.col("x1") > F.col("x0")) & (F.col("y1") > F.col("y0"))
    half_slope = F.when(fitted, F.coalesce(F.try_divide(F.col("sxy"), F.col("sxx")), F.lit(0.0))).otherwise(0.0)
    halves = halves.withColumn("half_label", trend_label(half_slope, threshold))
    labels = ["growing", "falling", "stable"]
    counts = tuple(F.count_if(F.col("half_label") == lab).alias(f"halves_{lab}") for lab in labels)
    hours = with_fit(merge_steps(halves, 1800, 3600, sliding=False, carry=("half_label",), extra_aggs=counts),
                     threshold)
    same = F.coalesce(*[F.when(F.col("trend_label") == lab, F.col(f"halves_{lab}")) for lab in labels])
    halves_total = sum((F.col(f"halves_{lab}") for lab in labels), F.lit(0))
    compared = hours.select("sensor_id", same.alias("same"), halves_total.alias("halves")).where(F.col("halves") == 2)
    return compared.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("hours_compared"),
        F.count_if(F.col("same") == 2).alias("agree_both"),
        F.count_if(F.col("same") == 1).alias("agree_one"),
        F.count_if(F.col("same") == 0).alias("agree_none"),
    ).withColumn("agreement_share", F.col("agree_both") / F.col("hours_compared"))
