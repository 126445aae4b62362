"""Column -> Column helpers: UTC calendar parts, parsing, labels.

All calendar helpers work on the epoch value of a timestamp, so their result
does not depend on ``spark.sql.session.timeZone``: every stored time is UTC.
"""

from roadpulse.functions.timeparts import (
    epoch_seconds,
    hour_window_start,
    month_floor,
    month_ordinal,
    rebase_time,
    shift_months,
    utc_date,
    utc_hour,
    whole_seconds,
)
from roadpulse.functions.labels import series_name, trend_label

__all__ = [
    "epoch_seconds", "hour_window_start", "month_floor", "month_ordinal", "rebase_time",
    "shift_months", "utc_date", "utc_hour", "whole_seconds",
    "series_name", "trend_label",
]
