"""Date arithmetic in the lender's local time. Timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmill.functions.columns import ColumnOrName, as_column

# Durations in microseconds, matching `to_epoch_micros`.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def moment(time: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Calling `F.lit` on a datetime would apply the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(timestamp) - moment(_EPOCH), F.lit(timedelta(microseconds=1))
    )


def truncate_to_seconds(epoch_micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to epoch seconds, rounding down even for times before 1970."""
    micros_per_second = F.lit(SECOND)
    return F.call_function(
        "div",
        as_column(epoch_micros) - F.pmod(epoch_micros, micros_per_second),
        micros_per_second,
    )


def month_start(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(time), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
