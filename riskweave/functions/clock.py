"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    hour,
    lit,
    localtimestamp,
    make_timestamp_ntz,
    month,
    trunc,
    unix_date,
    year,
)

# Durations in microseconds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def timestamp_ntz_literal(time: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def run_timestamp(fixed_time: datetime | None = None) -> Column:
    """Return the run timestamp, constant across rows. Pass ``fixed_time`` to override it for reproducible runs."""
    return localtimestamp() if fixed_time is None else timestamp_ntz_literal(fixed_time)


def micros(time: str) -> Column:
    """Return epoch microseconds. ``timestamp_diff`` would shift times that fall in the session time zone's DST gaps."""
    date = col(time).cast("date")
    # Casting an interval truncates it to whole seconds, so scale it first.
    micros_since_midnight = ((col(time) - date.cast("timestamp_ntz")) * 1_000_000).cast(
        "bigint"
    )
    return unix_date(date) * DAY + micros_since_midnight


def month_start(time: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(time).cast("date"), "month")


def hour_of(time: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert through the session time zone."""
    return make_timestamp_ntz(
        year(time), month(time), day(time), hour(time), lit(0), lit(0)
    )
