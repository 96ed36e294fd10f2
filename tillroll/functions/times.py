"""Calendar expressions for local times without a zone.

None of them passes through the session's time zone, so an order made in an hour that daylight
saving skips keeps its time.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """The first instant of a day."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def to_interval(length: timedelta) -> Column:
    """An interval of whole seconds that can be added to a time."""
    return F.expr(f"INTERVAL {int(length.total_seconds())} SECONDS")


def day_of(column: str) -> Column:
    """The calendar date of a time."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """The first day of the month of a date or time."""
    return F.trunc(day_of(column), "month")


def months_apart(earlier: Column | str, later: Column | str) -> Column:
    """Calendar months from one date to another; negative if ``later`` comes first."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def in_year(column: str, year: int) -> Column:
    """Whether a time lies in a calendar year, as a range that file scans can push down."""
    time = F.col(column)
    return (time >= start_of_day(date(year, 1, 1))) & (
        time < start_of_day(date(year + 1, 1, 1))
    )


def epoch_micros(column: str) -> Column:
    """Microseconds since 1970 on the data's own clock."""
    seconds = (F.col(column) - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def utc_clock_time(instant: Column) -> Column:
    """What a clock in UTC shows at an instant, as a time without a zone."""
    return start_of_day(date(1970, 1, 1)) + F.unix_micros(instant) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
