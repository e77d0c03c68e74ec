"""Arithmetic on timezone-naive timestamps. No expression here depends on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, extract, lit, make_dt_interval, trunc

from peerlift.config import DateRange
from peerlift.functions.columns import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)
MICROSECOND = "INTERVAL '0.000001' SECOND"
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | datetime | None) -> Column:
    """Build a timestamp literal without a time zone. A date is interpreted as midnight."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def within(timestamp: ColumnOrName, period: DateRange) -> Column:
    """Check whether `timestamp` is in `period`. The column is compared directly to allow predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_ntz_literal(period.first)) & (
        timestamp < timestamp_ntz_literal(period.end)
    )


def to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def format_day(timestamp: ColumnOrName) -> Column:
    """Format the date as a yyyy-MM-dd string."""
    return to_day(timestamp).cast("string")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (as_column(timestamp) - timestamp_ntz_literal(EPOCH)).cast("long")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(to_day(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(to_day(timestamp), "month")


def add_days(timestamp: ColumnOrName, days: int | Column) -> Column:
    """Shift `timestamp` by whole 24-hour periods."""
    return as_column(timestamp) + make_dt_interval(lit(days))


def add_microsecond(timestamp: ColumnOrName) -> Column:
    """Return the next representable timestamp, which turns an exclusive lower bound into an inclusive one."""
    return as_column(timestamp) + expr(MICROSECOND)


def subtract_microsecond(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp) - expr(MICROSECOND)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete 24-hour periods between two timestamps, e.g. 0 from 23:00 to 01:00 the next day.

    Uses subtraction because `timestamp_diff` converts through the session time zone and is off by an hour
    for local times that fall in a daylight saving gap.
    """
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("long")


def fractional_days(interval: ColumnOrName) -> Column:
    """Convert an interval to fractional 24-hour days, with microsecond precision."""
    return as_column(interval).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY
