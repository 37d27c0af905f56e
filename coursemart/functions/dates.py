"""Date and timestamp expressions.

Warehouse timestamps have no time zone. `date_trunc`, `timestamp_diff` and `date_format` would
convert them through the session time zone and shift values that fall in a daylight-saving gap, so
these expressions use only date casts and interval arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName, as_column

# Start of the 2023 academic year. The term-start report variants are pinned to this date.
TERM_START = dt.date(2023, 9, 1)


def timestamp_literal(value: dt.date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def previous_year(as_of: dt.date | None = None) -> int:
    """Return the previous calendar year relative to `as_of`, which defaults to today."""
    return (as_of or dt.date.today()).year - 1


def in_year(ts: ColumnOrName, year: int) -> Column:
    """Check whether `ts` is in `year`. Unlike `year(ts)`, a range allows predicate pushdown."""
    ts = as_column(ts)
    return (ts >= timestamp_literal(dt.date(year, 1, 1))) & (
        ts < timestamp_literal(dt.date(year + 1, 1, 1))
    )


def to_day(ts: ColumnOrName) -> Column:
    """Cast `ts` to a date."""
    return as_column(ts).cast("date")


def format_date(ts: ColumnOrName) -> Column:
    """Format `ts` as yyyy-MM-dd."""
    return to_day(ts).cast("string")


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month containing `ts`."""
    return F.trunc(to_day(ts), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, or 0 within the same month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate `ts` to the hour."""
    return to_day(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed interval from `start` to `end`, with microsecond precision."""
    return as_column(end) - as_column(start)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def interval_to_rounded_seconds(interval: Column) -> Column:
    """Round an interval to the nearest second, as a bigint. Ties round away from zero."""
    return F.round(interval.cast("decimal(18,6)")).cast("long")


def time_bucket(ts: ColumnOrName, width: dt.timedelta) -> Column:
    """Return the index of the time bucket containing `ts`, with `width` truncated to seconds."""
    seconds = elapsed(timestamp_literal(dt.date.min), ts).cast("long")
    return F.floor(seconds / int(width.total_seconds()))


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return date dimension columns, using Monday = 1, ISO weeks and the calendar year."""
    day_of_week = F.weekday(day) + 1
    return {
        "day_of_week": day_of_week,
        "day_name": F.date_format(day, "EEEE"),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "week_of_year": F.weekofyear(day),
        "month_number": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": day_of_week >= 6,
    }
