"""Column expressions for business days, month labels and elapsed time.

Timestamps are timezone-naive UTC values. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName, to_column

# Sentinel that text extracts use for an event that never occurred.
ZERO_TIMESTAMP = "0000-00-00 00:00:00"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EPOCH = datetime(1970, 1, 1)


def timestamp(moment: datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def interval(amount: int, unit: str) -> Column:
    """Return an interval literal; `unit` is second, hour, day or month."""
    return F.expr(f"INTERVAL '{amount:d}' {unit}")


def apply_hour_offset(moment: ColumnOrName, hour_offset: int) -> Column:
    return (
        to_column(moment) + interval(hour_offset, "hour")
        if hour_offset
        else to_column(moment)
    )


def business_day(moment: ColumnOrName, hour_offset: int = 0) -> Column:
    return apply_hour_offset(moment, hour_offset).cast("date")


def business_month(moment: ColumnOrName, hour_offset: int = 0) -> Column:
    """Return the first day of the business month."""
    return trunc_to_month(business_day(moment, hour_offset))


def trunc_to_month(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def trunc_to_week(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def month_close_utc(month_start: ColumnOrName, hour_offset: int = 0) -> Column:
    """Return the exclusive UTC end timestamp of the business month beginning on `month_start`."""
    return apply_hour_offset(
        F.add_months(month_start, 1).cast("timestamp_ntz"), -hour_offset
    )


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential calendar month index, for use in window range frames."""
    return F.year(day) * 12 + F.month(day)


def format_year_month(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def parse_year_month(year_month: ColumnOrName) -> Column:
    return F.concat(year_month, F.lit("-01")).cast("date")


def is_month_end(day: ColumnOrName) -> Column:
    return to_column(day) == F.last_day(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (to_column(end) - to_column(start)).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of minutes from `start` to `end`, truncated toward zero."""
    return F.call_function("div", seconds_between(start, end), F.lit(60))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of hours from `start` to `end`, truncated toward zero."""
    return F.call_function("div", seconds_between(start, end), F.lit(3600))


def epoch_seconds(moment: ColumnOrName) -> Column:
    return seconds_between(timestamp(_EPOCH), moment)


def date_from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date; null if out of range."""
    return F.date_from_unix_date(F.floor(to_column(seconds) / 86400).try_cast("int"))


def time_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(to_column(moment).cast("string"), ".", 1)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp; null for invalid input, including `ZERO_TIMESTAMP`."""
    text = to_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date; null for invalid input."""
    text = to_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
