"""Number formatting for report sheets and listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName, to_column
from noticemart.functions.numbers import rounded_ratio, widen_integer

BLANK = "-"


def format_thousands(value: ColumnOrName) -> Column:
    """Format an integer with thousands separators, e.g. 12,345."""
    return F.format_number(to_column(value).cast("bigint"), 0)


def format_percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format the ratio of two counts as an exactly rounded percentage, e.g. 7.50%; null when `denominator` is 0."""
    basis_points = rounded_ratio(widen_integer(numerator) * 10000, denominator)
    return F.concat(
        (basis_points.cast("decimal(20,0)") / 100).cast("decimal(20,2)").cast("string"),
        F.lit("%"),
    )


def format_duration(seconds: ColumnOrName) -> Column:
    """Format a duration as HH:mm:ss with no upper limit on hours; null for null or negative input."""
    seconds = to_column(seconds)
    hours, minutes = (
        F.call_function("div", seconds, F.lit(divisor)) for divisor in (3600, 60)
    )
    return F.when(
        seconds >= 0,
        F.format_string("%02d:%02d:%02d", hours, minutes % 60, seconds % 60),
    )


def zero_as_blank(count: ColumnOrName) -> Column:
    return F.when(to_column(count) == 0, BLANK).otherwise(
        to_column(count).cast("string")
    )
