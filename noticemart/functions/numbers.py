"""Null-safe sums, exact rounding and histogram buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName, to_column

ESTIMATE_TYPE = "decimal(28,8)"
BYTES_PER_MIB = 1024 * 1024


def null_as_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally only over rows matching `where`. An empty or all-null input sums to 0."""
    return null_as_zero(
        F.sum(value if where is None else F.when(where, to_column(value)))
    )


def sum_columns(*column_names: str) -> list[Column]:
    """Aggregate each column with `total`, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def widen_integer(value: ColumnOrName) -> Column:
    """Cast an integer to decimal(38,0) so that products of counts cannot overflow."""
    return to_column(value).cast("decimal(38,0)")


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers, rounding half away from zero; null when the denominator is 0.

    Uses integer arithmetic only, since floating-point error can round values near .5 the wrong way.
    """
    dividend = widen_integer(numerator)
    divisor = widen_integer(denominator)
    magnitude = F.call_function(
        "div", F.abs(dividend) * 2 + F.abs(divisor), F.abs(divisor) * 2
    )
    return F.when(
        divisor != 0,
        F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1) * magnitude,
    )


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; null on invalid input or 64-bit overflow."""
    text = to_column(text)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a JSON-style number as `data_type`; null if the input is invalid or does not fit the type."""
    text = to_column(text)
    return F.when(
        text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"),
        text.try_cast(data_type),
    )


def bucket_counts(
    value: ColumnOrName, upper_bounds: Mapping[str, int | None]
) -> Sequence[Column]:
    """Return one count per histogram bucket, given bucket names and exclusive upper bounds in ascending order.

    The first bucket has no lower bound, and a bound of None leaves the last unbounded. Nulls are not counted.
    """
    value, counts, lower = to_column(value), [], None
    for name, upper in upper_bounds.items():
        meets_lower_bound = value.isNotNull() if lower is None else value >= lower
        counts.append(
            F.count_if(
                meets_lower_bound
                if upper is None
                else meets_lower_bound & (value < upper)
            ).alias(name)
        )
        lower = upper
    return counts
