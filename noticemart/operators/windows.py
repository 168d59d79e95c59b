"""Latest-record deduplication, trailing sums and counter deltas.

The window functions run on data already aggregated to one row per key and period, so partition size is bounded by
the number of periods rather than by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName
from noticemart.functions.numbers import null_as_zero


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort lowest), plus aggregates over all rows for that key.

    Uses an aggregate instead of a ranking window, so the rows of a hot key are reduced before the shuffle.
    Ties are broken by the remaining columns, which makes the result deterministic.
    """
    remaining_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *remaining_cols)).alias("_latest"), *agg_exprs
    )
    return latest.select(*keys, "_latest.*", *aggregates).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )


def trailing_sum(
    value: ColumnOrName,
    keys: Sequence[str],
    period_number: Column,
    num_periods: int,
    with_current: bool = False,
) -> Column:
    """Sum `value` over a trailing window of `num_periods` calendar periods. Missing periods count as 0.

    The window ends at the previous period, or at the row's own period if `with_current` is set.
    """
    end_offset = 0 if with_current else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_number)
        .rangeBetween(end_offset - num_periods + 1, end_offset)
    )
    return null_as_zero(F.sum(value).over(window))


def running_total(
    value: ColumnOrName, keys: Sequence[str], period_col: str, opening_balance: int = 0
) -> Column:
    """Return `opening_balance` plus the cumulative sum of `value` up to and including the row's period."""
    return (
        null_as_zero(F.sum(value).over(Window.partitionBy(*keys).orderBy(period_col)))
        + opening_balance
    )


def compute_counter_deltas(
    readings: DataFrame, keys: Sequence[str], period_col: str, counter_col: str
) -> DataFrame:
    """Compute the increase in a cumulative counter for each period that has a reading.

    `gained` is the period's `peak` minus the `earlier_peak` across all previous periods, floored at 0. A counter
    that decreases therefore shows no gain until it exceeds its previous peak.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        readings.where(F.col(counter_col).isNotNull())
        .groupBy(*keys, period_col)
        .agg(F.max(counter_col).alias("peak"))
        .withColumn("earlier_peak", null_as_zero(F.max("peak").over(preceding_window)))
        .withColumn(
            "gained", F.greatest(F.col("peak") - F.col("earlier_peak"), F.lit(0))
        )
    )
