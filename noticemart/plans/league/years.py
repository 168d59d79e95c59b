"""Shared league table helpers: reserved names and trailing twelve-month windows labelled by their end month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from noticemart.functions.numbers import total
from noticemart.operators.ranking import reconcile_totals
from noticemart.operators.spines import explode_month_windows
from noticemart.periods import Period
from noticemart.settings import Settings

# Sites and titles with these names are never ranked, as they would be mistaken for a placeholder or summary row.
RESERVED_NAMES = ("unknown", "other", "total")

MONTHS_PER_YEAR = 12


def get_window_end_months(settings: Settings) -> Period:
    """Return the run's closed months that have enough history to end a full twelve-month window."""
    return settings.closed_months(months_of_history=MONTHS_PER_YEAR - 1)


def get_trailing_year_period(end_months: Period) -> Period:
    """Return the period covered by the twelve-month windows ending in `end_months`."""
    return end_months.with_months_before(MONTHS_PER_YEAR - 1)


def sum_trailing_years(
    monthly: DataFrame, keys: Sequence[str], measures: Sequence[str], end_months: Period
) -> DataFrame:
    """Sum monthly rows over each twelve-month window ending in `end_months`. `keys` must include `month`."""
    dtypes = dict(monthly.dtypes)
    sum_exprs = (total(name).cast(dtypes[name]).alias(name) for name in measures)
    return (
        explode_month_windows(monthly, MONTHS_PER_YEAR, end_months)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )


def reconcile_to_monthly_totals(
    league: DataFrame,
    monthly_totals: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    top_k: int,
    end_months: Period,
) -> DataFrame:
    """Set each Total row of a twelve-month league to the sum of the previously reported monthly totals."""
    return reconcile_totals(
        league,
        sum_trailing_years(monthly_totals, group_keys, measures, end_months),
        group_keys,
        measures,
        top_k,
    )
