from datetime import date

import pytest
from pyspark.sql import functions as F

from noticemart import Period, Settings
from noticemart.periods import ALL_TIME
from tests.tables import make_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("relative", "start", "end"),
    [
        (Period.yesterday, "2016-01-05", "2016-01-06"),
        (Period.last_week, "2015-12-28", "2016-01-04"),
        (Period.last_month, "2015-12-01", "2016-01-01"),
        (Period.month_to_date, "2016-01-01", "2016-01-06"),
        (Period.year_to_date, "2016-01-01", "2016-01-06"),
        (Period.trailing_year, "2015-01-01", "2016-01-01"),
    ],
)
def test_relative_periods_handle_year_boundary(relative, start, end):
    assert relative(date(2016, 1, 6)) == Period(
        date.fromisoformat(start), date.fromisoformat(end)
    )


def test_periods_expand_to_month_and_week_boundaries():
    period = Period.days(date(2016, 2, 29), date(2016, 3, 1))
    assert period.whole_months() == Period.months("2016-02", "2016-03")
    assert period.whole_weeks() == Period.days(date(2016, 2, 29), date(2016, 3, 6))
    assert period.with_months_before(11) == Period.months("2015-03", "2016-03")
    assert (
        ALL_TIME.whole_months()
        == ALL_TIME.with_months_before(11)
        == ALL_TIME.with_days_before(7)
        == ALL_TIME
    )


def test_empty_period_stays_empty_with_lookback():
    empty = Period.months("2016-01").intersect(Period.months("2016-03"))
    assert (
        empty.is_empty
        and empty.with_months_before(11).is_empty
        and empty.with_days_before(90).is_empty
    )


def test_closed_periods_are_bounded_by_history_start_and_run_date():
    settings = Settings(as_of=date(2016, 6, 6), history_start=date(2015, 3, 1))
    assert settings.closed_days == Period.days(date(2015, 3, 1), date(2016, 6, 5))
    assert settings.closed_months() == Period.months("2015-03", "2016-05")
    assert settings.closed_months(months_of_history=11) == Period.months(
        "2016-02", "2016-05"
    )


def test_business_month_boundaries_respect_utc_offset(spark):
    timestamps_df = make_df(
        spark,
        "at timestamp_ntz",
        ("2016-03-01 07:59:59",),
        ("2016-03-01 08:00",),
        ("2016-04-01 08:00",),
        (None,),
    )
    assert collect_sorted_rows(
        timestamps_df.where(Period.months("2016-03").holds_time(F.col("at"), -8))
    ) == [("2016-03-01 08:00:00",)]
    assert timestamps_df.where(ALL_TIME.holds_time(F.col("at"))).count() == 3
