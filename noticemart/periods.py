"""Ranges of calendar days, and the filters that select them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticemart.functions.dates import timestamp


def month_start(day: date, months_later: int = 0) -> date:
    """The first day of the month of `day`, or of a month that many months later."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date(year, month + 1, 1)


def week_start(day: date) -> date:
    """The Monday on or before `day`."""
    return day - timedelta(days=day.weekday())


@dataclass(frozen=True)
class Period:
    """The days from `start` up to, but not including, `end`. A missing bound is open."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def days(cls, first: date, last: date | None = None) -> Period:
        """One day, or the days from `first` to `last`, both included."""
        return cls(first, (last or first) + timedelta(days=1))

    @classmethod
    def months(cls, first: str, last: str | None = None) -> Period:
        """One yyyy-MM month, or the months from `first` to `last`, both included."""
        return cls(
            date.fromisoformat(f"{first}-01"),
            month_start(date.fromisoformat(f"{last or first}-01"), 1),
        )

    @classmethod
    def yesterday(cls, as_of: date) -> Period:
        return cls(as_of - timedelta(days=1), as_of)

    @classmethod
    def last_week(cls, as_of: date) -> Period:
        return cls(week_start(as_of) - timedelta(days=7), week_start(as_of))

    @classmethod
    def last_month(cls, as_of: date) -> Period:
        return cls(month_start(as_of, -1), month_start(as_of))

    @classmethod
    def month_to_date(cls, as_of: date) -> Period:
        return cls(month_start(as_of), as_of)

    @classmethod
    def year_to_date(cls, as_of: date) -> Period:
        return cls(date(as_of.year, 1, 1), as_of)

    @classmethod
    def trailing_year(cls, as_of: date) -> Period:
        """The twelve full months before the month of `as_of`."""
        return cls(month_start(as_of, -12), month_start(as_of))

    @property
    def last_day(self) -> date:
        if self.end is None:
            raise ValueError("an open-ended period has no last day")
        return self.end - timedelta(days=1)

    @property
    def is_empty(self) -> bool:
        return (
            self.start is not None and self.end is not None and self.start >= self.end
        )

    def intersect(self, other: Period) -> Period:
        starts = [day for day in (self.start, other.start) if day]
        ends = [day for day in (self.end, other.end) if day]
        return Period(max(starts, default=None), min(ends, default=None))

    def covers(self, other: Period) -> bool:
        return self.intersect(other) == other

    def whole_months(self) -> Period:
        """This period widened to the months it touches."""
        if self.is_empty:
            return self
        return Period(
            self.start and month_start(self.start),
            self.end and month_start(self.last_day, 1),
        )

    def whole_weeks(self) -> Period:
        """This period widened to the Monday weeks it touches."""
        if self.is_empty:
            return self
        return Period(
            self.start and week_start(self.start),
            self.end and week_start(self.last_day) + timedelta(days=7),
        )

    def with_months_before(self, months: int) -> Period:
        """The months this period touches, and that many before them."""
        if self.is_empty:
            return self
        return Period(
            self.start and month_start(self.start, -months), self.whole_months().end
        )

    def with_days_before(self, days: int) -> Period:
        if self.is_empty:
            return self
        return Period(self.start and self.start - timedelta(days=days), self.end)

    def month_starts(self) -> list[date]:
        """The first day of each month that a closed period touches."""
        months = (
            (self.last_day.year - self.start.year) * 12
            + self.last_day.month
            - self.start.month
            + 1
        )
        return (
            []
            if self.is_empty
            else [month_start(self.start, later) for later in range(months)]
        )

    def holds_day(self, day: Column) -> Column:
        """Whether a date lies in the period. A null date never does."""
        return _between(
            day, *(F.lit(bound) if bound else None for bound in (self.start, self.end))
        )

    def holds_time(self, moment: Column, hour_offset: int = 0) -> Column:
        """Whether a UTC timestamp falls on a business day of the period. A null time never does.

        The bounds are shifted instead of the column, so the comparison reaches the file scan.
        """
        bounds = (
            (
                timestamp(
                    datetime.combine(bound, time()) - timedelta(hours=hour_offset)
                )
                if bound
                else None
            )
            for bound in (self.start, self.end)
        )
        return _between(moment, *bounds)


ALL_TIME = Period()


def _between(value: Column, lower: Column | None, upper: Column | None) -> Column:
    condition = value.isNotNull()
    if lower is not None:
        condition &= value >= lower
    if upper is not None:
        condition &= value < upper
    return condition
