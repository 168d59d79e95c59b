"""Run configuration (tenants, dates, time zone) and business constants."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time
from decimal import Decimal

from noticemart.periods import ALL_TIME, Period, month_start

# Providers in the copyright alert scheme, in matching order: (provider name substring, display brand).
ALERT_SCHEME_BRANDS = (
    ("korvane", "korvane"),
    ("quillex", "quillex"),
    ("brumera", "quillex"),
    ("halvix", "halvix"),
    ("dovrin", "dovrin"),
    ("pelnor", "pelnor"),
    ("m&q", "pelnor"),
)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Reports never read the system clock: "now" is `as_of` at `time_of_day`.

    Attributes:
        as_of: the run date. Daily reports end the day before it, monthly ones the month before it.
        time_of_day: the UTC time of the run on that date.
        history_start: the first day of collected data. Zero-filled reports and baselines begin here.
        period: the days to compute and overwrite; defaults to all days.
        tenants: the company ids to compute and overwrite; defaults to all tenants.
        hour_offset: hours added to UTC to get the business day. Daylight saving time is not applied.
        compliance_hour_offset: the UTC offset for the compliance reports, which close their months an hour earlier.
        claims_site_id: the video site that reports its own claims in addition to our matches.
        home_country_code: the peer country that counts as "home".
        alert_scheme_brands: rules for matching and labelling providers in the copyright alert scheme.
        downloads_per_peer: downloads assumed for each peer that was sent a notice.
        legacy_downloads_per_view: file-host downloads assumed for each view before `estimate_cutover`.
        estimate_cutover: the day from which file-host downloads come from the estimation model.
    """

    as_of: date = date(2016, 6, 6)
    time_of_day: time = time(12)
    history_start: date = date(2015, 3, 1)
    period: Period = ALL_TIME
    tenants: tuple[int, ...] | None = None
    hour_offset: int = -8
    compliance_hour_offset: int = -7
    claims_site_id: int = 1
    home_country_code: int = 233
    alert_scheme_brands: tuple[tuple[str, str], ...] = ALERT_SCHEME_BRANDS
    downloads_per_peer: Decimal = Decimal("0.8")
    legacy_downloads_per_view: int = 5
    estimate_cutover: date = date(2015, 11, 1)

    @property
    def now(self) -> datetime:
        return datetime.combine(self.as_of, self.time_of_day)

    @property
    def closed_days(self) -> Period:
        """The days in `period` from `history_start` up to, but excluding, the run date."""
        return self.period.intersect(Period(self.history_start, self.as_of))

    def closed_months(self, months_of_history: int = 0) -> Period:
        """Return the months in `period` that ended before the run date and have `months_of_history` prior months."""
        available = Period(
            month_start(self.history_start, months_of_history), month_start(self.as_of)
        )
        return self.period.whole_months().intersect(available)

    def for_all_tenants(self) -> Settings:
        """Validate that no tenant filter is set and return self, for jobs that always cover all tenants."""
        if self.tenants is not None:
            raise ValueError("this job always covers all tenants")
        return self

    def for_all_time(self) -> Settings:
        """Validate that no period filter is set and return self, for jobs that report the current state."""
        if self.period != ALL_TIME:
            raise ValueError("this job always covers all time")
        return self

    def during(self, period: Period) -> Settings:
        return replace(self, period=period)

    def by_month(self) -> Settings:
        """Return a copy with the period expanded to whole months."""
        return self.during(self.period.whole_months())

    def at_offset(self, hours: int) -> Settings:
        return replace(self, hour_offset=hours)

    def in_utc(self) -> Settings:
        return self.at_offset(0)


DEFAULT_SETTINGS = Settings()
