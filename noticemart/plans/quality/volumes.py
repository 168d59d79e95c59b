"""Checks that volumes have not collapsed. A rise never fails, and a period without data counts as 0."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions.dates import month_index, trunc_to_week
from noticemart.functions.domain import (
    HOSTING_CHANNELS,
    STREAMING_CHANNELS,
    is_infringing,
    is_removed,
)
from noticemart.functions.numbers import (
    null_as_zero,
    rounded_ratio,
    total,
    widen_integer,
)
from noticemart.operators.joins import zero_fill
from noticemart.operators.reshape import union_by_name
from noticemart.operators.spines import (
    explode_days,
    explode_months,
    explode_values,
    explode_weeks,
    explode_month_windows,
)
from noticemart.operators.windows import trailing_sum
from noticemart.periods import Period, week_start
from noticemart.plans.compliance.month_end import (
    is_over_ten_minutes,
    get_streaming_infringements,
)
from noticemart.plans.dimensions import filter_by_channels
from noticemart.plans.scope import (
    with_report_dates,
    scoped_daily_views,
    month_to_ym,
    tenants,
)
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

# How many earlier periods make the baseline, and the percentage of their mean that a period must reach.
BASELINE_DAYS, DAILY_FLOOR = 20, 15
BASELINE_WEEKS, WEEKLY_FLOOR = 2, 5
BASELINE_MONTHS, MONTHLY_FLOOR = 3, 40

FEED_DAY_KEYS = ("company_id", "feed", "report_day")
HEALTH_CHECKS = ("has_rows", "not_zero", "no_drop")


def get_check_period(settings: Settings) -> Period:
    """The run's closed days that have a full baseline of history before them."""
    return settings.closed_days.intersect(
        Period(settings.history_start + timedelta(days=BASELINE_DAYS))
    )


def check_daily_health(
    feeds: dict[str, tuple[DataFrame, Column]], companies: DataFrame, days: Period
) -> DataFrame:
    """Check for every company, feed and day that rows exist, that their volume is not 0 and that it has not dropped.

    Each feed is rows with `company_id` and `report_day`, baseline days included, and what one row adds to the volume.
    `healthy` is the verdict over all checks of a company's day.
    """
    measured = union_by_name(
        rows.groupBy("company_id", F.lit(name).alias("feed"), "report_day").agg(
            F.count("*").alias("row_count"),
            total(volume.cast("bigint")).alias("volume"),
        )
        for name, (rows, volume) in feeds.items()
    )
    expected = explode_days(
        explode_values(companies, "feed", list(feeds)),
        days.with_days_before(BASELINE_DAYS),
    )
    baseline = trailing_sum(
        "volume", ["company_id", "feed"], F.unix_date("report_day"), BASELINE_DAYS
    )
    all_pass = F.col("has_rows") & F.col("not_zero") & F.col("no_drop")
    return (
        zero_fill(expected, measured, FEED_DAY_KEYS)
        .withColumn("baseline", baseline)
        .where(days.holds_day(F.col("report_day")))
        .withColumn(
            "volume_percent",
            level_percent(widen_integer("volume") * BASELINE_DAYS, F.col("baseline")),
        )
        .withColumn("has_rows", F.col("row_count") > 0)
        .withColumn("not_zero", F.col("volume") != 0)
        .withColumn("no_drop", F.col("volume_percent") >= DAILY_FLOOR)
        .withColumn(
            "healthy",
            F.bool_and(all_pass).over(Window.partitionBy("company_id", "report_day")),
        )
    )


def check_source_feed_health(sources: SourceTables, settings: Settings) -> DataFrame:
    """`daily_health` of the feeds of matches (infringing ones), peers (noticed ones) and views (their sum)."""
    days = get_check_period(settings)
    scope = settings.during(days.with_days_before(BASELINE_DAYS))
    feeds = {
        "matches": (
            with_report_dates(sources.matched_videos, "created_at", scope),
            is_infringing(),
        ),
        "peers": (
            with_report_dates(sources.p2p_sightings, "created_at", scope),
            F.col("first_notice_send_time").isNotNull(),
        ),
        "views": (scoped_daily_views(sources.daily_views, scope), F.col("view_count")),
    }
    return check_daily_health(feeds, tenants(sources.titles, settings), days)


def get_failed_checks(
    health: DataFrame, key: Sequence[str] = FEED_DAY_KEYS
) -> DataFrame:
    """One row per `key` and failed `check_name` of `HEALTH_CHECKS`."""
    return (
        health.unpivot(list(key), list(HEALTH_CHECKS), "check_name", "passed")
        .where(~F.col("passed"))
        .drop("passed")
    )


def check_periodic_volumes(sources: SourceTables, settings: Settings) -> DataFrame:
    """Each hosting channel's weekly and monthly notices, and its monthly notices per removal, against earlier ones."""
    first_week = settings.history_start + timedelta(weeks=BASELINE_WEEKS)
    weeks = settings.period.whole_weeks().intersect(
        Period(first_week, week_start(settings.as_of))
    )
    months = settings.closed_months(BASELINE_MONTHS)
    channels = explode_values(
        tenants(sources.titles, settings), "channel", HOSTING_CHANNELS
    )
    start = F.col("period_start")

    def series(
        expected: DataFrame,
        period: Period,
        period_start: Column,
        number: Column,
        earlier: int,
    ) -> DataFrame:
        noticed = with_report_dates(
            sources.matched_videos.where(is_infringing()),
            "first_send_notice_date",
            settings.during(period),
        )
        counted = (
            filter_by_channels(noticed, sources.sites, HOSTING_CHANNELS)
            .groupBy("company_id", "channel", period_start.alias("period_start"))
            .agg(
                F.count("*").alias("reported"),
                F.count_if(is_removed()).alias("removed"),
            )
        )
        before = {
            f"{name}_before": trailing_sum(name, channels.columns, number, earlier)
            for name in ("reported", "removed")
        }
        return zero_fill(
            expected, counted, [*channels.columns, "period_start"]
        ).withColumns(before)

    def checked(rows: DataFrame, period: Period, checks: Sequence[Column]) -> DataFrame:
        return rows.where(period.holds_day(start)).select(
            "company_id", "channel", F.inline(F.array(*checks))
        )

    with_weeks = weeks.with_days_before(7 * BASELINE_WEEKS)
    with_months = months.with_months_before(BASELINE_MONTHS)
    every_week = explode_weeks(channels, with_weeks, "period_start")
    every_month = explode_months(channels, with_months, "period_start")
    weekly = series(
        every_week,
        with_weeks,
        trunc_to_week("report_day"),
        F.unix_date(start),
        7 * BASELINE_WEEKS,
    )
    monthly = series(
        every_month, with_months, F.col("month"), month_index(start), BASELINE_MONTHS
    )
    weekly_checks = [_build_volume_check("weekly_volume", BASELINE_WEEKS, WEEKLY_FLOOR)]
    monthly_checks = [
        _build_volume_check("monthly_volume", BASELINE_MONTHS, MONTHLY_FLOOR),
        _build_ratio_check(),
    ]
    return checked(weekly, weeks, weekly_checks).unionByName(
        checked(monthly, months, monthly_checks)
    )


def check_year_to_date_volumes(sources: SourceTables, settings: Settings) -> DataFrame:
    """The newest month of each year-to-date snapshot of long clips against the three months before it.

    A snapshot holds its own year only, so months of the year before are taken as December's snapshot had them.
    """
    months = settings.closed_months(BASELINE_MONTHS)
    clips = get_streaming_infringements(
        sources, settings.during(months.with_months_before(BASELINE_MONTHS))
    )
    counted = (
        clips.where(is_over_ten_minutes())
        .groupBy("company_id", "channel", "month", "removal_month")
        .count()
    )
    seen = explode_month_windows(
        counted.withColumn("notice_month", F.col("month")), BASELINE_MONTHS + 1, months
    )
    snapshot = F.least(
        "month", F.make_date(F.year("notice_month"), F.lit(12), F.lit(1))
    )
    counts = (F.col("measure") == "reported") | (F.col("removal_month") <= snapshot)
    is_newest = F.col("notice_month") == F.col("month")
    key = ["company_id", "channel", "measure", "month"]
    measures = ["reported", "removed"]
    measured = (
        explode_values(seen, "measure", measures)
        .where(counts)
        .groupBy(*key)
        .agg(
            total("count", is_newest).alias("observed"),
            total("count", ~is_newest).alias("baseline"),
        )
    )
    channels = explode_values(
        tenants(sources.titles, settings), "channel", STREAMING_CHANNELS
    )
    return month_to_ym(
        zero_fill(
            explode_months(explode_values(channels, "measure", measures), months),
            measured,
            key,
        )
        .withColumn(
            "level_percent",
            level_percent(
                widen_integer("observed") * BASELINE_MONTHS, F.col("baseline")
            ),
        )
        .withColumn("passed", F.col("level_percent") >= MONTHLY_FLOOR)
    )


def level_percent(observed: Column, expected: Column) -> Column:
    """One whole number as an exactly rounded percentage of another; 0 when there is nothing to compare with."""
    return null_as_zero(rounded_ratio(widen_integer(observed) * 100, expected))


def _build_volume_check(name: str, periods: int, floor: int) -> Column:
    before = F.col("reported_before")
    level = level_percent(widen_integer("reported") * periods, before)
    return _build_check_result(
        name, F.col("reported").cast("double"), before / periods, level, floor
    )


def _build_ratio_check() -> Column:
    level = level_percent(
        widen_integer("reported") * F.col("removed_before"),
        widen_integer("removed") * F.col("reported_before"),
    )
    ratios = F.try_divide("reported", "removed"), F.try_divide(
        "reported_before", "removed_before"
    )
    return _build_check_result("monthly_ratio", *ratios, level, MONTHLY_FLOOR)


def _build_check_result(
    name: str, observed: Column, baseline: Column, level: Column, floor: int
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        "period_start",
        observed.alias("observed"),
        baseline.alias("baseline"),
        level.alias("level_percent"),
        (level >= floor).alias("passed"),
    )
