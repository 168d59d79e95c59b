"""Monthly reports on noticed clips on video sites, regardless of their current classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.dates import hours_between, month_close_utc
from noticemart.functions.domain import (
    UGC,
    is_noticed,
    is_removed,
    is_single_file,
    normalized_title_name,
    site_name,
)
from noticemart.functions.numbers import total, sum_columns
from noticemart.functions.text import lower_or_unknown
from noticemart.operators.joins import zero_fill
from noticemart.operators.spines import explode_months
from noticemart.operators.windows import running_total
from noticemart.periods import Period
from noticemart.plans.dimensions import filter_by_channels, select_title_columns
from noticemart.plans.scope import (
    with_report_dates,
    month_to_ym,
    filter_by_tenants,
    tenants,
)
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

TOP_TIERS = ("tier 1", "tier 2")

# Matches the season or episode suffix after the series name in a normalized title.
SEASON_SUFFIX_PATTERN = r"(?s)[ :,-]+(?:season|episode) [0-9]+.*"


def build_headline_metrics(
    sources: SourceTables, settings: Settings, opening_views: int
) -> DataFrame:
    """Return clip and view counts per tenant and closed month, with cumulative views starting from `opening_views`."""
    months = settings.closed_months()
    is_in_period = F.col("month") >= months.start
    # Clips noticed before the reporting period contribute only to the running total, via the first month.
    counts = (
        _get_noticed_clips(sources, settings.during(Period(end=months.end)))
        .withColumn("is_shown", is_in_period)
        .groupBy("company_id", F.greatest("month", F.lit(months.start)).alias("month"))
        .agg(
            *_build_reported_removed_aggs(F.col("is_shown")),
            total("view_count", F.col("is_shown")).alias("views"),
            total("view_count").alias("total_views"),
        )
    )
    report = zero_fill(
        explode_months(tenants(sources.titles, settings), months),
        counts,
        ["company_id", "month"],
    )
    return month_to_ym(
        report.withColumn(
            "total_views",
            running_total("total_views", ["company_id"], "month", opening_views),
        )
    )


def build_response_times(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return clip counts and the mean of whole hours from first notice to removal, per site name and month."""
    avg_response_hours = F.avg(
        hours_between("first_send_notice_date", "takeoff_time")
    ).alias("response_hours")
    clips = _get_noticed_clips(sources, settings, site=site_name())
    return month_to_ym(
        clips.groupBy("company_id", "month", "site").agg(
            *_build_reported_removed_aggs(), avg_response_hours
        )
    )


def get_top_tier_title_stats(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return clip counts for every tier 1 and tier 2 title in every closed month. Only movie and TV clips are counted."""
    months = settings.closed_months()
    top_titles = select_title_columns(
        filter_by_tenants(sources.titles, settings),
        "company_id",
        "tracking_setting_id",
        "start_at",
        title=normalized_title_name(),
        meta_type=lower_or_unknown("meta_type"),
        tier=F.lower("priority_type"),
    ).where(F.col("tier").isin(*TOP_TIERS))
    title_month_keys = ["company_id", "title_id", "month"]
    counts = (
        _get_noticed_clips(sources, settings.during(months))
        .groupBy(*title_month_keys)
        .agg(*_build_reported_removed_aggs())
    )
    is_active = null_as_false(
        (F.col("tracking_setting_id") > 0)
        & (F.col("start_at") <= month_close_utc("month"))
    )
    is_movie_or_tv = F.col("meta_type").isin("movie", "tv")
    return month_to_ym(
        zero_fill(explode_months(top_titles, months), counts, title_month_keys)
        .groupBy(
            "company_id",
            "month",
            "title",
            "meta_type",
            "tier",
            is_active.alias("is_active"),
        )
        .agg(
            total("reported", is_movie_or_tv).alias("reported"),
            total("removed", is_movie_or_tv).alias("removed"),
        )
    )


def aggregate_by_series(
    title_stats: DataFrame, suffix_pattern: str = SEASON_SUFFIX_PATTERN
) -> DataFrame:
    """Roll up the TV rows of `get_top_tier_title_stats` by series name, the title with `suffix_pattern` stripped."""
    series = F.regexp_replace("title", suffix_pattern, "").alias("series")
    return (
        title_stats.where(F.col("meta_type") == "tv")
        .groupBy("company_id", "ym", series, "tier")
        .agg(
            F.count_distinct("title").alias("titles"),
            *sum_columns("reported", "removed"),
        )
    )


def _get_noticed_clips(
    sources: SourceTables, settings: Settings, **site_labels: Column
) -> DataFrame:
    noticed = with_report_dates(
        sources.matched_videos, "first_send_notice_date", settings.by_month()
    )
    return filter_by_channels(noticed, sources.sites, [UGC], **site_labels)


def _build_reported_removed_aggs(condition: Column | None = None) -> list[Column]:
    """Build the `reported` and `removed` counts, optionally restricted to rows matching `condition`.

    Only single files count as removed, since the match-level removal time does not apply to a file set.
    """
    reported = is_noticed() if condition is None else condition & is_noticed()
    removed = reported & is_single_file() & is_removed()
    return [
        F.count_if(reported).alias("reported"),
        F.count_if(removed).alias("removed"),
    ]
