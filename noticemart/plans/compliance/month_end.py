"""Month-end compliance snapshots. A removal counts only if it occurred before the month closed.

These reports use the compliance time zone offset, `Settings.compliance_hour_offset`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.dates import (
    business_month,
    interval,
    month_close_utc,
    format_year_month,
    seconds_between,
    timestamp,
)
from noticemart.functions.domain import (
    ACTIVE,
    STREAMING_CHANNELS,
    canonical_title,
    is_infringing,
    is_noticed,
    normalized_title_name,
    site_alias,
    site_name,
    title_status,
)
from noticemart.functions.numbers import bucket_counts, null_as_zero, total, sum_columns
from noticemart.functions.text import lower_or_unknown
from noticemart.operators.windows import compute_counter_deltas
from noticemart.periods import Period
from noticemart.plans.dimensions import filter_by_channels, with_site, with_title
from noticemart.plans.scope import with_report_dates, month_to_ym
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

LONG_CLIP_SECONDS = 600

_SECONDS_PER_DAY = 24 * 3600
# Latency buckets with their exclusive upper bounds in seconds.
LATENCY_BUCKETS = {
    "under_1d": _SECONDS_PER_DAY,
    "from_1d_to_3d": 3 * _SECONDS_PER_DAY,
    "from_3d_to_5d": 5 * _SECONDS_PER_DAY,
    "from_5d_to_7d": 7 * _SECONDS_PER_DAY,
    "over_7d": None,
}

_TRACKING_COLUMNS = ("is_valid", "tracking_setting_id", "start_at", "stop_at")


def build_site_compliance(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate clips of tracked titles by streaming site: reported, removed after one or multiple notices, and view growth."""
    is_removed = F.col("is_removed")
    has_one_notice = F.col("count_send_notice") == 1
    clips = _with_views_gained(
        _get_tracked_clips(sources, settings),
        ["site_id", "long_clip", "channel", "count_send_notice"],
        sources,
        settings,
    )
    counts = clips.groupBy(
        "company_id", "month", "site_id", "long_clip", "channel"
    ).agg(
        F.count("*").alias("reported"),
        F.count_if(is_removed).alias("removed"),
        F.count_if(is_removed & has_one_notice).alias("removed_one_notice"),
        F.count_if(is_removed & ~has_one_notice).alias("removed_many_notices"),
        *sum_columns("views"),
    )
    counts_with_site = with_site(
        month_to_ym(counts),
        sources.sites,
        site=site_alias(),
        host_country=F.col("country_name"),
    )
    return counts_with_site.select(
        "company_id",
        "ym",
        "site_id",
        "long_clip",
        "channel",
        "site",
        "host_country",
        "reported",
        "removed",
        "removed_one_notice",
        "removed_many_notices",
        "views",
    )


def build_title_compliance(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate clips of tracked titles by content type and title. Only movies and TV series are grouped by alias."""
    clips = _with_views_gained(
        _get_tracked_clips(sources, settings),
        ["title_id", "content_type", "long_clip"],
        sources,
        settings,
    )
    title_columns = {
        "alias": canonical_title(),
        "name": normalized_title_name(),
        "tier": F.lower("priority_type"),
    }
    content_type = lower_or_unknown("content_type")
    by_title_id = clips.groupBy(
        "company_id",
        "month",
        content_type.alias("content_type"),
        "title_id",
        "long_clip",
    ).agg(
        F.count("*").alias("reported"),
        F.count_if("is_removed").alias("removed"),
        *sum_columns("views"),
    )
    title = F.when(F.col("content_type").isin("movie", "tv"), F.col("alias")).otherwise(
        F.col("name")
    )
    return month_to_ym(
        with_title(by_title_id, sources.titles, **title_columns)
        .groupBy(
            "company_id", "month", "content_type", title.alias("title"), "long_clip"
        )
        .agg(F.max("tier").alias("tier"), *sum_columns("reported", "removed", "views"))
    )


def build_removal_latency(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count removed clips of tracked titles per site, bucketed by time from first notice to removal."""
    latency = F.when(
        F.col("is_removed"), seconds_between("first_send_notice_date", "takeoff_time")
    )
    return month_to_ym(
        _get_tracked_clips(sources, settings)
        .withColumn("latency", latency)
        .groupBy("company_id", "month", "site_id", "channel")
        .agg(
            F.count("latency").alias("removed"),
            *bucket_counts("latency", LATENCY_BUCKETS),
        )
    )


def build_active_titles_ytd(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return year-to-date reported and removed clip counts for the titles active at each month end."""
    snapshots = _aggregate_year_to_date(
        get_streaming_infringements(sources, _extend_to_year_start(settings)),
        ["channel", "title_id"],
        settings,
    )
    snapshots_with_title = with_title(
        snapshots, sources.titles, *_TRACKING_COLUMNS, title=canonical_title()
    )
    counts = (
        snapshots_with_title.where(_is_active_at_close(settings))
        .groupBy("company_id", "month", "channel", "title")
        .agg(*sum_columns("reported", "removed"))
    )
    return month_to_ym(counts).withColumn(
        "compliance_percent", 100.0 * F.col("removed") / F.col("reported")
    )


def build_long_clips_ytd(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return year-to-date long clip counts at each month end, by notice month (`data_ym`), site and title."""
    clips = get_streaming_infringements(sources, _extend_to_year_start(settings)).where(
        is_over_ten_minutes()
    )
    clips_with_title = with_title(clips, sources.titles, title=canonical_title())
    snapshots = month_to_ym(
        _aggregate_year_to_date(
            clips_with_title, ["site_id", "title", "channel"], settings
        )
    )
    data_ym = format_year_month("notice_month").alias("data_ym")
    return snapshots.select(
        "company_id",
        "ym",
        data_ym,
        "site_id",
        "title",
        "channel",
        "reported",
        "removed",
    )


def build_long_clips_by_title(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count long clips reported per month for each title that is active at month end."""
    clips = get_streaming_infringements(sources, settings).where(is_over_ten_minutes())
    title_columns = {
        "tier": lower_or_unknown("priority_type"),
        "title": canonical_title(),
    }
    return month_to_ym(
        with_title(clips, sources.titles, *_TRACKING_COLUMNS, **title_columns)
        .where(_is_active_at_close(settings))
        .groupBy(
            "company_id",
            "month",
            lower_or_unknown("content_type").alias("content_type"),
            "tier",
            "title",
        )
        .agg(F.count("*").alias("reported"))
    )


def build_focus_site_summary(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate reported clips, removals and views for sites flagged `is_focus`."""
    clips = with_site(
        _get_infringements(sources, settings),
        sources.sites.where(F.col("is_focus")),
        site=site_name(),
    )
    content_type = lower_or_unknown("content_type").alias("content_type")
    counts = clips.groupBy("company_id", "month", "site_id", content_type, "site").agg(
        F.count("*").alias("reported"),
        F.count_if("is_removed").alias("removed"),
        total("view_count").alias("views"),
    )
    return month_to_ym(counts)


def compute_view_growth(view_history: DataFrame, settings: Settings) -> DataFrame:
    """Compute each match's view count increase for every UTC month that has a reading."""
    growth = compute_counter_deltas(
        _get_view_readings(view_history, settings),
        ["company_id", "match_id"],
        "month",
        "view_count",
    )
    return month_to_ym(
        growth.where(settings.period.whole_months().holds_day(F.col("month")))
    )


def get_streaming_infringements(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return infringing clips on streaming sites with the `month` of their first notice and their `removal_month`."""
    return filter_by_channels(
        _get_infringements(sources, settings), sources.sites, STREAMING_CHANNELS
    )


def is_over_ten_minutes() -> Column:
    return F.col("clip_duration") > LONG_CLIP_SECONDS


def _get_infringements(sources: SourceTables, settings: Settings) -> DataFrame:
    offset = settings.compliance_hour_offset
    infringing = sources.matched_videos.where(is_infringing())
    noticed = with_report_dates(
        infringing, "first_send_notice_date", settings.by_month().at_offset(offset)
    )
    removal_month = business_month("takeoff_time", offset)
    return noticed.withColumns(
        {
            "removal_month": removal_month,
            "is_removed": null_as_false(removal_month <= F.col("month")),
        }
    )


def _get_tracked_clips(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return noticed clips of titles that are still tracked or whose tracking stopped in the run's year or later."""
    year_start = datetime(settings.as_of.year, 1, 1) - timedelta(
        hours=settings.compliance_hour_offset
    )
    setting_id = F.col("tracking_setting_id")
    tracked_titles = sources.titles.where(
        (setting_id > 0)
        | ((setting_id == 0) & (F.col("stop_at") >= timestamp(year_start)))
    )
    clips = with_title(
        get_streaming_infringements(sources, settings).where(is_noticed()),
        tracked_titles,
    )
    return clips.withColumn(
        "long_clip", null_as_false(F.col("clip_duration") >= LONG_CLIP_SECONDS)
    )


def _with_views_gained(
    clips: DataFrame,
    passthrough_columns: list[str],
    sources: SourceTables,
    settings: Settings,
) -> DataFrame:
    """Add `views`, each clip's view count increase during its notice month, with readings grouped by UTC month.

    Readings are pre-aggregated to monthly maximums to limit join fan-out for clips with many readings.
    """
    monthly_peaks = (
        _get_view_readings(sources.view_history, settings)
        .groupBy(
            "company_id", F.col("match_id").alias("id"), F.col("month").alias("read_in")
        )
        .agg(F.max("view_count").alias("peak"))
    )

    def max_views_if(condition: Column) -> Column:
        return null_as_zero(F.max(F.when(condition, F.col("peak"))))

    growth = max_views_if(F.col("read_in") == F.col("month")) - max_views_if(
        F.col("read_in") < F.col("month")
    )
    return (
        clips.join(monthly_peaks, ["company_id", "id"], "left")
        .groupBy("company_id", "id", "month", "is_removed", *passthrough_columns)
        .agg(F.greatest(growth, F.lit(0)).alias("views"))
    )


def _get_view_readings(view_history: DataFrame, settings: Settings) -> DataFrame:
    """Return all view count readings up to the end of the period, since growth is measured from the previous maximum."""
    return with_report_dates(
        view_history,
        "created_at",
        settings.in_utc().during(Period(end=settings.period.whole_months().end)),
    )


def _extend_to_year_start(settings: Settings) -> Settings:
    months = settings.closed_months()
    return settings.during(Period(months.start.replace(month=1), months.end))


def _aggregate_year_to_date(
    clips: DataFrame, group_keys: list[str], settings: Settings
) -> DataFrame:
    """Count clips per `notice_month` as of the end of that month and of every later `month` in the same year."""
    counts = clips.groupBy(
        "company_id", F.col("month").alias("notice_month"), "removal_month", *group_keys
    ).count()
    december = F.make_date(F.year("notice_month"), F.lit(12), F.lit(1))
    return (
        counts.withColumn(
            "month",
            F.explode(F.sequence("notice_month", december, interval(1, "month"))),
        )
        .where(settings.closed_months().holds_day(F.col("month")))
        .groupBy("company_id", "month", "notice_month", *group_keys)
        .agg(
            total("count").alias("reported"),
            total("count", F.col("removal_month") <= F.col("month")).alias("removed"),
        )
    )


def _is_active_at_close(settings: Settings) -> Column:
    return (
        title_status(month_close_utc("month", settings.compliance_hour_offset))
        == ACTIVE
    )
