"""Entry points for the compliance reports. Each publishes by month and can backfill any number of months in one pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from noticemart.plans.compliance import cohorts, month_end, video_sites
from noticemart.runs import Run, monthly_mart
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.tables import Sources, SourceTables


def site_compliance_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish reported clips, removals by month end after one or more notices, and view growth per streaming site."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("site_compliance_monthly"),
        month_end.build_site_compliance(run.sources, settings),
    )


def title_compliance_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish clips reported on streaming sites, removals by month end, and view growth per title."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("title_compliance_monthly"),
        month_end.build_title_compliance(run.sources, settings),
    )


def removal_latency_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a histogram of days from first notice to removal per streaming site, for clips removed by month end."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("removal_latency_monthly"),
        month_end.build_removal_latency(run.sources, settings),
    )


def title_compliance_ytd(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish year-to-date reported clips, removals and compliance rate per active title, as of each month end."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("title_compliance_ytd"),
        month_end.build_active_titles_ytd(run.sources, settings),
    )


def site_title_compliance_ytd(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish year-to-date clips over ten minutes by notice month, site and title, as of each month end."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("site_title_compliance_ytd"),
        month_end.build_long_clips_ytd(run.sources, settings),
    )


def long_clip_titles_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish infringing clips over ten minutes per active title and month, to track whether infringement is falling."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("long_clip_titles_monthly"),
        month_end.build_long_clips_by_title(run.sources, settings),
    )


def focus_sites_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish reported clips, removals by month end and views for the focus sites, by content type."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("focus_sites_monthly"),
        month_end.build_focus_site_summary(run.sources, settings),
    )


def view_growth_monthly(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute view growth per match and month from cumulative view counter readings."""
    return month_end.compute_view_growth(
        SourceTables.of(spark, data_dir).view_history, settings
    )


def cohort_site_league(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    name_exceptions: Mapping[str, str] = cohorts.DISPLAY_NAME_OVERRIDES,
) -> DataFrame:
    """Publish the top ten sites by matched copies for the enforced and monitor-only cohorts, per channel and month.

    The table is archived before it is updated, and is published with `site_label` and `country_label` for display.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    mart = monthly_mart("cohort_site_league")
    ranking = cohorts.build_site_ranking(run.sources, settings)
    run.archive(mart, whole_table=True)
    return run.publish(
        mart, cohorts.with_display_names(ranking, name_exceptions)
    ).select(*ranking.columns)


def cohort_title_detail(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish enforced and monitored copies per title, channel and month, including zero counts."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("cohort_title_detail"),
        cohorts.build_title_report(run.sources, settings),
    )


def ugc_summary_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    opening_views: int = 1_000_000,
) -> DataFrame:
    """Publish monthly reported clips, removals and views on video sites, plus cumulative all-time views.

    `opening_views` is each tenant's opening balance: the views archived before the available history begins.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("ugc_summary_monthly"),
        video_sites.build_headline_metrics(run.sources, settings, opening_views),
    )


def site_response_time_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish reported clips, removals and mean hours to removal per video site and month."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("site_response_time_monthly"),
        video_sites.build_response_times(run.sources, settings),
    )


def tier_titles_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the monthly tracking status and video site clip counts for every first- and second-tier title."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("tier_titles_monthly"),
        video_sites.get_top_tier_title_stats(run.sources, settings),
    )


def tier_series_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    season_suffix: str = video_sites.SEASON_SUFFIX_PATTERN,
) -> DataFrame:
    """Publish the top-tier title report with seasons and episodes rolled up by series name."""
    run = Run.start(spark, data_dir, output_dir, settings)
    series = video_sites.aggregate_by_series(
        video_sites.get_top_tier_title_stats(run.sources, settings), season_suffix
    )
    return run.publish(monthly_mart("tier_series_monthly"), series)
