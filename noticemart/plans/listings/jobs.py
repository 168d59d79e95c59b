"""Entry points for the listing jobs. Each writes its listing, and most export it as tab-separated text."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.periods import Period, week_start
from noticemart.plans.listings import matches, titles
from noticemart.plans.scope import filter_by_tenants
from noticemart.runs import Mart, Run
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.marts import BY_DAY
from noticemart.sources.tables import Sources


def hosted_match_listing(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tracking_list: str = "daily",
) -> DataFrame:
    """List a tracking list's matches on video and hybrid sites, with linking page, status, match type and coverage.

    The export also includes the title, site name and view count.
    """
    run = Run.start(spark, data_dir, output_dir, settings.for_all_time())
    listing = matches.list_hosted_matches(run.sources, settings, tracking_list)
    return _publish_listing(
        run, "hosted_match_listing", listing, ["match_id", "link_url"]
    ).drop("title", "site", "views")


def file_host_listing(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tracking_list: str = "daily",
) -> DataFrame:
    """List the infringing file host URLs for titles on the tracking list, with their linking pages."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_time())
    listing = matches.list_file_host_urls(run.sources, settings, tracking_list)
    return _publish_listing(
        run, "file_host_listing", listing, ["match_id", "link_url", "hosting_url"]
    )


def p2p_match_listing(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tracking_list: str = "daily",
) -> DataFrame:
    """List the matched torrents for titles on the tracking list, with their linking pages and peer countries."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_time())
    listing = matches.list_torrent_matches(run.sources, settings, tracking_list)
    return _publish_listing(run, "p2p_match_listing", listing, ["match_id", "link_url"])


def notice_history(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tracking_list: str = "series",
    since: date = date(2015, 8, 23),
    reader_hour_offset: int = -5,
) -> DataFrame:
    """List matches on the main video site for series on the tracking list, with status and local notice times."""
    run = Run.start(
        spark,
        data_dir,
        output_dir,
        settings.for_all_time().during(Period.days(settings.as_of)),
    )
    listing = matches.list_notice_histories(
        run.sources, settings, tracking_list, since, reader_hour_offset
    )
    snapshot = listing.withColumn("run_date", F.lit(settings.as_of))
    published = run.publish(Mart("notice_history", "run_date", BY_DAY), snapshot).drop(
        "run_date"
    )
    run.export_per_tenant(
        "notice_history", published, order_by=["found_at", "match_id"]
    )
    return published


def open_torrent_links_weekly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export a numbered weekly work list of pages that link to infringing torrents with no enforcement action."""
    run = Run.start(spark, data_dir, output_dir, settings)
    work_list = matches.list_open_torrent_links(run.sources, settings)
    run.export_per_tenant(
        "open_torrent_links_weekly", work_list, order_by=["week_start", "line_no"]
    )
    return work_list


def clip_catalogue_listing(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List all crawled clip and file URLs, deduplicated, with their site, title ID and match state."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_time())
    catalogue = run.publish(
        Mart("clip_catalogue_listing"),
        matches.build_clip_catalogue(run.sources, settings),
    )
    run.export("clip_catalogue_listing").write_delimited(catalogue)
    return catalogue


def tracked_title_snapshots(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Snapshot the title count and days tracked per tracking state on the first of each month."""
    run = Run.start(spark, data_dir, output_dir, settings)
    snapshot_period = Period.days(
        settings.history_start + timedelta(days=1), settings.as_of
    )
    snapshots = titles.build_tracking_snapshots(
        filter_by_tenants(run.sources.titles, settings),
        settings.period.intersect(snapshot_period),
    )
    return run.publish(Mart("tracked_title_snapshots", "as_of", BY_DAY), snapshots)


def new_titles_weekly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List each week's new titles with the duration of each media instance, for comparison with the title duration."""
    run = Run.start(spark, data_dir, output_dir, settings)
    media = titles.list_new_title_media(run.sources.titles, settings)
    run.export("new_titles_weekly").write_delimited(
        media, order_by=["week_start", "title_id", "instance_no"]
    )
    return media


def weekly_audit_report(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the weekly audit of active series, covering additions, status and tier changes, and enforcement.

    Each tenant in the run gets its own audit and export. Statuses and tiers come from `title_history`.
    """
    weeks = settings.period.whole_weeks().intersect(
        Period(settings.history_start, week_start(settings.as_of))
    )
    run = Run.start(spark, data_dir, output_dir, settings.during(weeks))
    audit = run.publish(
        Mart("weekly_audit_report", "week_start"),
        titles.build_series_audit(run.sources, run.settings),
    )
    run.export_per_tenant(
        "weekly_audit_report", audit, order_by=["week_start", "title", "title_id"]
    )
    return audit


def _publish_listing(
    run: Run, name: str, listing: DataFrame, key: Sequence[str]
) -> DataFrame:
    published = run.publish(Mart(name), listing)
    run.export_per_tenant(name, published, order_by=["report_day", *key])
    return published
