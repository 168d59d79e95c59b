"""Entry points for the daily dashboard jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.operators.reshape import union_by_name
from noticemart.plans.dashboard import chain, hosted, marts, peers
from noticemart.runs import Mart, Run, daily_mart
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.tables import Sources, SourceTables, check_schemas

DASHBOARD_SOURCES = (
    "matched_videos",
    "file_items",
    "sites",
    "titles",
    "daily_views",
    "p2p_sightings",
)

# Refresh stages in dependency order, each with the measure summed for its control total.
DASHBOARD_STAGES = (
    (marts.MATCHES, marts.refresh_matches, "matched"),
    (marts.REMOVALS, marts.refresh_removals, "removed"),
    (marts.TITLES, marts.refresh_titles, "matched"),
    (marts.SITES, marts.refresh_sites, "matched"),
    (marts.PROVIDERS, marts.refresh_providers, "ips"),
    (marts.COUNTRIES, marts.refresh_countries, "matched"),
    (marts.VIOLATIONS, marts.check_removal_rates, "removed"),
)


def daily_dashboard_run(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh all dashboard marts from the source tables and validate them. Resumes if the last run was interrupted.

    Returns the stored row count, date range and control total per stage and tenant.
    """
    check_schemas(spark, data_dir, *DASHBOARD_SOURCES)
    run = Run.start(spark, data_dir, output_dir, settings)
    run.execute(
        "daily_dashboard_run",
        {mart.name: refresh for mart, refresh, _ in DASHBOARD_STAGES},
    )
    stage_outputs = union_by_name(
        run.read(mart).select(
            F.lit(mart.name).alias("stage"),
            "company_id",
            "report_day",
            F.col(measure).alias("total"),
        )
        for mart, _, measure in DASHBOARD_STAGES
    )
    return stage_outputs.groupBy("stage", "company_id").agg(
        F.count("*").alias("row_count"),
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        F.sum("total").alias("total"),
    )


def load_to_dashboard_run(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load extracts, sync the mirror, dimensions and views, and build the hosting marts from their stored output.

    `sources` maps tables outside `data_dir` to their Parquet directory or stored table. Tenant and period filters apply
    only to the marts, never to the loads. Resumes if the last run was interrupted. Returns the site dashboard.
    """
    tables = SourceTables.of(spark, data_dir).relocated(spark, sources or {})
    check_schemas(spark, tables, *chain.SOURCES)
    run = Run.start(spark, tables, output_dir, settings)
    run.execute("load_to_dashboard_run", chain.STAGES)
    return run.read(marts.SITES)


def match_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish matched and infringing copy counts and sizes per day, site and title id, counting files on file hosts."""
    return marts.refresh_matches(Run.start(spark, data_dir, output_dir, settings))


def removal_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish removal counts and minutes from first notice to removal, per detection day, removal day, site and title."""
    return marts.refresh_removals(Run.start(spark, data_dir, output_dir, settings))


def title_dashboard_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    feeds: Sequence[str] = marts.TITLE_FEEDS,
) -> DataFrame:
    """Merge matches, views and self-reported claims into one row per day, site and canonical title.

    Pass a subset of `feeds` to upsert a late-arriving feed into the stored mart without changing other feeds' columns.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        marts.TITLES,
        marts.build_title_mart(run, hosted.count_matches(run.sources, settings), feeds),
    )


def site_dashboard_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the title dashboard's rows enriched with removals and the site's name, host country and traffic rank."""
    run = Run.start(spark, data_dir, output_dir, settings)
    title_mart = marts.build_title_mart(
        run, hosted.count_matches(run.sources, settings)
    )
    return marts.publish_sites(
        run,
        title_mart,
        hosted.count_removals(run.sources.matched_videos, run.sources, settings),
    )


def site_removal_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the site dashboard's removals by removal day, with each site's name and host country."""
    run = Run.start(spark, data_dir, output_dir, settings)
    removals = hosted.count_removals(run.sources.matched_videos, run.sources, settings)
    return run.publish(
        marts.SITE_REMOVALS, hosted.build_site_removals(removals, run.sources.sites)
    )


def isp_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish counts of observed and noticed peers and their distinct torrents per day, title, provider and country."""
    return marts.refresh_providers(Run.start(spark, data_dir, output_dir, settings))


def isp_daily_wide(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish peer, torrent and match counts and durations per day, title id and provider, for all and for noticed peers."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        daily_mart("isp_daily_wide"),
        peers.aggregate_provider_swarms(run.sources, settings),
    )


def country_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish metrics for both hosted copies and peers per day, country and title."""
    run = Run.start(spark, data_dir, output_dir, settings)
    events = hosted.build_title_events(
        hosted.count_matches(run.sources, settings), run.sources, settings
    )
    events_with_site = hosted.join_site_labels(events, run.sources.sites)
    return run.publish(
        marts.COUNTRIES,
        peers.aggregate_by_country(
            events_with_site, peers.get_individual_peers(run.sources, settings)
        ),
    )


def duration_distribution_daily(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return histograms of clip duration and matched duration per tenant and day."""
    return hosted.build_duration_histogram(
        SourceTables.of(spark, data_dir).matched_videos, settings
    )


def title_views_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish views on video sites per day, site and title id. Subsequent runs restate only the last ten days."""
    return marts.restate_recent_views(Run.start(spark, data_dir, output_dir, settings))


def dashboard_label_refresh(
    spark: SparkSession, data_dir: Sources, output_dir: str
) -> DataFrame:
    """Propagate changes to site names, channels and host countries to the stored dashboard marts.

    The only source read is `sites`, and no measures are recomputed. Returns the site dashboard.
    """
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    marts.refresh_dashboard_labels(run)
    return run.read(marts.SITES)


def mart_dimension_refresh(
    spark: SparkSession, data_dir: Sources, output_dir: str, mart: str
) -> DataFrame:
    """Refresh the denormalized site and title labels in the named stored mart.

    Dashboard marts get the dashboard's normalized values. Other marts get the raw dimension values for whichever of
    `site_name`, `website_type` and `tier` they contain.
    """
    run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
    if daily_mart(mart) in marts.LABELLED_MARTS:
        marts.refresh_dashboard_labels(run, [daily_mart(mart)], with_tiers=True)
        return run.read(daily_mart(mart))
    return marts.refresh_labels(
        run.table(Mart(mart)), run.sources.sites, run.sources.titles
    )
