"""Job entry points for the monthly reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.operators.reshape import union_by_name
from noticemart.periods import ALL_TIME, Period
from noticemart.plans.league import (
    close,
    consumption,
    corrections,
    cubes,
    marts,
    providers,
    sites,
    titles,
)
from noticemart.plans.league.years import get_trailing_year_period
from noticemart.plans.scope import month_to_ym
from noticemart.runs import Mart, Run, daily_mart, monthly_mart
from noticemart.session import materialize
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.marts import BY_DAY
from noticemart.sources.tables import Sources, SourceTables, check_schemas

CLOSE_SOURCES = (
    "matched_videos",
    "file_items",
    "daily_views",
    "link_urls",
    "search_hits",
    "p2p_sightings",
    "sites",
    "titles",
)


def monthly_close_run(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    adjust_takedowns: bool = True,
    correct_countries: bool = False,
    rebuild_year: bool = False,
) -> DataFrame:
    """Publish all league tables for the period's month (last month by default), resuming an interrupted run.

    An already published month is archived first. Any of the previous eleven months built by an earlier close are
    reused unless `rebuild_year` is set. Returns each report's row count and control total per tenant.
    """
    check_schemas(spark, data_dir, *CLOSE_SOURCES)
    month = (
        Period.last_month(settings.as_of)
        if settings.period == ALL_TIME
        else settings.period.whole_months()
    )
    run = Run.start(spark, data_dir, output_dir, settings.during(month))
    reports = (
        (*close.REPORTS, close.TAKEDOWN_POLICY) if adjust_takedowns else close.REPORTS
    )
    run.execute(
        "monthly_close_run",
        close.stages(adjust_takedowns, correct_countries, rebuild_year),
    )
    return close.compute_control_totals(run, reports)


def noticed_cube(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish noticed infringements, views, estimates and claims per day, hosting site and canonical title."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        marts.HOSTED_CUBE, cubes.build_hosted_cube(run.sources, settings)
    )


def p2p_cube(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish noticed peer counts and estimated downloads per day, canonical title and provider."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(marts.PEER_CUBE, cubes.build_peer_cube(run.sources, settings))


def hosting_sites_monthly(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return infringements, views, estimated consumption, duration and takedowns per hosting site and month."""
    sources = sites.extract_enforced_sources(SourceTables.of(spark, data_dir), settings)
    return month_to_ym(
        sites.aggregate_hosting_sites(
            cubes.build_hosted_cube(sources, settings.by_month()), sources, settings
        )
    )


def linking_sites_monthly(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count links to noticed infringements per linking site and month, with takedowns and time to removal."""
    return month_to_ym(
        sites.aggregate_linking_sites(SourceTables.of(spark, data_dir), settings)
    )


def search_engines_monthly(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct infringing URLs and estimate delistings per search engine and month."""
    return month_to_ym(
        sites.aggregate_search_engines(SourceTables.of(spark, data_dir), settings)
    )


def site_league_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    delistings_path: str | None = None,
) -> DataFrame:
    """Publish the top ten sites by infringements per channel and month, with Other and Total rows and traffic ranks.

    `delistings_path` is an optional Parquet feed (company_id, ym, site_id, takedowns) of delisting counts
    self-reported by search engines.
    """
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    delistings = spark.read.parquet(delistings_path) if delistings_path else None
    run.execute(
        "site_league_monthly",
        {
            "publish": lambda _: marts.publish_site_league(
                run, _build_site_detail(run, delistings)
            )
        },
    )
    return marts.published_site_league(run).select(*sites.LEAGUE_COLUMNS)


def site_league_yearly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the trailing 12-month site league. Totals come from the monthly league, which is backfilled first."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return marts.publish_site_years(
        run, materialize(_build_site_detail(marts.extend_to_trailing_years(run)))
    )


def takedown_adjustment(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add self-reported claims to the site league's takedowns, and cap takedowns at the infringement count.

    The measured value is preserved in `raw_takedowns`, and every substituted or capped row is flagged and audited.
    Unpublished months are backfilled first.
    """
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    marts.backfill_site_league(run, _build_site_detail(run))
    return marts.apply_takedown_policy(
        run, cubes.get_infringing_views(run.sources, run.settings)
    )


def torrent_hosts_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the top ten hosts by distinct torrents per month as the site league's torrent channel."""
    return marts.publish_torrent_hosts(Run.start(spark, data_dir, output_dir, settings))


def torrent_hosts_yearly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the top ten hosts by distinct torrents over the trailing 12 months."""
    return marts.publish_torrent_years(Run.start(spark, data_dir, output_dir, settings))


def isp_league_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the top countries, foreign and domestic providers and alert-scheme brands by noticed peers per month."""
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    return marts.publish_provider_league(run, _build_panel_detail(run))


def isp_league_yearly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the trailing 12-month provider leagues, reconciled to the monthly ones, which are backfilled first."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return marts.publish_provider_years(
        run, materialize(_build_panel_detail(marts.extend_to_trailing_years(run)))
    )


def title_league_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the five most infringed titles per month in three hosting channels and four peer segments."""
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    return marts.publish_title_league(run, _build_title_detail(run))


def title_league_yearly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the trailing 12-month title league, with totals from the site and provider leagues where published."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return marts.publish_title_years(
        run, materialize(_build_title_detail(marts.extend_to_trailing_years(run)))
    )


def title_month_to_date(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish preliminary month-to-date notices per title, channel and peer segment, as of the 27th of each month."""
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    return _publish_preliminary_report(
        run, "title_month_to_date", titles.month_to_date(run.sources, settings)
    )


def search_month_to_date(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish preliminary month-to-date counts of distinct noticed URLs, per search engine and across all engines."""
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    return _publish_preliminary_report(
        run,
        "search_month_to_date",
        titles.count_search_urls_month_to_date(run.sources, settings),
    )


def top_consumption(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the five most streamed titles with their downloads, per month and trailing 12-month window."""
    run = Run.start(spark, data_dir, output_dir, settings)
    detail = _build_consumption_detail(
        run.during(get_trailing_year_period(settings.period))
    )
    return marts.publish_top_consumption(run, materialize(detail))


def estimated_summary_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the monthly summary of estimated streams or downloads per channel."""
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    return marts.publish_summary(run, _build_consumption_detail(run))


def file_host_estimates_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish file-host downloads per month, site and title id, with 12-month sums spanning both estimation methods."""
    run = Run.start(spark, data_dir, output_dir, settings)
    extended_run = run.during(get_trailing_year_period(settings.period))
    daily_estimates = extended_run.publish(
        daily_mart("file_host_estimates_daily"),
        consumption.aggregate_file_host_daily(run.sources, extended_run.settings),
    )
    return run.publish(
        monthly_mart("file_host_estimates_monthly"),
        consumption.aggregate_file_host_monthly(daily_estimates, settings),
    )


def host_country_corrections(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return reported infringements per site and month, with manual host country overrides applied."""
    return corrections.build_corrected_country_report(
        SourceTables.of(spark, data_dir), settings
    )


def league_country_corrections(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Apply manual host country overrides and standard casing to the published monthly and yearly site leagues.

    `spellings` lists the countries, such as USA, that are exempt from capitalizing only the first letter.
    """
    return marts.correct_host_countries(
        Run.start(spark, data_dir, output_dir, settings.by_month()), spellings
    )


def month_publish_snapshot(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Archive the stored mart, then restate the period's monthly site metrics from the live matches as of now.

    Returns the union of the archive (if any) and the mart, with a `version` column identifying each row's source.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    mart = marts.SITE_FIGURES
    live_matches = run.sources.matched_videos.where(~F.col("is_archived"))
    archive = marts.restate_months(
        run,
        mart,
        corrections.get_site_metrics_as_of(live_matches, settings.now, settings),
    )
    versions = {
        name: table
        for name, table in (("archive", archive), ("live", run.table(mart)))
        if table.exists()
    }
    return union_by_name(
        table.read().select(F.lit(name).alias("version"), "*")
        for name, table in versions.items()
    )


def _build_site_detail(run: Run, delistings: DataFrame | None = None) -> DataFrame:
    return sites.build_site_detail(run.sources, run.settings, delistings=delistings)


def _build_panel_detail(run: Run) -> DataFrame:
    return providers.build_panel_detail(
        cubes.get_noticed_peers(run.sources.p2p_sightings, run.settings), run.settings
    )


def _build_title_detail(run: Run) -> DataFrame:
    sources, settings = run.sources, run.settings
    return titles.build_title_detail(
        cubes.build_hosted_cube(sources, settings),
        cubes.build_peer_cube(sources, settings),
        settings,
    )


def _build_consumption_detail(run: Run) -> DataFrame:
    return consumption.build_consumption_detail(
        run.sources, cubes.build_peer_cube(run.sources, run.settings), run.settings
    )


def _publish_preliminary_report(run: Run, name: str, report: DataFrame) -> DataFrame:
    dated_report = report.withColumn(
        "run_date", F.date_add("month", titles.PRELIMINARY_REPORT_DAY - 1)
    )
    return run.publish(Mart(name, "run_date", BY_DAY), month_to_ym(dated_report)).drop(
        "run_date"
    )
