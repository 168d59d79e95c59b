"""Entry points for data quality checks. Failures are recorded under `alerts/` in the output directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noticemart.operators.reshape import empty_dataframe
from noticemart.periods import ALL_TIME
from noticemart.plans.dashboard import marts as dashboard
from noticemart.plans.quality import integrity, published, volumes
from noticemart.plans.scope import tenants
from noticemart.runs import Mart, Run, daily_mart, monthly_mart
from noticemart.session import materialize
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.tables import Sources, SourceTables

# Daily marts monitored by default, mapped to their volume measure columns.
MONITORED_MARTS = {
    "match_daily": "infringing",
    "noticed_cube": "infringing",
    "p2p_cube": "ips",
}


def daily_report_monitor(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run nightly checks on each tenant's match, peer and view feeds for missing data, all zeros and volume drops."""
    run = Run.start(spark, data_dir, output_dir, settings)
    mart = daily_mart("daily_report_monitor")
    health = run.publish(mart, volumes.check_source_feed_health(run.sources, settings))
    run.alert(
        mart,
        volumes.get_failed_checks(health),
        F.format_string("feed %s fails %s", "feed", "check_name"),
    )
    return health


def mart_health_monitor(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    measures: Mapping[str, str] = MONITORED_MARTS,
) -> DataFrame:
    """Run the nightly health checks on stored daily marts to detect missed job runs or incomplete output.

    `measures` maps each mart name to its volume column. A mart that does not exist fails every check.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    results_mart = daily_mart("mart_health_monitor")
    days = volumes.get_check_period(settings)
    lookback_run = run.during(days.with_days_before(volumes.BASELINE_DAYS))
    empty_feed = empty_dataframe(
        spark, StructType.fromDDL("company_id bigint, report_day date")
    ), F.lit(0)
    feeds = {
        name: (
            (lookback_run.read(daily_mart(name)), F.col(measure))
            if run.table(daily_mart(name)).exists()
            else empty_feed
        )
        for name, measure in measures.items()
    }
    health = run.publish(
        results_mart,
        volumes.check_daily_health(feeds, tenants(run.sources.titles, settings), days),
    )
    run.alert(
        results_mart,
        volumes.get_failed_checks(health),
        F.format_string("mart %s fails %s", "feed", "check_name"),
    )
    return health


def published_report_monitor(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check the published monthly tables for missing months, all-zero metrics and volume drops.

    Reports are not recomputed, so any month or table not published by a monthly close fails.
    """
    run = Run.start(spark, data_dir, output_dir, settings)
    results_mart = monthly_mart("published_report_monitor")
    health = run.publish(results_mart, published.check_published_reports(run))
    message = F.format_string(
        "%s (%s) fails %s in %s", "report", "segment", "check_name", "ym"
    )
    run.alert(
        results_mart,
        volumes.get_failed_checks(health, [*published.SERIES_KEYS, "ym"]),
        message,
    )
    return health


def periodic_report_monitor(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check weekly and monthly notice counts and notices per removal for drops relative to previous periods."""
    run = Run.start(spark, data_dir, output_dir, settings)
    check_results = materialize(volumes.check_periodic_volumes(run.sources, settings))
    message = F.format_string(
        "%s fails %s at %d%%", "channel", "check_name", "level_percent"
    )
    run.alert_on_run_date(
        "periodic_report_monitor", check_results.where(~F.col("passed")), message
    )
    return check_results


def ytd_volume_monitor(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each year-to-date snapshot's latest month against the previous three, including across year boundaries."""
    return volumes.check_year_to_date_volumes(
        SourceTables.of(spark, data_dir), settings
    )


def feed_freshness(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check that every source table has yesterday's data for every tenant. Run this before the morning reports."""
    run = Run.start(spark, data_dir, output_dir, settings.during(ALL_TIME))
    freshness = materialize(integrity.check_freshness(run.sources, settings))
    message = F.format_string("%s is stale", "table_name")
    run.alert_on_run_date("feed_freshness", freshness.where(~F.col("fresh")), message)
    return freshness


def job_run_monitor(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the latest run per job and day from the delivered run logs, and alert on those that reported errors."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    latest_runs = materialize(
        integrity.get_latest_job_runs(run.sources.inbox_files, settings.period)
    )
    message = F.format_string(
        "%s failed with %d errors: %s", "job_name", "errors", "message"
    )
    run.alert(
        Mart("job_run_monitor", "run_day"), latest_runs.where(F.col("failed")), message
    )
    return latest_runs


def removal_rate_violations(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return dashboard cells where removals would exceed infringements. An empty result means the check passed."""
    return dashboard.check_removal_rates(
        Run.start(spark, data_dir, output_dir, settings)
    )


def orphan_reference_audit(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count orphaned rows that report joins silently drop because their match, site, title or file set is missing."""
    return integrity.check_referential_integrity(
        SourceTables.of(spark, data_dir), settings
    )


def unsighted_torrents_monthly(
    spark: SparkSession, data_dir: Sources, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count matched torrents with no peer sightings, and the subset that no null-hash sighting could belong to."""
    return integrity.find_torrents_without_sightings(
        SourceTables.of(spark, data_dir), settings
    )
