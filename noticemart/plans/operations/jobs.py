"""Entry points for operations metrics. Only the funnels are tenant-scoped; other jobs always cover all tenants."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.operators.reshape import DAY_COLUMNS
from noticemart.periods import Period, month_start
from noticemart.plans.loads.jobs import ticket_stats_load
from noticemart.plans.operations import executive, fleet, funnel, metrics, service
from noticemart.runs import Mart, Run, daily_mart, monthly_mart
from noticemart.session import materialize
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.tables import Sources, SourceTables

# One row per day, so the table is too small to partition.
DAILY_METRICS = Mart("ops_daily_metrics")


def ops_metric_sheet(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    run_date: date | None = None,
    targets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute and upsert all daily metrics, and export the 31 days before the run date as a metric-by-day sheet.

    If `run_date` is omitted, build sheets for `as_of` and the same day of every earlier month with enough history.
    `targets` maps metric names to the text shown in an extra column appended to the export.
    """
    run_dates = [run_date] if run_date else _get_monthly_run_dates(settings)
    days = Period(min(run_dates), max(run_dates) + timedelta(days=1)).with_days_before(
        len(DAY_COLUMNS)
    )
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    feeds = (
        metrics.daily_volumes,
        metrics.low_compliance_sites,
        metrics.rolling_compliance,
    )
    daily_metrics = _upsert_metrics(
        run, days.intersect(Period(end=max(run_dates))), *feeds
    )
    sheets = materialize(metrics.build_metric_sheets(daily_metrics, run_dates))
    run.export("ops_metric_sheet").write_pages(
        metrics.format_sheets_as_tsv(sheets, targets), "run_date", "position", "line"
    )
    return sheets


def ops_daily_volumes(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert daily counts of matches and notices by channel, P2P sightings and notices, and focus-site infringements."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    return _upsert_metrics(run, settings.closed_days, metrics.daily_volumes)


def low_compliance_sites_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the daily count and share of sites that removed at most 80% of the prior week's noticed infringements."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    return _upsert_metrics(run, settings.closed_days, metrics.low_compliance_sites)


def rolling_compliance_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the rolling seven-day removal rate and mean time to removal per day and hosting channel."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    return metrics.compute_compliance_rates(
        _upsert_metrics(run, settings.closed_days, metrics.rolling_compliance)
    )


def channel_funnel_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert discovered, infringing, noticed and removed counts per tenant, day and channel."""
    run = Run.start(spark, data_dir, output_dir, settings)
    mart = daily_mart("channel_funnel_daily")
    run.table(mart).upsert(
        funnel.build_channel_funnel(run.sources, settings), funnel.FUNNEL_KEYS
    )
    return run.read(mart)


def torrent_link_funnel_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish counts of new links to infringing torrents, and of those noticed and removed, per tenant and day."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        daily_mart("torrent_link_funnel_daily"),
        funnel.build_torrent_link_funnel(run.sources, settings),
    )


def task_sla_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Insert identification service SLA metrics per data centre, account and day. Existing rows are not updated."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    mart = daily_mart("task_sla_daily")
    run.table(mart).insert_missing(
        service.compute_sla_metrics(run.sources.query_tasks, settings), service.SLA_KEYS
    )
    return run.read(mart)


def filtering_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish counts of upload-filtering queries and their TV and movie matches per month and platform."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    return run.publish(
        monthly_mart("filtering_monthly"),
        service.summarize_upload_filtering(run.sources.query_tasks, settings),
    )


def system_throughput_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish daily match counts and throughput, in seconds of media identified per second of query time."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    throughput = service.compute_throughput(
        run.sources.query_tasks, run.sources.matched_videos, settings
    )
    return run.publish(executive.THROUGHPUT, throughput)


def fleet_capacity_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the parsed machine inventory and its machine and CPU core counts per product and day."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    inventory = fleet.parse_inventory(run.sources.inbox_files, settings.period)
    machines = run.publish(
        daily_mart("machine_inventory"), fleet.deduplicate_machines(inventory)
    )
    return run.publish(executive.CAPACITY, fleet.capacity(machines))


def cpu_utilisation_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish daily mean CPU utilisation per host and per service from the monitoring payloads."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    inbox = run.sources.inbox_files
    period = settings.period
    utilisation = fleet.compute_utilisation(
        fleet.parse_cpu_samples(inbox, period), fleet.parse_inventory(inbox, period)
    )
    return run.publish(executive.UTILISATION, utilisation)


def alert_counts_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish daily counts of answered and unanswered alerts from the stored monitoring pages."""
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    return run.publish(
        executive.ALERT_COUNTS,
        fleet.count_alerts(run.sources.inbox_files, settings.period),
    )


def executive_dashboard_run(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the ticket, throughput, fleet, CPU and alert metrics, and return the daily headline metrics.

    Records an alert for any table missing the day before the run date. Resumes the last run if it was interrupted.
    """
    run = Run.start(spark, data_dir, output_dir, settings.for_all_tenants())
    stages = {
        ticket_stats_load.__name__: lambda _: ticket_stats_load(
            spark, run.sources, run.output_dir
        )
    }
    for job in (
        system_throughput_daily,
        fleet_capacity_daily,
        cpu_utilisation_daily,
        alert_counts_daily,
    ):
        stages[job.__name__] = lambda _, job=job: job(
            spark, run.sources, run.output_dir, settings
        )
    run.execute("executive_dashboard_run", {**stages, "verification": executive.verify})
    return executive.build_headline_metrics(run, settings.closed_days)


def _upsert_metrics(
    run: Run, days: Period, *feeds: Callable[[SourceTables, Period], DataFrame]
) -> DataFrame:
    """Upsert only the columns produced by `feeds` into the daily metrics table, and read those columns back."""
    updates = reduce(
        lambda left, right: left.join(right, "report_day"),
        (feed(run.sources, days) for feed in feeds),
    )
    table = run.table(DAILY_METRICS)
    table.upsert(updates, ["report_day"])
    return (
        table.read().where(days.holds_day(F.col("report_day"))).select(*updates.columns)
    )


def _get_monthly_run_dates(settings: Settings) -> list[date]:
    def subtract_months(months: int) -> date:
        last_day = month_start(settings.as_of, 1 - months) - timedelta(days=1)
        return last_day.replace(day=min(settings.as_of.day, last_day.day))

    earliest = settings.history_start + timedelta(days=len(DAY_COLUMNS))
    return [
        settings.as_of,
        *takewhile(lambda day: day >= earliest, map(subtract_months, count(1))),
    ]
