"""Monthly close: build all league tables for a month in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.numbers import ESTIMATE_TYPE
from noticemart.operators.reshape import union_by_name
from noticemart.periods import Period, month_start
from noticemart.plans.league import consumption, cubes, marts, providers, sites, titles
from noticemart.plans.league.years import get_trailing_year_period
from noticemart.runs import Mart, Run

Stage = Callable[[Run], DataFrame]


@dataclass(frozen=True)
class ReportSpec:
    """A report's publish and read stages, and the measure summed for its control total."""

    name: str
    publish: Stage
    read: Stage
    measure: str


def _with_trailing_year(run: Run) -> Run:
    return run.during(get_trailing_year_period(run.settings.period))


def _make_monthly_stage(
    detail: Mart, publish: Callable[[Run, DataFrame], DataFrame]
) -> Stage:
    return lambda run: publish(run, run.read(detail))


def _make_yearly_stage(
    detail: Mart, publish: Callable[[Run, DataFrame], DataFrame]
) -> Stage:
    return lambda run: publish(run, _with_trailing_year(run).read(detail))


def _make_read_stage(mart: Mart) -> Stage:
    return lambda run: run.read(mart)


# Cubes and detail tables that the reports need for the reporting month and the previous eleven months.
UPSTREAM_STAGES: dict[Mart, Stage] = {
    marts.HOSTED_CUBE: lambda run: cubes.build_hosted_cube(run.sources, run.settings),
    marts.PEER_CUBE: lambda run: cubes.build_peer_cube(run.sources, run.settings),
    marts.SITE_DETAIL: lambda run: sites.build_site_detail(
        run.sources, run.settings, run.read(marts.HOSTED_CUBE)
    ),
    marts.PANEL_DETAIL: lambda run: providers.build_panel_detail(
        run.read(marts.PEER_CUBE), run.settings
    ),
    marts.TITLE_DETAIL: lambda run: titles.build_title_detail(
        run.read(marts.HOSTED_CUBE), run.read(marts.PEER_CUBE), run.settings
    ),
    marts.CONSUMPTION_DETAIL: lambda run: consumption.build_consumption_detail(
        run.sources, run.read(marts.PEER_CUBE), run.settings
    ),
}

REPORTS = (
    ReportSpec(
        "site_league_monthly",
        publish=_make_monthly_stage(marts.SITE_DETAIL, marts.publish_site_league),
        read=marts.published_site_league,
        measure="infringing",
    ),
    ReportSpec(
        "torrent_hosts_monthly",
        publish=marts.publish_torrent_hosts,
        read=marts.published_torrent_hosts,
        measure="hashes",
    ),
    ReportSpec(
        "isp_league_monthly",
        publish=_make_monthly_stage(marts.PANEL_DETAIL, marts.publish_provider_league),
        read=_make_read_stage(marts.PROVIDER_LEAGUE),
        measure="ips",
    ),
    ReportSpec(
        "title_league_monthly",
        publish=_make_monthly_stage(marts.TITLE_DETAIL, marts.publish_title_league),
        read=_make_read_stage(marts.TITLE_LEAGUE),
        measure="infringing",
    ),
    ReportSpec(
        "top_consumption",
        publish=_make_yearly_stage(
            marts.CONSUMPTION_DETAIL, marts.publish_top_consumption
        ),
        read=_make_read_stage(marts.TOP_CONSUMPTION),
        measure="consumption",
    ),
    ReportSpec(
        "estimated_summary_monthly",
        publish=_make_monthly_stage(marts.CONSUMPTION_DETAIL, marts.publish_summary),
        read=_make_read_stage(marts.SUMMARY),
        measure="estimated",
    ),
    ReportSpec(
        "site_league_yearly",
        publish=_make_yearly_stage(marts.SITE_DETAIL, marts.publish_site_years),
        read=_make_read_stage(marts.SITE_LEAGUE_YEARLY),
        measure="infringing",
    ),
    ReportSpec(
        "torrent_hosts_yearly",
        publish=marts.publish_torrent_years,
        read=_make_read_stage(marts.TORRENT_HOSTS_YEARLY),
        measure="hashes",
    ),
    ReportSpec(
        "title_league_yearly",
        publish=_make_yearly_stage(marts.TITLE_DETAIL, marts.publish_title_years),
        read=_make_read_stage(marts.TITLE_LEAGUE_YEARLY),
        measure="infringing",
    ),
    ReportSpec(
        "isp_league_yearly",
        publish=_make_yearly_stage(marts.PANEL_DETAIL, marts.publish_provider_years),
        read=_make_read_stage(marts.PROVIDER_LEAGUE_YEARLY),
        measure="ips",
    ),
)

# Optional stage. Runs last because it modifies the published site league.
TAKEDOWN_POLICY = ReportSpec(
    "takedown_adjustment",
    publish=_make_monthly_stage(marts.HOSTED_CUBE, marts.apply_takedown_policy),
    read=marts.published_site_league,
    measure="takedowns",
)


def stages(
    adjust_takedowns: bool, correct_countries: bool, rebuild_year: bool
) -> dict[str, Stage]:
    """Return the stages in execution order: archive, upstream marts, reports, then adjustments to published reports."""
    build, suffix = (
        (_rebuild_trailing_year, "_whole_year")
        if rebuild_year
        else (_backfill_missing_months, "")
    )
    upstream_stages = {
        f"{mart.name}{suffix}": partial(build, mart) for mart in UPSTREAM_STAGES
    }
    ordered_stages = {
        "archive": _archive,
        **upstream_stages,
        **{report.name: report.publish for report in REPORTS},
    }
    if correct_countries:
        ordered_stages["league_country_corrections"] = marts.correct_host_countries
    if adjust_takedowns:
        ordered_stages[TAKEDOWN_POLICY.name] = TAKEDOWN_POLICY.publish
    return ordered_stages


def compute_control_totals(run: Run, reports: Sequence[ReportSpec]) -> DataFrame:
    """Compute the month's published row count and measure total per report and tenant."""
    measures = union_by_name(
        report.read(run).select(
            F.lit(report.name).alias("report"),
            "company_id",
            F.col(report.measure).cast(ESTIMATE_TYPE).alias("total"),
        )
        for report in reports
    )
    return measures.groupBy("report", "company_id").agg(
        F.count("*").alias("row_count"), F.sum("total").cast("double").alias("total")
    )


def _archive(run: Run) -> DataFrame:
    """Archive the published marts and return a zero-column DataFrame with one row per archived row."""
    archives = [run.archive(mart) for mart in marts.PUBLISHED_MARTS]
    return union_by_name(
        [
            run.spark.range(0).select(),
            *(archive.read().select() for archive in archives if archive.exists()),
        ]
    )


def _backfill_missing_months(mart: Mart, run: Run) -> DataFrame:
    """Build the run's months, backfilling from the earliest unbuilt month among the previous eleven, if any."""
    period = run.settings.period
    trailing_year = get_trailing_year_period(run.settings.period)
    prior_months = (
        Period(trailing_year.start, period.start).month_starts() if period.start else []
    )
    start = next(
        (month for month in prior_months if not run.has_built(mart, f"{month:%Y-%m}")),
        period.start,
    )
    return _build_mart(mart, run.during(Period(start, period.end)))


def _rebuild_trailing_year(mart: Mart, run: Run) -> DataFrame:
    return _build_mart(mart, _with_trailing_year(run))


def _build_mart(mart: Mart, run: Run) -> DataFrame:
    """Build and publish the mart. Only months that ended by the run date are marked as built."""
    completed_period = run.settings.period.intersect(
        Period(end=month_start(run.settings.as_of))
    )
    completed_months = (
        [f"{month:%Y-%m}" for month in completed_period.month_starts()]
        if completed_period.start
        else []
    )
    return run.publish(mart, UPSTREAM_STAGES[mart](run), parts=completed_months)
