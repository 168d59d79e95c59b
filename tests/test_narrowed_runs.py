"""A run scoped to specific tenants and dates must match the corresponding rows of a full run."""

import inspect
from datetime import date

import pytest

from noticemart import Period, Settings
from noticemart.cli import JOBS
from noticemart.plans.statements import load_statement
from tests.comparison import assert_matches_sql, connect

PERIOD = Period.days(date(2016, 2, 10), date(2016, 3, 20))

DAY_FILTER = "BETWEEN DATE '2016-02-10' AND DATE '2016-03-20'"
WEEK_FILTER = "BETWEEN DATE '2016-02-08' AND DATE '2016-03-14'"
MONTH_START_FILTER = "IN (DATE '2016-02-01', DATE '2016-03-01')"
MONTH_FILTER = "ym IN ('2016-02', '2016-03')"
TENANT_FILTER = "company_id = {tenant}"

# Job names grouped by the SQL predicate that selects a scoped run's rows from the full result.
JOBS_BY_CONDITION = {
    f"{TENANT_FILTER} AND report_day {DAY_FILTER}": """
        match_daily removal_daily title_dashboard_daily site_dashboard_daily site_removal_daily isp_daily
        isp_daily_wide country_daily duration_distribution_daily title_views_daily noticed_cube p2p_cube notice_daily
        channel_funnel_daily torrent_link_funnel_daily daily_report_monitor removal_rate_violations
    """,
    f"report_day {DAY_FILTER}": """
        estimate_documents_load site_rank_backfill ops_daily_volumes low_compliance_sites_daily
        rolling_compliance_daily task_sla_daily system_throughput_daily fleet_capacity_daily cpu_utilisation_daily
        alert_counts_daily executive_dashboard_run
    """,
    f"{TENANT_FILTER} AND {MONTH_FILTER}": """
        hosting_sites_monthly linking_sites_monthly search_engines_monthly site_league_monthly site_league_yearly
        takedown_adjustment torrent_hosts_monthly torrent_hosts_yearly isp_league_monthly isp_league_yearly
        title_league_monthly title_league_yearly title_month_to_date search_month_to_date top_consumption
        estimated_summary_monthly file_host_estimates_monthly host_country_corrections site_compliance_monthly
        title_compliance_monthly removal_latency_monthly title_compliance_ytd site_title_compliance_ytd
        long_clip_titles_monthly focus_sites_monthly view_growth_monthly cohort_site_league cohort_title_detail
        ugc_summary_monthly site_response_time_monthly tier_titles_monthly tier_series_monthly notice_crosstab
        notice_scorecard_monthly ytd_volume_monitor unsighted_torrents_monthly
    """,
    MONTH_FILTER: "filtering_monthly",
    f"{TENANT_FILTER} AND week_start {WEEK_FILTER}": "open_torrent_links_weekly weekly_audit_report",
    f"{TENANT_FILTER} AND audit_date {DAY_FILTER}": "takedown_backlog_weekly",
    f"{TENANT_FILTER} AND as_of {DAY_FILTER}": "tracked_title_snapshots",
    f"{TENANT_FILTER} AND if(check_name LIKE 'week%', period_start {WEEK_FILTER}, period_start {MONTH_START_FILTER})": "periodic_report_monitor",
    f"run_day {DAY_FILTER}": "job_run_monitor",
    f"TRY_CAST(export_day AS DATE) {DAY_FILTER}": "warehouse_daily_export",
    TENANT_FILTER: """
        hosted_match_listing file_host_listing p2p_match_listing notice_history feed_freshness orphan_reference_audit
        title_alias_closure
    """,
}
CONDITIONS = {
    name: condition
    for condition, names in JOBS_BY_CONDITION.items()
    for name in names.split()
}
JOBS_WITH_OUTPUT_DIR = [
    name
    for name in CONDITIONS
    if "output_dir" in inspect.signature(JOBS[name]).parameters
]
CURRENT_STATE_LISTINGS = (
    "hosted_match_listing",
    "file_host_listing",
    "p2p_match_listing",
    "notice_history",
)

# Jobs that only update their mart incrementally.
CARRY_FORWARD_JOBS = ("removal_daily", "title_views_daily")
# Jobs that read furthest outside the requested period.
ALWAYS_TESTED_JOBS = (
    "isp_league_yearly",
    "title_compliance_ytd",
    "ugc_summary_monthly",
    "rolling_compliance_daily",
)


def mark_thorough_except(names, exempt_names) -> list:
    return [
        name if name in exempt_names else pytest.param(name, marks=pytest.mark.thorough)
        for name in names
    ]


def get_run_scope(name: str, sample_dir: str) -> tuple[Period, tuple[int] | None]:
    [largest_tenant] = (
        connect(sample_dir)
        .sql("SELECT mode(company_id) FROM matched_videos")
        .fetchall()
    )
    period = Period() if name in CURRENT_STATE_LISTINGS else PERIOD
    return period, largest_tenant if TENANT_FILTER in CONDITIONS[name] else None


@pytest.mark.parametrize("name", mark_thorough_except(CONDITIONS, ALWAYS_TESTED_JOBS))
def test_scoped_run_matches_filtered_full_result(spark, sample_dir, name):
    period, tenants = get_run_scope(name, sample_dir)
    result_df = JOBS[name](
        spark, sample_dir, settings=Settings(period=period, tenants=tenants)
    )
    expected_sql = f"SELECT * FROM ({load_statement(name)}) WHERE {CONDITIONS[name].format(tenant=tenants and tenants[0])}"
    assert_matches_sql(result_df, expected_sql, sample_dir)


@pytest.mark.parametrize(
    "name", mark_thorough_except(JOBS_WITH_OUTPUT_DIR, CARRY_FORWARD_JOBS)
)
def test_full_run_is_complete_after_scoped_runs_in_same_output_dir(
    spark, sample_dir, output_dir, name
):
    period, tenants = get_run_scope(name, sample_dir)
    for settings in (
        Settings(period=period, tenants=tenants),
        Settings(period=period),
        Settings(tenants=tenants),
    ):
        JOBS[name](spark, sample_dir, output_dir, settings=settings)
    assert_matches_sql(
        JOBS[name](spark, sample_dir, output_dir), load_statement(name), sample_dir
    )


@pytest.mark.parametrize("name", [*CURRENT_STATE_LISTINGS, "clip_catalogue_listing"])
def test_current_state_listing_rejects_period_filter(spark, sample_dir, name):
    with pytest.raises(ValueError, match="all time"):
        JOBS[name](spark, sample_dir, settings=Settings(period=PERIOD))


@pytest.mark.parametrize(
    "name",
    [name for name, condition in CONDITIONS.items() if TENANT_FILTER not in condition],
)
def test_cross_tenant_job_rejects_tenant_filter(spark, sample_dir, name):
    with pytest.raises(ValueError, match="all tenants"):
        JOBS[name](spark, sample_dir, settings=Settings(tenants=(7,)))
