"""Report tests on small inputs, with hand-calculated expected values covering nulls, ties and boundary conditions."""

from datetime import date
from decimal import Decimal

from noticemart import Period, Settings
from noticemart.plans.compliance import jobs as compliance
from noticemart.plans.dashboard import jobs as dashboard
from noticemart.plans.league import jobs as league
from noticemart.plans.listings import jobs as listings
from noticemart.plans.notices import jobs as notices
from noticemart.plans.operations import executive
from noticemart.plans.operations import jobs as operations
from noticemart.plans.quality import jobs as quality
from noticemart.runs import Mart
from tests.tables import (
    ENGINE_SITE,
    FILE_HOST_SITE,
    HYBRID_SITE,
    LINK_SITE,
    SITES,
    TITLES,
    TORRENT_SITE,
    make_inbox_rows,
    collect_sorted_rows,
)

NOTICED_MATCH = {"first_send_notice_date": "2016-03-10 12:00"}
FOUND_MATCH = {"created_at": "2016-03-10 12:00"}
MARCH_SETTINGS = Settings(period=Period.months("2016-03"))
MARCH_10_SETTINGS = Settings(period=Period.days(date(2016, 3, 10)))
TWO_FILES = [{"file_id": 5, "file_size": 100}, {"file_id": 5}]
SEVEN_TITLES = [
    {"id": number, "meta_title": name}
    for number, name in enumerate([*"fedcba", None], 1)
]
LISTED_TITLE = [{**TITLES[0], "tracking_lists": ["daily", "series", "daily"]}]
# Readings at the last second of 9 March and the first second of 10 March.
PAYLOAD = """[{"endpoint": "ip-10-0-0-1", "counter": "cpu.busy", "Values": [
    {"timestamp": 1457567999, "value": 10}, {"timestamp": 1457568000, "value": 100},
    {"timestamp": 1457568000, "value": 200}, {"timestamp": 1457568000}, {"value": 50}]}]"""


def make_inventory_rows(*services: str) -> list[dict]:
    lines = (
        f"r\tz\tm{index}\tc4.xlarge\t{service}\t10.0.0.1\t\t\t"
        for index, service in enumerate(services)
    )
    return [
        {**row, "file_day": "2016-03-10"}
        for row in make_inbox_rows("inventory", machines="\n".join(lines))
    ]


def test_isp_daily_counts_unmatched_swarms_only_in_notice_metrics(spark, tables):
    peer = {
        **FOUND_MATCH,
        "isp_name": "Net ",
        "country_name": "MU",
        "protocol_hash": "AB",
        "peer_ip_address": "192.0.2.1",
    }
    unmatched_peer = {
        **peer,
        "protocol_hash": "cd",
        "first_notice_send_time": "2016-03-11 07:59:59",
    }
    null_ip_peer = {**peer, "protocol_hash": "ab", "peer_ip_address": None}
    sightings = [peer, peer, null_ip_peer, unmatched_peer, {**peer, "isp_name": None}]
    matches = [
        {"key_id": "aB", "clip_duration": 30},
        {"key_id": "ab"},
        {"key_id": "cd", "title_id": 2},
    ]
    wide_df = dashboard.isp_daily_wide(
        spark, tables.set(p2p_sightings=sightings, matched_videos=matches)
    )
    assert collect_sorted_rows(wide_df) == [
        (7, "2016-03-10", 1, "net", "mu", 2, 1, 2, 30, 1, 1, 0, 0)
    ]


def test_site_removals_require_host_country_and_sum_whole_minutes_per_file(
    spark, tables
):
    removed_match = {
        **FOUND_MATCH,
        **NOTICED_MATCH,
        "takeoff_time": "2016-03-10 12:01:59",
        "file_id": 5,
    }
    sites = [{**SITES[0], "country_name": None}, {**SITES[2], "map_name": "Locker "}]
    matches = [removed_match, {**removed_match, "site_id": FILE_HOST_SITE}]
    tables.set_with_dimensions(
        sites=sites, matched_videos=matches, file_items=TWO_FILES
    )
    removals_df = dashboard.site_removal_daily(spark, tables.path)
    assert collect_sorted_rows(
        removals_df, "site", "host_country", "removed", "removal_minutes"
    ) == [("locker", "atlantis", 2, 2)]


class TestHostedCopies:
    MATCHES = [
        {**NOTICED_MATCH, "clip_duration": 60, "takeoff_time": "2016-03-10 11:58:01"},
        {"first_send_notice_date": "2016-03-11 07:59:59"},
        {**NOTICED_MATCH, "count_send_notice": 0},
        {**NOTICED_MATCH, "title_id": 404, "takeoff_time": "2016-05-10 12:00"},
        {
            **NOTICED_MATCH,
            "site_id": HYBRID_SITE,
            "file_id": 5,
            "clip_duration": 60,
            "takeoff_time": "2016-03-10 12:10",
        },
        {
            **NOTICED_MATCH,
            "site_id": FILE_HOST_SITE,
            "file_id": 5,
            "takeoff_time": "2016-03-10 12:10",
        },
    ]
    VIEWS = [
        {"report_at": "2016-03-10", "cms_count": 3, "cms_views": 7},
        {"report_at": "2016-03-10", "view_count": 9, "hide_flag": 0},
        {
            "report_at": "2015-10-31",
            "site_id": FILE_HOST_SITE,
            "view_count": 2,
            "estimated_viewcount": "0.5",
        },
        {
            "report_at": "2015-11-01",
            "site_id": FILE_HOST_SITE,
            "view_count": 2,
            "estimated_viewcount": "0.5",
        },
    ]

    def data_dir(self, tables) -> str:
        return tables.set_with_dimensions(
            matched_videos=self.MATCHES, daily_views=self.VIEWS, file_items=TWO_FILES
        )

    def test_noticed_cube_aggregates_by_day(self, spark, tables):
        cube_df = league.noticed_cube(
            spark, self.data_dir(tables), settings=MARCH_SETTINGS
        )
        assert collect_sorted_rows(cube_df.drop("company_id", "site_id", "title")) == [
            ("2016-03-10", "cyberlocker", 2, 0, 100, 0, 0, 0, 0),
            ("2016-03-10", "hybrid", 2, 0, 100, 0, 0, 0, 0),
            ("2016-03-10", "ugc", 2, 60, 0, 0, 0, 3, 7),
        ]

    def test_hosting_sites_aggregate_by_month(self, spark, tables):
        assert collect_sorted_rows(
            league.hosting_sites_monthly(spark, self.data_dir(tables)).drop(
                "company_id", "site_id"
            )
        ) == [
            ("2015-10", "cyberlocker", 0, 0, 10, 0.0, 0, 0),
            ("2015-11", "cyberlocker", 0, 0, Decimal("0.5"), 0.0, 0, 0),
            ("2016-03", "cyberlocker", 2, 0, 0, 100.0, 2, 20),
            ("2016-03", "hybrid", 2, 0, 0, 0.0, 1, 10),
            ("2016-03", "ugc", 5, 7, 7, 150.0, 2, 61 * 24 * 60 - 1),
        ]


def test_p2p_cube_includes_all_noticed_sightings(spark, tables):
    noticed_sighting = {"first_notice_send_time": "2016-03-01 07:59:59"}
    domestic_sighting = {
        **noticed_sighting,
        "isp_name": "Big M&Q ",
        "country_name": "MU",
        "country_code": 233,
    }
    tables.set_with_dimensions(
        p2p_sightings=[
            domestic_sighting,
            domestic_sighting,
            {**noticed_sighting, "title_id": 404},
            {},
        ]
    )
    assert collect_sorted_rows(league.p2p_cube(spark, tables.path)) == [
        (7, "2016-02-29", "moon harbour", "big m&q", "mu", True, True, 2, 1.6),
        (7, "2016-02-29", "unknown", "unknown", "unknown", False, False, 1, 0.8),
    ]


def test_links_are_weighted_by_item_count_and_inherit_match_attributes(spark, tables):
    matches = [
        {"id": 1, **NOTICED_MATCH, "takeoff_time": "2016-03-10 12:02:59"},
        {"id": 2, **NOTICED_MATCH},
        {"id": 3},
    ]
    link = {"site_id": LINK_SITE, "company_id": 8, "takeoff_time": "2016-04-01"}
    links = [
        {**link, "match_id": match_id, "item_count": item_count}
        for match_id, item_count in [(1, 3), (1, 0), (2, None), (3, 9)]
    ]
    tables.set_with_dimensions(
        matched_videos=matches, link_urls=[*links, {"match_id": 1, "site_id": 404}]
    )
    assert collect_sorted_rows(league.linking_sites_monthly(spark, tables.path)) == [
        (7, "2016-03", LINK_SITE, 5, 4, 8)
    ]


def test_top_consumption_breaks_ties_by_title_and_emits_zero_totals_for_excluded_sites(
    spark, tables
):
    views = [
        {"report_at": "2015-04-01", "title_id": title_id, "view_count": 10}
        for title_id in range(1, 8)
    ]
    views += [
        {"report_at": f"2015-0{month}-01", "site_id": site_id, "view_count": 9}
        for month, site_id in ((5, 404), (6, 4))
    ]
    peers = [{"first_notice_send_time": "2015-05-01 07:00", "title_id": 6}]
    tables.set_with_dimensions(
        titles=SEVEN_TITLES, daily_views=views, p2p_sightings=peers
    )
    monthly_df = league.top_consumption(spark, tables.path).where("months = 1")
    assert collect_sorted_rows(monthly_df, "ym", "place", "title", "consumption") == [
        ("2015-04", 1, "a", Decimal("10.8")),
        *(("2015-04", rank, title, 10) for rank, title in enumerate("bcde", 2)),
        *[("2015-04", 6, "Other", 20), ("2015-04", 7, "Total", Decimal("70.8"))],
        *(
            (ym, *row, 0)
            for ym in ("2015-05", "2015-06")
            for row in [(6, "Other"), (7, "Total")]
        ),
    ]
    assert collect_sorted_rows(
        league.estimated_summary_monthly(spark, tables.path), "ym", "channel"
    ) == [("2015-04", "p2p"), ("2015-04", "ugc")]


def test_title_month_to_date_ends_on_day_26_and_includes_other_row(spark, tables):
    before_cutoff = {"first_send_notice_date": "2016-03-27 07:59:59"}
    matches = [
        {**before_cutoff, "title_id": title_id, "view_count": title_id}
        for title_id in range(1, 8)
    ]
    peers = [
        {"first_notice_send_time": "2016-03-02", "country_code": code}
        for code in (233, None)
    ]
    at_cutoff = {"first_send_notice_date": "2016-03-27 08:00"}
    tables.set_with_dimensions(
        titles=SEVEN_TITLES, matched_videos=[*matches, at_cutoff], p2p_sightings=peers
    )
    report_df = league.title_month_to_date(spark, tables.path)
    assert collect_sorted_rows(
        report_df.where("title IN ('f', 'Other', 'Total')"),
        "segment",
        "title",
        "infringing",
        "views",
    ) == [
        *(
            (segment, *row, 0)
            for segment in ("p2p_all", "p2p_home")
            for row in [("Other", 0), ("Total", 1), ("f", 1)]
        ),
        *[("ugc", "Other", 2, 8), ("ugc", "Total", 7, 28), ("ugc", "f", 1, 1)],
    ]


def test_search_month_to_date_counts_distinct_urls_per_engine(spark, tables):
    hit = {
        **NOTICED_MATCH,
        "site_id": ENGINE_SITE,
        "match_id": 1,
        "link_id": 0,
        "item_id": 0,
    }
    hits = [
        {**hit, **overrides}
        for overrides in (
            {},
            {},
            {"site_id": 5},
            {"link_id": 404},
            {"match_id": 2},
            {"item_id": 9},
        )
    ]
    matches = [{"id": 1, "clip_url": "a"}, {"id": 2}]
    tables.set_with_dimensions(
        matched_videos=matches,
        search_hits=hits,
        file_items=[{"id": 9, "clip_url": "b"}],
    )
    assert collect_sorted_rows(
        league.search_month_to_date(spark, tables.path), "engine", "infringing"
    ) == [("5", 1), ("6", 2), ("all", 3)]


def test_ytd_snapshot_cuts_off_at_7am_and_excludes_stopped_titles(spark, tables):
    timestamps = [
        ("2016-01-01 06:59:59", None),
        ("2016-01-01 07:00", "2016-02-01 07:00"),
        ("2016-02-01 07:00", None),
    ]
    matches = [
        {"first_send_notice_date": noticed_at, "takeoff_time": removed_at}
        for noticed_at, removed_at in timestamps
    ]
    tables.set_with_dimensions(
        matched_videos=matches, titles=[{**TITLES[0], "stop_at": "2016-03-31 07:00"}]
    )
    assert collect_sorted_rows(
        compliance.title_compliance_ytd(spark, tables.path),
        "ym",
        "reported",
        "compliance_percent",
    ) == [("2015-12", 1, 0.0), ("2016-01", 1, 0.0), ("2016-02", 2, 50.0)]


def test_seasons_and_episodes_roll_up_to_series(spark, tables):
    names = ["Moon: Season 1", "MOON - episode 12 (cut)", "Moon Seasoning"]
    titles = [
        {**TITLES[0], "id": title_id, "meta_title": name}
        for title_id, name in enumerate(names, 1)
    ]
    removed_match = {**NOTICED_MATCH, "takeoff_time": "2016-04-01"}
    matches = [
        NOTICED_MATCH,
        {**removed_match, "title_id": 2},
        {**removed_match, "file_id": 5},
    ]
    tables.set_with_dimensions(titles=titles, matched_videos=matches)
    series_df = compliance.tier_series_monthly(
        spark, tables.path, settings=MARCH_SETTINGS
    )
    assert collect_sorted_rows(
        series_df, "series", "titles", "reported", "removed"
    ) == [("moon", 2, 3, 1), ("moon seasoning", 1, 0, 0)]


def test_scorecard_deduplicates_notices_per_site_and_skips_unremoved_matches(
    spark, tables
):
    matches = [
        {
            "id": 1,
            **NOTICED_MATCH,
            "created_at": "2016-03-10 09:00",
            "takeoff_time": "2016-03-10 12:30",
            "hide_flag": 0,
        },
        {"id": 2, **NOTICED_MATCH},
        {"id": 3},
    ]
    notice = {
        "notice_id": 1,
        "send_at": "2016-03-11",
        "mail_subjects": ["  dmca", "DMCA", "\t2nd", "3RD", None],
    }
    items = [{**notice, "match_id": match_id} for match_id in (1, 2, 3, 3)]
    sites = [{**SITES[0], "listed_from": "2016-01-01"}]
    tables.set_with_dimensions(sites=sites, matched_videos=matches, notice_items=items)
    assert collect_sorted_rows(
        notices.notice_scorecard_monthly(spark, tables.path, settings=MARCH_SETTINGS)
    ) == [(7, 1, "2016-03", 2, 1.5, 0.5, 2, 0, 1, 1, 2, 50.0)]


def test_backlog_snapshot_is_taken_at_start_of_friday(spark, tables):
    matches = [
        {
            "id": 1,
            "first_send_notice_date": "2016-03-03 23:59:59",
            "takeoff_time": "2016-03-11",
            "view_count": 5,
        },
        {
            "id": 2,
            "first_send_notice_date": "2016-03-04",
            "takeoff_time": "2016-03-24 23:59:59",
            "clip_duration": 9,
        },
        {"id": 3, "first_send_notice_date": "2016-03-01", "takeoff_time": "2016-02-01"},
        {"id": 4, "first_send_notice_date": "2016-03-01", "site_id": None},
    ]
    sent_item = {
        "match_id": 1,
        "notice_id": 1,
        "send_at": "2016-03-04",
        "notice_status": "SENT",
    }
    items = [
        sent_item,
        sent_item,
        {**sent_item, "notice_id": 2, "notice_status": "failed"},
        {**sent_item, "match_id": 2, "company_id": 8},
    ]
    backlog_df = notices.takedown_backlog_weekly(
        spark, tables.set(matched_videos=matches, notice_items=items)
    )
    assert collect_sorted_rows(backlog_df.drop("company_id", "site_id")) == [
        ("2016-03-04", 1, 5, 0, 0, 0),
        ("2016-03-11", 2, 5, 9, 1, 7),
        ("2016-03-18", 1, 0, 9, 0, 14),
    ]


def test_notice_history_uses_local_time_keeps_duplicates_and_rounds_half_up(
    spark, tables
):
    first_match = {
        "id": 1,
        "created_at": "2015-08-23 05:00",
        "clip_duration": 200,
        "matched_video_duration": 1,
    }
    last_match = {
        "id": 2,
        "created_at": "2016-06-06 05:00",
        "clip_duration": 0,
        "count_send_notice": None,
    }
    notice_events = [
        ("2016-01-02", "Sent"),
        ("2016-01-01", "saved"),
        ("2016-01-02", "sent"),
        ("2016-01-03", "failed"),
    ]
    notice_events.append((None, "sent"))
    items = [
        {"match_id": 1, "created_at": day, "notice_status": status}
        for day, status in notice_events
    ]
    matches = [first_match, last_match, {"created_at": "2015-08-23 04:59:59"}]
    tables.set_with_dimensions(
        titles=LISTED_TITLE, matched_videos=matches, notice_items=items
    )
    history_df = listings.notice_history(spark, tables.path)
    assert collect_sorted_rows(
        history_df, "found_at", "status", "video_percent", "notice_times"
    ) == [
        (
            "2015-08-23 00:00:00",
            "sent-Not Removed",
            1,
            "2015-12-31 19:00:00,2016-01-01 19:00:00,2016-01-01 19:00:00",
        ),
        ("2016-06-06 00:00:00", "", None, None),
    ]


def test_file_host_listing_has_one_row_per_distinct_link_and_hosting_url(spark, tables):
    match = {"site_id": FILE_HOST_SITE, "clip_size": 524_288}
    links = [{"match_id": 1, "link_url": url} for url in ("a", "a", None)]
    links.append({"match_id": 1, "link_url": "b", "company_id": 8})
    tables.set_with_dimensions(
        titles=LISTED_TITLE,
        matched_videos=[{**match, "id": 1, "file_id": 5}, {**match, "file_id": 404}],
        file_items=[
            {"file_id": 5, "clip_url": url} for url in ("x", "x", None, "None")
        ],
        link_urls=links,
    )
    assert collect_sorted_rows(
        listings.file_host_listing(spark, tables.path),
        "link_url",
        "hosting_url",
        "size_mib",
    ) == [
        ("None", "None", 0.5),
        ("None", "x", 0.5),
        ("a", "None", 0.5),
        ("a", "x", 0.5),
    ]


def test_p2p_listing_scopes_peer_countries_to_tenant_and_preserves_case(spark, tables):
    peers = [
        {"protocol_hash": "ab", "country_name": name}
        for name in ("mu", "ZED", "mu", None)
    ]
    tables.set_with_dimensions(
        titles=LISTED_TITLE,
        matched_videos=[
            {"id": 1, "site_id": TORRENT_SITE, "key_id": "AB"},
            {"id": 2, "site_id": TORRENT_SITE},
        ],
        p2p_sightings=[
            *peers,
            {**peers[0], "country_name": "other", "company_id": 8},
            {"country_name": "x"},
        ],
    )
    assert collect_sorted_rows(
        listings.p2p_match_listing(spark, tables.path),
        "match_id",
        "link_url",
        "peer_countries",
    ) == [(1, "None", "ZED;mu"), (2, "None", None)]


def test_daily_volumes_count_files_when_found_but_matches_when_noticed(spark, tables):
    found_and_noticed = {**FOUND_MATCH, **NOTICED_MATCH}
    match_with_files = {**found_and_noticed, "file_id": 5}
    tables.set_with_dimensions(
        sites=[{**SITES[0], "is_focus": True}, SITES[2]],
        matched_videos=[
            {**match_with_files, "id": 1, "count_send_notice": 0},
            {**match_with_files, "site_id": FILE_HOST_SITE},
            {},
        ],
        file_items=TWO_FILES,
        link_urls=[
            {**found_and_noticed, "match_id": 1},
            {**found_and_noticed, "match_id": 1, "company_id": 8},
        ],
        search_hits=[FOUND_MATCH],
        p2p_sightings=[
            FOUND_MATCH,
            {
                "created_at": "2016-03-11",
                "first_notice_send_time": "2016-03-10 23:59:59",
            },
        ],
    )
    assert collect_sorted_rows(
        operations.ops_daily_volumes(spark, tables.path, settings=MARCH_10_SETTINGS)
    ) == [("2016-03-10", *(1, 0, 4, 5, 1, 1, 1, 1), *(0, 0, 1, 1, 1, 0, 1))]


def test_torrent_link_funnel_uses_link_level_notices(spark, tables):
    link = {**FOUND_MATCH, "match_id": 1, "takeoff_time": "2016-04-01"}
    links = [
        link,
        {**link, "count_send_notice": 0},
        {**link, "takeoff_time": None},
        {**link, "match_id": 2},
    ]
    tables.set_with_dimensions(
        matched_videos=[{"id": 1, "site_id": TORRENT_SITE}, {"id": 2}], link_urls=links
    )
    assert collect_sorted_rows(
        operations.torrent_link_funnel_daily(spark, tables.path)
    ) == [(7, "2016-03-10", 3, 1, 2, 1)]


def test_cpu_utilisation_treats_nulls_as_zero_for_hosts_and_drops_invalid_readings_for_services(
    spark, tables
):
    files = [
        *make_inbox_rows("cpu_payload", good=PAYLOAD, broken=f'{PAYLOAD},"x":1'),
        *make_inventory_rows("INDEX a", "b INDEX", ""),
    ]
    assert collect_sorted_rows(
        operations.cpu_utilisation_daily(spark, tables.set(inbox_files=files))
    ) == [
        ("host", "2016-03-09", "ip-10-0-0-1", 1, 10.0),
        ("host", "2016-03-10", "ip-10-0-0-1", 3, 100.0),
        ("service", "2016-03-10", "", 1, 100.0),
        ("service", "2016-03-10", "INDEX", 1, 100.0),
    ]


def test_executive_dashboard_reports_tables_with_missing_dates(
    spark, tables, output_dir, run
):
    task = {
        **FOUND_MATCH,
        "data_center": "east",
        "account_id": 1,
        "clip_duration": 180,
        "end_query_time": "2016-03-10 12:01",
    }
    files = [
        *make_inbox_rows("cpu_payload", readings=PAYLOAD),
        *make_inventory_rows("SCAN", "other"),
    ]
    tables.set(
        inbox_files=files,
        query_tasks=[task, {**task, "account_id": 2}],
        matched_videos=[FOUND_MATCH],
    )
    for _ in range(2):
        daily_df = operations.executive_dashboard_run(
            spark,
            tables.path,
            output_dir,
            Settings(as_of=date(2016, 3, 11), history_start=date(2016, 3, 9)),
        )
    assert collect_sorted_rows(daily_df.drop("missing")) == [
        ("2016-03-09", None, None, None, None, None, None, 10.0, None, None),
        ("2016-03-10", None, 1, 3.0, None, 2, 8, 100.0, None, None),
    ]
    assert collect_sorted_rows(daily_df.where("machines > 0"), "missing") == [
        ("ticket_stats_load,alert_counts_daily",)
    ]
    assert collect_sorted_rows(run.alerts(Mart(executive.VERIFICATION)), "alert") == [
        ("alert_counts_daily has no row for 2016-03-10",),
        ("ticket_stats_load has no row for 2016-03-10",),
    ]


def test_unset_references_are_not_orphans(spark, tables):
    matches = [{"file_id": file_id} for file_id in (0, None, 5, 404, 404)]
    tables.set_with_dimensions(
        matched_videos=[{"id": 1, "company_id": 8}, *matches],
        file_items=TWO_FILES,
        daily_views=[{"match_id": 1}, {}],
    )
    audit_df = quality.orphan_reference_audit(spark, tables.path).where(
        "company_id = 7 AND unset > 0"
    )
    assert collect_sorted_rows(audit_df) == [
        ("daily_views.match_id", 7, 2, 1, 0, 0),
        ("matched_videos.file_id", 7, 5, 2, 2, 1),
    ]
