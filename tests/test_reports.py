"""Hand-computed edge cases and export formats for the compliance, notice and operations reports."""

from datetime import date, datetime, timedelta

from noticemart import Period, Settings
from noticemart.plans.compliance import jobs as compliance
from noticemart.plans.listings import jobs as listings
from noticemart.plans.notices import jobs as notices
from noticemart.plans.operations import jobs as operations
from noticemart.runs import monthly_mart
from tests.exported import read_exported_records
from tests.tables import LINK_SITE, SITES, TITLES, TORRENT_SITE, collect_sorted_rows

NOTICE_TIME = datetime(2016, 3, 2, 12)


class TestCompliance:
    def test_latency_bucket_boundaries_and_month_end_cutoff(self, spark, tables):
        removal_times = [
            NOTICE_TIME + timedelta(days=days) for days in (-1, 1, 3, 5, 7)
        ] + [datetime(2016, 4, 1, 7), None]
        tables.set_with_dimensions(
            matched_videos=[
                {"first_send_notice_date": NOTICE_TIME, "takeoff_time": ts}
                for ts in removal_times
            ]
        )
        latency_df = compliance.removal_latency_monthly(spark, tables.path)
        assert collect_sorted_rows(
            latency_df.drop("company_id", "site_id", "channel")
        ) == [("2016-03", 5, 1, 1, 1, 1, 1)]

    def test_ten_minute_clip_is_flagged_long_but_excluded_from_long_clip_titles(
        self, spark, tables
    ):
        view_snapshots = [
            ("2016-02-29 23:00", 100),
            ("2016-03-31 23:00", 130),
            ("2016-04-01", 900),
        ]
        tables.set_with_dimensions(
            matched_videos=[
                {"id": 1, "first_send_notice_date": NOTICE_TIME, "clip_duration": 600}
            ],
            view_history=[
                {"match_id": 1, "created_at": ts, "view_count": views}
                for ts, views in view_snapshots
            ],
        )
        assert collect_sorted_rows(
            compliance.site_compliance_monthly(spark, tables.path), "long_clip", "views"
        ) == [(True, 30)]
        assert compliance.long_clip_titles_monthly(spark, tables.path).isEmpty()

    def test_cohort_ranking_is_archived_and_published_with_display_names(
        self, spark, tables, output_dir, run
    ):
        mart = monthly_mart("cohort_site_league")
        for match_count in (1, 2):
            tables.set_with_dimensions(
                matched_videos=[{"first_send_notice_date": NOTICE_TIME}] * match_count
            )
            compliance.cohort_site_league(
                spark, tables.path, output_dir, name_exceptions={"atlantis": "ATL"}
            )
        assert collect_sorted_rows(
            run.read(mart).where("place = 1"), "site_label", "country_label", "matched"
        ) == [("Ugc.test", "ATL", 2)]
        assert collect_sorted_rows(
            run.archive(mart, whole_table=True).read().where("place = 1"), "matched"
        ) == [(1,)]


def test_notice_crosstab_masks_unlisted_days_and_exports_total_last(
    spark, tables, output_dir, run
):
    sites = [{**SITES[0], "display_name": "Zebra", "listed_from": "2016-03-03"}]
    item = {
        "notice_id": 1,
        "send_at": NOTICE_TIME,
        "mail_subjects": ["  dmca notice", "\tDMCA", "2nd notice", None],
    }
    items = [{**item, "match_id": match_id} for match_id in (1, 1, 2)]
    tables.set_with_dimensions(
        sites=sites, matched_videos=[{"id": 1}, {"id": 2}], notice_items=items
    )
    notices.notice_crosstab(
        spark,
        tables.path,
        output_dir,
        Settings(as_of=date(2016, 3, 4), period=Period.months("2016-03")),
    )
    records = read_exported_records(run.export("notice_crosstab"), "company_id=7")

    def get_metric_rows(metric: str) -> list[tuple]:
        return [
            (row["site"], row["d02"], row["d03"], row["d04"])
            for row in records
            if row["metric"] == metric
        ]

    assert get_metric_rows("first_mails") == [
        ("zebra", "/", "0", ""),
        ("total", "1", "0", ""),
    ]
    assert (
        get_metric_rows("total_mails")
        == get_metric_rows("not_removed")
        == [("zebra", "/", "0", ""), ("total", "2", "0", "")]
    )


class TestListings:
    def test_export_is_per_tenant_and_sorted_by_day_with_one_line_per_row(
        self, spark, tables, output_dir, run
    ):
        titles = [
            {**TITLES[0], "meta_title": "Moon\tHarbour\n2", "tracking_lists": ["daily"]}
        ]
        matches = [
            {"id": 1, "created_at": "2016-03-09", "view_count": 0},
            {"id": 2, "created_at": "2016-03-01", "view_count": 12},
            {"id": 3, "company_id": 8},
        ]
        listings.hosted_match_listing(
            spark,
            tables.set_with_dimensions(titles=titles, matched_videos=matches),
            output_dir,
        )
        listings.hosted_match_listing(
            spark, tables.set(matched_videos=[]), output_dir, Settings(tenants=(8,))
        )
        records = read_exported_records(run.export("hosted_match_listing"))
        assert [
            (row["match_id"], row["title"], row["site"], row["views"])
            for row in records
        ] == [
            ("2", "Moon Harbour 2", "UGC.test", "12"),
            ("1", "Moon Harbour 2", "UGC.test", "-"),
        ]

    def test_open_torrent_links_export_is_sorted_by_week_and_line_number(
        self, spark, tables, output_dir, run
    ):
        torrent = {
            "id": 1,
            "site_id": TORRENT_SITE,
            "count_send_notice": 0,
            "is_in_takedown_queue": "false",
        }
        dated_urls = [
            ("2016-03-07", "a"),
            ("2016-03-06", "b"),
            ("2016-03-01", "B"),
            ("2016-03-02", None),
        ]
        links = [
            {"match_id": 1, "site_id": LINK_SITE, "created_at": ts, "link_url": url}
            for ts, url in dated_urls
        ]
        listings.open_torrent_links_weekly(
            spark,
            tables.set_with_dimensions(matched_videos=[torrent], link_urls=links),
            output_dir,
        )
        records = read_exported_records(
            run.export("open_torrent_links_weekly"), "company_id=7"
        )
        assert [(row["line_no"], row["link_url"]) for row in records] == [
            ("1", ""),
            ("2", "B"),
            ("3", "b"),
            ("1", "a"),
        ]

    def test_audit_uses_title_history_without_backfilling_before_first_change(
        self, spark, tables
    ):
        title_history = [
            {"changed_at": "2016-03-06 23:59:59", "priority_type": "Tier 2"},
            {"changed_at": "2016-03-07", "priority_type": "undone at once"},
            {
                "changed_at": "2016-03-07",
                "priority_type": "tier 3",
                "stop_at": "2016-03-08",
            },
            {"priority_type": "undated"},
        ]
        tables.set_with_dimensions(
            title_history=title_history, matched_videos=[{"created_at": "2016-03-09"}]
        )
        settings = Settings(period=Period.days(date(2016, 2, 22), date(2016, 3, 20)))
        audit_df = listings.weekly_audit_report(spark, tables.path, settings=settings)
        assert collect_sorted_rows(
            audit_df.drop("company_id", "title_id", "title")
        ) == [
            ("2016-02-22", "Active", "Active", None, None, False, False, None, 0, 0, 0),
            (
                "2016-02-29",
                "Active",
                "Active",
                None,
                "tier 2",
                False,
                False,
                None,
                0,
                0,
                0,
            ),
            (
                "2016-03-07",
                "Active",
                "Inactive",
                "tier 2",
                "tier 3",
                False,
                True,
                True,
                1,
                0,
                0,
            ),
        ]


class TestOperations:
    MATCHES = [
        {"first_send_notice_date": NOTICE_TIME},
        {
            "first_send_notice_date": NOTICE_TIME,
            "takeoff_time": NOTICE_TIME + timedelta(seconds=100),
        },
    ]

    def test_metric_feeds_share_one_table(self, spark, tables, output_dir, run):
        settings = Settings(period=Period.days(NOTICE_TIME.date() + timedelta(days=1)))
        tables.set_with_dimensions(matched_videos=self.MATCHES)
        rates_df = operations.rolling_compliance_daily(
            spark, tables.path, output_dir, settings
        )
        assert collect_sorted_rows(
            rates_df.where("units > 0"), "channel", "removed_share", "mean_seconds"
        ) == [("ugc", 0.5, 50.0)]
        operations.low_compliance_sites_daily(spark, tables.path, output_dir, settings)
        assert collect_sorted_rows(
            run.read(operations.DAILY_METRICS), "ugc_units", "low_sites"
        ) == [(2, 1)]

    def test_metric_sheet_has_date_headers_and_targets_and_is_overwritten_on_rerun(
        self, spark, tables, output_dir, run
    ):
        for matches in ([], self.MATCHES):
            tables.set_with_dimensions(matched_videos=matches)
            operations.ops_metric_sheet(
                spark,
                tables.path,
                output_dir,
                run_date=date(2016, 3, 3),
                targets={"ugc_compliance": "90%"},
            )
        sheet = {
            row["metric"]: row
            for row in read_exported_records(
                run.export("ops_metric_sheet"), "run_date=2016-03-03"
            )
        }
        headers = list(sheet["ugc_matches"])
        assert (len(sheet), headers[1], headers[-2:]) == (
            23,
            "2016-02-01",
            ["2016-03-02", "target"],
        )
        assert list(sheet["ugc_compliance"].values())[-3:] == ["-", "50.00%", "90%"]
        assert list(sheet["ugc_minutes"].values())[-2:] == ["1", "-"]
        assert run.read(operations.DAILY_METRICS).count() == 31

    def test_reported_sla_metrics_are_not_overwritten(self, spark, tables, output_dir):
        task = {"data_center": "east", "account_id": 1, "task_status": "new"}
        tasks = [
            {**task, "created_at": ts}
            for ts in ("2016-06-06 08:59:59", "2016-06-06 09:00")
        ]
        operations.task_sla_daily(spark, tables.set(query_tasks=tasks), output_dir)
        tables.add(query_tasks=[{**task, "created_at": "2016-06-07"}])
        sla_df = operations.task_sla_daily(
            spark, tables.path, output_dir, Settings(as_of=date(2016, 6, 7))
        )
        assert collect_sorted_rows(sla_df, "report_day", "submitted", "abnormal") == [
            ("2016-06-06", 2, 1),
            ("2016-06-07", 1, 1),
        ]
