"""Each quality check must detect and report an injected fault. The log lines are synthetic."""

from datetime import date, timedelta

from noticemart import Period, Settings
from noticemart.plans.quality import jobs
from noticemart.runs import Mart, daily_mart, monthly_mart
from tests.tables import TORRENT_SITE, make_df, make_inbox_rows, collect_sorted_rows


def test_daily_volume_must_reach_15_percent_of_20_day_baseline(
    spark, tables, output_dir, run
):
    day = date(2016, 3, 21)
    latest_volumes = {1: 14, 2: 15, 3: None}
    views = [
        {
            "company_id": company,
            "report_at": day - timedelta(days=days_ago),
            "view_count": 100 if days_ago else volume,
        }
        for company, volume in latest_volumes.items()
        for days_ago in range(0 if volume else 1, 21)
    ]
    tables.set(
        titles=[{"company_id": company} for company in latest_volumes],
        daily_views=views,
    )
    health_df = jobs.daily_report_monitor(
        spark, tables.path, output_dir, Settings(period=Period.days(day))
    )
    assert collect_sorted_rows(
        health_df.where("feed = 'views'"),
        "company_id",
        "volume_percent",
        "no_drop",
        "healthy",
    ) == [
        (1, 14, False, False),
        (2, 15, True, False),
        (3, 0, False, False),
    ]
    assert collect_sorted_rows(
        run.alerts(Mart("daily_report_monitor")).where("feed = 'views'"),
        "company_id",
        "alert",
    ) == [
        (1, "feed views fails no_drop"),
        *(
            (3, f"feed views fails {check}")
            for check in ("has_rows", "no_drop", "not_zero")
        ),
    ]


def test_monthly_volume_drop_raises_alert(spark, tables, output_dir, run):
    days = ["2016-01-15", "2016-02-15", "2016-03-15"] * 3 + ["2016-04-15"]
    tables.set_with_dimensions(
        matched_videos=[
            {"first_send_notice_date": day, "takeoff_time": day} for day in days
        ]
    )
    jobs.periodic_report_monitor(
        spark, tables.path, output_dir, Settings(period=Period.months("2016-04"))
    )
    alerts_df = run.alerts(Mart("periodic_report_monitor")).where(
        "channel = 'ugc' AND check_name LIKE 'monthly%'"
    )
    assert collect_sorted_rows(alerts_df, "alert") == [
        ("ugc fails monthly_volume at 33%",)
    ]


def test_ytd_baseline_uses_december_snapshot_across_year_boundary(spark, tables):
    clip = {"first_send_notice_date": "2015-12-15", "clip_duration": 601}
    tables.set_with_dimensions(
        matched_videos=[
            {**clip, "takeoff_time": ts}
            for ts in ("2016-01-01 06:59", "2016-01-01 07:00")
        ]
    )
    volumes_df = jobs.ytd_volume_monitor(spark, tables.path).where(
        "channel = 'ugc' AND ym = '2016-02'"
    )
    assert collect_sorted_rows(volumes_df, "measure", "baseline") == [
        ("removed", 1),
        ("reported", 2),
    ]


def test_freshness_check_alerts_on_each_stale_table(spark, tables, output_dir, run):
    fresh_rows = [{"created_at": "2016-06-05 23:59", "report_at": "2016-06-05"}]
    tables.set_with_dimensions(
        **dict.fromkeys(
            [
                "matched_videos",
                "link_urls",
                "search_hits",
                "notice_items",
                "daily_views",
            ],
            fresh_rows,
        ),
        p2p_sightings=[{"created_at": "2016-06-03"}, {"created_at": "2016-06-06"}],
    )
    jobs.feed_freshness(spark, tables.path, output_dir)
    assert collect_sorted_rows(
        run.alerts(Mart("feed_freshness")), "alert", "days_behind"
    ) == [
        ("p2p_sightings is stale", 2),
        ("view_history is stale", None),
    ]


def test_job_monitor_alerts_only_on_latest_run_per_day(spark, tables, output_dir, run):
    lines = [
        "recovered\t2016-03-01 01:00:00\t3\tfailed",
        "recovered\t2016-03-01 02:00:00\t0\tdone, ERRORS: 0",
        "broken\t2016-03-01 02:00:00\t0\tError in step 2",
    ]
    jobs.job_run_monitor(
        spark,
        tables.set(inbox_files=make_inbox_rows("run_log", log="\n".join(lines))),
        output_dir,
    )
    assert collect_sorted_rows(run.alerts(Mart("job_run_monitor")), "alert") == [
        ("broken failed with 0 errors: Error in step 2",)
    ]


def test_null_sighting_hash_excludes_torrents_from_surely_unsighted_count(
    spark, tables
):
    base_row = {"created_at": "2016-03-01"}
    torrents = [
        {**base_row, "site_id": TORRENT_SITE, "title_id": title, "key_id": key}
        for title in (1, 2)
        for key in "ab"
    ]
    sightings = [
        {**base_row, "title_id": 1, "protocol_hash": "A"},
        {**base_row, "title_id": 2},
    ]
    counts_df = jobs.unsighted_torrents_monthly(
        spark,
        tables.set_with_dimensions(matched_videos=torrents, p2p_sightings=sightings),
    )
    assert collect_sorted_rows(
        counts_df, "title_id", "torrents", "unsighted", "surely_unsighted"
    ) == [(1, 2, 1, 1), (2, 2, 2, 0)]


def test_mart_monitor_alerts_on_missing_day_or_missing_table(
    spark, tables, output_dir, run
):
    day = date(2016, 3, 21)
    daily_rows = [(7, day - timedelta(days=days_ago), 10) for days_ago in range(21)]
    for name, rows in (("complete", daily_rows), ("behind", daily_rows[1:])):
        run.publish(
            daily_mart(name),
            make_df(spark, "company_id bigint, report_day date, n bigint", *rows),
        )
    monitored_marts = dict.fromkeys(["complete", "behind", "absent"], "n")
    jobs.mart_health_monitor(
        spark,
        tables.set_with_dimensions(),
        output_dir,
        Settings(period=Period.days(day)),
        monitored_marts,
    )
    alerts_df = run.alerts(Mart("mart_health_monitor")).where("check_name = 'has_rows'")
    assert collect_sorted_rows(alerts_df, "alert") == [
        ("mart absent fails has_rows",),
        ("mart behind fails has_rows",),
    ]


def test_published_report_monitor_alerts_on_volume_drop_or_missing_month(
    spark, tables, output_dir, run
):
    volumes = {
        "2015-12": "100",
        "2016-01": "100",
        "2016-02": "100",
        "2016-03": "39.5",
        "2016-04": "0.49999999",
    }
    rows = ((7, ym, volume) for ym, volume in volumes.items())
    summary_df = make_df(
        spark, "company_id bigint, ym string, estimated decimal(28,8)", *rows
    )
    run.publish(monthly_mart("estimated_summary_monthly"), summary_df)
    settings = Settings(period=Period.months("2016-03", "2016-06"))
    health_df = jobs.published_report_monitor(
        spark, tables.set_with_dimensions(), output_dir, settings
    )
    columns = ("ym", "level_percent", "has_rows", "not_zero", "no_drop", "healthy")
    assert collect_sorted_rows(
        health_df.where("report = 'estimated_summary_monthly'"), *columns
    ) == [
        ("2016-03", 40, True, True, True, False),
        ("2016-04", 1, True, False, False, False),
        ("2016-05", 0, False, False, False, False),
    ]
    alerts = [
        alert
        for (alert,) in collect_sorted_rows(
            run.alerts(monthly_mart("published_report_monitor")), "alert"
        )
    ]
    assert (
        len(alerts) == 12 * 3 * 3 + 5
        and "site_league_monthly (ugc) fails has_rows in 2016-05" in alerts
    )
