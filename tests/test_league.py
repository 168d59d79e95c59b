from datetime import date

import pytest

from noticemart import Period, Settings
from noticemart.plans.league import jobs, marts, providers, sites
from noticemart.runs import PARTITION_BY_DAY, monthly_mart
from tests.tables import (
    ENGINE_SITE,
    HYBRID_SITE,
    TORRENT_SITE,
    make_df,
    make_inbox_rows,
    collect_sorted_rows,
)

NOTICED_IN_APRIL = {"first_send_notice_date": "2016-04-10"}
NOTICED_IN_MAY = {"first_send_notice_date": "2016-05-10"}
REMOVED_IN_MAY = {**NOTICED_IN_MAY, "takeoff_time": "2016-05-11"}
TORRENT = {
    **NOTICED_IN_MAY,
    "site_id": TORRENT_SITE,
    "key_id": "abc",
    "torrent_urls": ["http://host.test/abc"],
}
PEER = {"first_notice_send_time": "2016-04-10", "isp_name": "net", "country_name": "MU"}


def test_site_and_torrent_leagues_overwrite_only_their_rows_in_shared_table(
    spark, tables, output_dir, run
):
    tables.set_with_dimensions(
        matched_videos=[NOTICED_IN_APRIL, NOTICED_IN_MAY, TORRENT]
    )
    jobs.site_league_monthly(spark, tables.path, output_dir)
    jobs.torrent_hosts_monthly(spark, tables.path, output_dir)
    jobs.site_league_monthly(
        spark,
        tables.set(matched_videos=[NOTICED_IN_MAY, NOTICED_IN_MAY]),
        output_dir,
        Settings(period=Period.months("2016-05")),
    )
    assert collect_sorted_rows(
        run.read(marts.SITE_LEAGUE).where("place = 1"),
        "ym",
        "channel",
        "site",
        "infringing",
    ) == [
        ("2016-04", "ugc", "ugc.test", 1),
        ("2016-05", "torrent", "host.test", 1),
        ("2016-05", "ugc", "ugc.test", 2),
    ]
    assert collect_sorted_rows(
        run.run_log().where("state = 'finished'"), "row_count"
    ) == [(3,), (6,)]


def test_delistings_are_estimated_unless_reported_by_search_engine(
    spark, tables, tmp_path
):
    hits = [
        {
            **NOTICED_IN_MAY,
            "site_id": ENGINE_SITE,
            "match_id": match_id,
            "link_id": 0,
            "item_id": 0,
        }
        for match_id in (1, 1, 2, 2)
    ]
    hits[1:] = [{**hit, "takeoff_time": "2016-05-11"} for hit in hits[1:]]
    tables.set_with_dimensions(
        matched_videos=[{"id": 1, "clip_url": "a"}, {"id": 2, "clip_url": "b"}],
        search_hits=hits,
    )
    estimated_df = jobs.search_engines_monthly(spark, tables.path)
    assert collect_sorted_rows(
        estimated_df, "hits", "removed_hits", "infringing", "takedowns"
    ) == [(4, 3, 2, 2)]
    delistings_df = make_df(
        spark,
        "company_id bigint, ym string, site_id bigint, takedowns bigint",
        (7, "2016-05", ENGINE_SITE, 1),
    )
    delistings_df.write.parquet(str(tmp_path / "delistings"))
    league_df = jobs.site_league_monthly(
        spark, tables.path, delistings_path=str(tmp_path / "delistings")
    )
    assert collect_sorted_rows(league_df, "place", "takedowns") == [
        (1, 1),
        (11, 0),
        (12, 1),
    ]


@pytest.mark.parametrize(
    ("claims", "takedowns", "substituted"), [(20, 97, True), (10, 100, False)]
)
def test_takedown_policy_flags_substitutions_and_is_idempotent(
    spark, tables, run, claims, takedowns, substituted
):
    schema = "company_id int, ym string, channel string, place int, site string, site_id int, infringing int, takedowns int"
    league_df = make_df(
        spark,
        schema,
        (7, "2016-05", "ugc", 1, "a", 1, 100, 90),
        (7, "2016-05", "ugc", 2, "b", 2, 5, 6),
    )
    run.publish(marts.SITE_LEAGUE, sites.with_default_adjustment_columns(league_df))
    cube_df = make_df(
        spark,
        "company_id int, report_day date, site_id int, cms_count int",
        (7, "2016-05-03", 1, claims),
    )
    for _ in range(2):
        adjusted_df = marts.apply_takedown_policy(run, cube_df)
    expected = [
        ("a", 90, claims, takedowns, substituted, False),
        ("b", 6, 0, 5, False, True),
    ]
    columns = ("site", "raw_takedowns", "claims", "takedowns", "substituted", "capped")
    assert (
        collect_sorted_rows(adjusted_df, *columns)
        == collect_sorted_rows(run.read(marts.ADJUSTMENT_AUDIT), *columns)
        == expected
    )


def test_yearly_totals_use_published_months_and_alert_on_mismatch(
    spark, tables, output_dir, run
):
    jobs.isp_league_monthly(spark, tables.set(p2p_sightings=[PEER]), output_dir)
    yearly_df = jobs.isp_league_yearly(
        spark, tables.set(p2p_sightings=[PEER] * 3), output_dir
    )
    assert collect_sorted_rows(
        yearly_df.where("ym = '2016-05' AND panel = 'country'"), "place", "ips"
    ) == [(1, 3), (11, -2), (12, 1)]
    assert collect_sorted_rows(
        run.alerts(marts.PROVIDER_LEAGUE).where("panel = 'country'"), "ym", "alert"
    ) == [("2016-04", "panel country was published with 1 peers but now has 3")]


def test_restatement_archives_once_and_clears_months_without_staging_rows(spark, run):
    mart = monthly_mart("figures")
    original_rows = [("2016-02", 1), ("2016-03", 1), ("2016-04", 1)]
    run.publish(mart, make_df(spark, "ym string, n int", *original_rows))
    for _ in range(2):
        marts.restate_months(
            run.during(Period.months("2016-03", "2016-05")),
            mart,
            make_df(spark, "ym string, n int", ("2016-04", 2)),
        )
    assert collect_sorted_rows(run.read(mart)) == [("2016-02", 1), ("2016-04", 2)]
    assert (
        collect_sorted_rows(run.archive(mart, whole_table=True).read()) == original_rows
    )


def test_restated_site_metrics_exclude_archived_matches(spark, tables, output_dir):
    initial_df = jobs.month_publish_snapshot(
        spark,
        tables.set(matched_videos=[NOTICED_IN_APRIL, NOTICED_IN_MAY, REMOVED_IN_MAY]),
        output_dir,
    )
    assert collect_sorted_rows(initial_df, "version", "ym", "reported") == [
        ("live", "2016-04", 1),
        ("live", "2016-05", 2),
    ]
    tables.set(matched_videos=[{**NOTICED_IN_MAY, "is_archived": True}, REMOVED_IN_MAY])
    restated_df = jobs.month_publish_snapshot(
        spark, tables.path, output_dir, Settings(period=Period.months("2016-05"))
    )
    assert collect_sorted_rows(restated_df, "version", "ym", "reported", "removed") == [
        ("archive", "2016-04", 1, 0),
        ("archive", "2016-05", 2, 1),
        ("live", "2016-04", 1, 0),
        ("live", "2016-05", 1, 1),
    ]


@pytest.mark.thorough
def test_monthly_close_skips_yearly_reports_without_full_year_of_history(spark, tables):
    tables.set_with_dimensions(
        matched_videos=[{"first_send_notice_date": "2015-04-10"}]
    )
    april_settings = Settings(period=Period.months("2015-04"), tenants=(7,))
    summary_df = jobs.monthly_close_run(
        spark, tables.path, settings=april_settings, adjust_takedowns=False
    )
    assert collect_sorted_rows(summary_df, "report", "total") == [
        ("site_league_monthly", 2.0),
        ("title_league_monthly", 2.0),
    ]


def test_monthly_close_resumes_archives_and_reuses_cube_partitions(
    spark, tables, output_dir, run, monkeypatch
):
    jobs.site_league_monthly(
        spark,
        tables.set_with_dimensions(matched_videos=[NOTICED_IN_APRIL, NOTICED_IN_MAY]),
        output_dir,
    )
    claim = {"report_at": "2016-05-03", "cms_count": 1}
    tables.set(
        matched_videos=[
            NOTICED_IN_APRIL,
            NOTICED_IN_APRIL,
            NOTICED_IN_MAY,
            REMOVED_IN_MAY,
            TORRENT,
        ],
        p2p_sightings=[PEER],
        daily_views=[claim],
    )

    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(providers, "monthly_league", raise_connection_error)
        jobs.monthly_close_run(spark, tables.path, output_dir)
    assert not run.table(marts.TITLE_LEAGUE).exists()
    summary_df = jobs.monthly_close_run(spark, tables.path, output_dir)

    assert run.table(marts.HOSTED_CUBE).current().number == 1
    assert (
        dict(collect_sorted_rows(summary_df, "report", "total"))["takedown_adjustment"]
        == 4.0
    )
    may_run = run.during(Period.last_month(date(2016, 6, 6)))
    assert collect_sorted_rows(
        may_run.archive(marts.SITE_LEAGUE).read().where("place = 12"),
        "ym",
        "infringing",
    ) == [("2016-05", 1)]
    # April keeps its published count of one infringement, so the yearly totals are one less than the recomputed count.
    assert collect_sorted_rows(
        run.read(marts.SITE_LEAGUE_YEARLY), "place", "infringing", "takedowns"
    ) == [(1, 5, 1), (11, -1, 0), (12, 4, 1)]
    assert collect_sorted_rows(
        run.read(marts.TITLE_LEAGUE_YEARLY).where("segment = 'ugc'"),
        "place",
        "infringing",
    ) == [(1, 5), (6, -1), (7, 4)]

    cubes = (marts.HOSTED_CUBE, marts.PEER_CUBE)
    april_partitions = {
        mart: run.table(mart).current().partitions["part=2016-04"] for mart in cubes
    }
    tables.set(inbox_files=make_inbox_rows("corrections", rules="ugc.test\tMU"))
    jobs.monthly_close_run(
        spark,
        tables.path,
        output_dir,
        Settings(as_of=date(2016, 7, 3)),
        correct_countries=True,
    )
    assert april_partitions == {
        mart: run.table(mart).current().partitions["part=2016-04"]
        for mart in april_partitions
    }
    june_df = run.read(marts.SITE_LEAGUE_YEARLY).where("ym = '2016-06' AND place = 1")
    assert collect_sorted_rows(june_df, "infringing", "host_country") == [(5, "Mu")]


def test_yearly_title_league_uses_published_totals_when_available(
    spark, tables, output_dir
):
    jobs.site_league_monthly(
        spark, tables.set_with_dimensions(matched_videos=[NOTICED_IN_APRIL]), output_dir
    )
    tables.set(matched_videos=[NOTICED_IN_APRIL] * 3, p2p_sightings=[PEER] * 2)
    yearly_df = jobs.title_league_yearly(spark, tables.path, output_dir)
    assert collect_sorted_rows(
        yearly_df.where("ym = '2016-05' AND place = 7"), "segment", "infringing"
    ) == [("p2p_abroad", 2), ("p2p_all", 2), ("ugc", 1)]


def test_cubes_are_partitioned_by_month_regardless_of_session_config(
    spark, configure, tables, output_dir, run
):
    configure({PARTITION_BY_DAY: "true"})
    jobs.p2p_cube(spark, tables.set(p2p_sightings=[PEER]), output_dir)
    assert list(run.table(marts.PEER_CUBE).current().partitions) == ["part=2016-04"]


def test_host_country_corrections_apply_last_rule_and_canonical_spelling(
    spark, tables, output_dir, run
):
    rules = make_inbox_rows(
        "corrections",
        a="ugc.test\twrong\nTotal\twrong",
        b="UGC.test \tÉL NORD-VESK \nugc.test\t",
    )
    tables.set_with_dimensions(
        matched_videos=[NOTICED_IN_MAY, {**NOTICED_IN_MAY, "site_id": HYBRID_SITE}],
        inbox_files=rules,
    )
    jobs.site_league_yearly(spark, tables.path, output_dir)
    original_df = run.read(marts.SITE_LEAGUE).drop("host_country")
    for spellings, expected_country in ((["ATLANTis"], "ATLANTis"), ([], "Atlantis")):
        corrected_df = jobs.league_country_corrections(
            spark, tables.path, output_dir, spellings=spellings
        )
        expected = [
            ("hybrid", 1, expected_country, False),
            ("hybrid", 12, "-", False),
            ("ugc", 1, "Él nord-vesk ", True),
        ]
        assert collect_sorted_rows(
            corrected_df.where("place <> 11"),
            "league",
            "channel",
            "place",
            "host_country",
            "corrected",
        ) == [
            (league, *row)
            for league in ("monthly", "yearly")
            for row in [*expected, ("ugc", 12, "-", False)]
        ]
    assert collect_sorted_rows(
        run.read(marts.SITE_LEAGUE), *original_df.columns
    ) == collect_sorted_rows(original_df)
