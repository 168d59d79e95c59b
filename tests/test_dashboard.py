from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from noticemart import Period, Settings
from noticemart.plans.dashboard import hosted, jobs, marts, peers
from noticemart.plans.statements import load_statement
from noticemart.runs import PARTITION_BY_DAY, Mart
from noticemart.sources.tables import SchemaError, SourceTables
from tests.comparison import assert_matches_sql, connect
from tests.tables import (
    FILE_HOST_SITE,
    HYBRID_SITE,
    SITES,
    TITLES,
    make_match_extract,
    make_df,
    make_inbox_rows,
    collect_sorted_rows,
)

FOUND_MATCH = {"created_at": "2016-03-01 12:00", "clip_duration": 100}
NOTICED_MATCH = {**FOUND_MATCH, "first_send_notice_date": "2016-03-01 13:00"}
# The peer and its torrent are synthetic test data.
PEER_SIGHTING = {
    **FOUND_MATCH,
    "isp_name": "Net",
    "country_name": "MU",
    "peer_ip_address": "192.0.2.1",
    "protocol_hash": "aa",
}
MIB = 1024 * 1024


def test_match_daily_counts_files_for_file_hosts_and_file_sets(spark, tables):
    matches = [
        FOUND_MATCH,
        {**FOUND_MATCH, "site_id": HYBRID_SITE},
        {**FOUND_MATCH, "site_id": HYBRID_SITE, "file_id": 3, "hide_flag": 0},
        {**FOUND_MATCH, "site_id": FILE_HOST_SITE, "file_id": 2},
        {**FOUND_MATCH, "site_id": FILE_HOST_SITE, "file_id": 404},
        {**FOUND_MATCH, "created_at": "2016-06-06 08:00"},
    ]
    files = [{"file_id": file_id, "file_size": MIB} for file_id in (2, 2, 3, 3, 3)]
    mart_df = jobs.match_daily(
        spark, tables.set_with_dimensions(matched_videos=matches, file_items=files)
    )
    assert collect_sorted_rows(
        mart_df, "channel", "matched", "infringing", "matched_sized", "size_sum"
    ) == [
        ("cyberlocker", 2, 2, 2, 2.0),
        ("hybrid", 4, 1, 1, 100.0),
        ("ugc", 1, 1, 1, 100.0),
    ]


@pytest.mark.parametrize(("by_day", "partitions"), [("false", 1), ("true", 2)])
def test_run_overwrites_only_selected_tenants_and_days(
    spark, configure, tables, output_dir, run, by_day, partitions
):
    configure({PARTITION_BY_DAY: by_day})
    other_tenant_match = {**FOUND_MATCH, "company_id": 8, "title_id": 2}
    matches = [
        FOUND_MATCH,
        {**FOUND_MATCH, "created_at": "2016-03-02 12:00"},
        other_tenant_match,
    ]
    tables.set_with_dimensions(
        matched_videos=matches, titles=[*TITLES, {"id": 2, "company_id": 8}]
    )
    jobs.match_daily(spark, tables.path, output_dir)
    configure({PARTITION_BY_DAY: "false"})
    scoped_settings = Settings(tenants=(7,), period=Period.days(date(2016, 3, 1)))
    jobs.match_daily(
        spark, tables.set(matched_videos=matches * 2), output_dir, scoped_settings
    )
    assert collect_sorted_rows(
        run.read(marts.MATCHES), "company_id", "report_day", "matched"
    ) == [
        (7, "2016-03-01", 2),
        (7, "2016-03-02", 1),
        (8, "2016-03-01", 1),
    ]
    assert len(run.table(marts.MATCHES).locations()) == partitions


def test_removals_load_incrementally_from_last_stored_day(spark, tables, output_dir):
    removal_times = [
        "2016-03-01 13:01:20",
        "2016-03-01 13:00",
        "2016-03-01 12:00",
        None,
        "2016-03-02 13:00",
    ]
    tables.set_with_dimensions(
        matched_videos=[
            {**NOTICED_MATCH, "takeoff_time": time} for time in removal_times
        ]
    )
    jobs.removal_daily(spark, tables.path, output_dir)
    later_times = ["2016-03-02 13:00", "2016-03-02 13:00", "2016-03-03 13:00"]
    mart_df = jobs.removal_daily(
        spark,
        tables.set(
            matched_videos=[
                {**NOTICED_MATCH, "takeoff_time": time} for time in later_times
            ]
        ),
        output_dir,
    )
    assert collect_sorted_rows(
        mart_df, "takeoff_day", "removed", "removal_minutes"
    ) == [
        ("2016-03-01", 1, 1),
        ("2016-03-02", 2, 2880),
        ("2016-03-03", 1, 2880),
    ]


def test_single_day_run_includes_new_removals_of_older_matches(
    spark, tables, output_dir, run
):
    tables.set_with_dimensions(
        matched_videos=[{**NOTICED_MATCH, "takeoff_time": "2016-03-02 13:00"}]
    )
    jobs.removal_daily(spark, tables.path, output_dir)
    later_match = {
        "created_at": "2016-03-09 12:00",
        "first_send_notice_date": "2016-03-09 13:00",
    }
    removed_matches = [
        {**NOTICED_MATCH, "takeoff_time": "2016-03-05 13:00"},
        {**later_match, "takeoff_time": "2016-03-09 14:00"},
    ]
    single_day_settings = Settings(period=Period.days(date(2016, 3, 9)))
    jobs.removal_daily(
        spark,
        tables.add(matched_videos=removed_matches),
        output_dir,
        single_day_settings,
    )
    assert collect_sorted_rows(run.read(marts.REMOVALS)) == collect_sorted_rows(
        jobs.removal_daily(spark, tables.path)
    )


def test_title_feed_merge_is_order_independent_and_preserves_other_columns(
    spark, tables, output_dir
):
    views = [
        {"match_id": 1, "report_at": "2016-03-01", "view_count": 30},
        {"report_at": "2016-03-02", "cms_count": 4},
    ]
    tables.set_with_dimensions(matched_videos=[FOUND_MATCH], daily_views=views)
    for feed in ("claims", "views", "matches", "views"):
        mart_df = jobs.title_dashboard_daily(
            spark, tables.path, output_dir, feeds=[feed]
        )
    assert collect_sorted_rows(
        mart_df, "report_day", "tier", "matched", "reported_views", "cms_count"
    ) == [
        ("2016-03-01", "tier1", 1, 30, 0),
        ("2016-03-02", "unknown", 0, 0, 4),
    ]
    assert collect_sorted_rows(mart_df) == collect_sorted_rows(
        jobs.title_dashboard_daily(spark, tables.path)
    )


def test_stored_ranks_update_only_for_newer_or_unranked_rows(spark, tables, output_dir):
    def make_ranked_sites(snapshot_date: date, *ranks: int) -> list[dict]:
        return [
            {**site, "ranks": [{"create_date": snapshot_date, "site_rank": rank}]}
            for site, rank in zip(SITES, ranks, strict=False)
        ]

    matches = [
        FOUND_MATCH,
        {**FOUND_MATCH, "created_at": "2016-03-20 12:00"},
        {**FOUND_MATCH, "site_id": HYBRID_SITE},
    ]
    tables.set_with_dimensions(
        matched_videos=matches, sites=make_ranked_sites(date(2016, 2, 29), 10, 0)
    )
    jobs.site_dashboard_daily(spark, tables.path, output_dir)
    mart_df = jobs.site_dashboard_daily(
        spark,
        tables.set(sites=make_ranked_sites(date(2016, 3, 15), 11, 22)),
        output_dir,
    )
    assert collect_sorted_rows(mart_df, "site_id", "report_day", "site_rank") == [
        (1, "2016-03-01", 10),
        (1, "2016-03-20", 11),
        (2, "2016-03-01", 22),
    ]


def test_late_arriving_views_restate_only_last_ten_days(spark, tables, output_dir, run):
    views = [
        {"match_id": 1, "report_at": day, "view_count": 5}
        for day in ("2016-03-10", "2016-03-11", "2016-03-20")
    ]
    jobs.title_views_daily(
        spark, tables.set_with_dimensions(daily_views=views), output_dir
    )
    expected = [
        ("2016-03-10", 5, False),
        ("2016-03-11", 10, True),
        ("2016-03-20", 10, True),
    ]
    for batch in (views * 2, []):
        mart_df = jobs.title_views_daily(
            spark, tables.set(daily_views=batch), output_dir
        )
        assert (
            collect_sorted_rows(mart_df, "report_day", "reported_views", "restated")
            == expected
        )
    assert collect_sorted_rows(run.alerts(Mart(marts.VIEWS.name)), "alert") == [
        ("daily_views has no rows",)
    ]


def test_label_refresh_requires_unique_dimension_ids(spark, run):
    mart_table = run.table(Mart("labelled"))
    mart_table.overwrite(
        make_df(
            spark,
            "site_id int, title_id int, site_name string, website_type string, tier string",
            (1, 9, "a", "b", "c"),
        )
    )
    sites_df = make_df(
        spark,
        "id int, display_name string, website_type string",
        (1, None, "UGC "),
        (2, "x", "x"),
    )
    titles_df = make_df(spark, "id int, priority_type string", (1, "tier 1"))
    assert collect_sorted_rows(
        marts.refresh_labels(mart_table, sites_df, titles_df)
    ) == [(1, 9, None, "UGC ", "c")]
    with pytest.raises(Exception, match="is repeated"):
        marts.refresh_labels(mart_table, sites_df, titles_df.unionAll(titles_df))
    assert collect_sorted_rows(mart_table.read()) == [(1, 9, None, "UGC ", "c")]


def test_mart_refresh_by_name_preserves_partitions(spark, tables, output_dir, run):
    schema = "report_day date, site_id bigint, title_id bigint, site_name string, website_type string, tier string"
    run.publish(
        Mart("labelled", "report_day"),
        make_df(spark, schema, ("2016-03-01", 404, 1, "old", "old", "old")),
    )
    refreshed_df = jobs.mart_dimension_refresh(
        spark, tables.set_with_dimensions(), output_dir, "labelled"
    )
    assert collect_sorted_rows(refreshed_df, "site_name", "tier") == [("old", "Tier 1")]
    assert list(run.table(Mart("labelled")).current().partitions) == ["part=2016-03"]


def test_isp_daily_resolves_titles_with_duplicate_ids_or_missing_names(spark, tables):
    titles = [
        {"id": 1, "meta_title": "Moon", "priority_type": "Tier 1"},
        {"id": 1, "meta_title": "Sun"},
        {"id": 2, "map_title": "MOON ", "priority_type": "Tier 2"},
        *[{"id": 3}] * 2,
        {"id": 4, "meta_title": "", "priority_type": ""},
        {"id": None, "meta_title": "Moon", "priority_type": "Tier 9"},
    ]
    sightings = [
        {**PEER_SIGHTING, "title_id": title_id} for title_id in (1, 2, 3, 4, 404, None)
    ]
    mart_df = jobs.isp_daily(spark, tables.set(titles=titles, p2p_sightings=sightings))
    assert collect_sorted_rows(mart_df, "title", "tier", "ips", "hashes") == [
        ("", "", 1, 1),
        ("moon", "tier 2", 2, 1),
        ("sun", None, 1, 1),
        ("unknown", None, 2, 1),
    ]
    assert jobs.isp_daily(spark, tables.set(titles=[])).isEmpty()


def test_isp_daily_aggregates_seen_and_noticed_peers_separately(spark, tables):
    titles = [
        {"id": title_id, "meta_title": "Moon", "priority_type": f"Tier {title_id}"}
        for title_id in (1, 2)
    ]
    noticed_same_day = {
        **PEER_SIGHTING,
        "id": 1,
        "first_notice_send_time": "2016-03-01 13:00",
    }
    sightings = [
        *[noticed_same_day] * 2,
        {**PEER_SIGHTING, "protocol_hash": "AA"},
        {**PEER_SIGHTING, "protocol_hash": None},
        {**PEER_SIGHTING, "protocol_hash": "", "peer_ip_address": None},
        {
            **PEER_SIGHTING,
            "protocol_hash": "bb",
            "title_id": 2,
            "first_notice_send_time": "2016-03-02 13:00",
        },
        {
            **noticed_same_day,
            "company_id": None,
            "created_at": None,
            "protocol_hash": None,
            "peer_ip_address": None,
        },
        {**noticed_same_day, "isp_name": None},
        {**PEER_SIGHTING, "created_at": None},
    ]
    mart_df = jobs.isp_daily(spark, tables.set(titles=titles, p2p_sightings=sightings))
    assert collect_sorted_rows(
        mart_df, "company_id", "report_day", "noticed", "tier", "ips", "hashes"
    ) == [
        (None, "2016-03-01", True, "tier 1", 0, 0),
        (7, "2016-03-01", False, "tier 2", 5, 3),
        (7, "2016-03-01", True, "tier 1", 2, 1),
        (7, "2016-03-02", True, "tier 2", 1, 1),
    ]
    assert jobs.isp_daily(spark, tables.set(p2p_sightings=[])).isEmpty()


def test_site_mart_join_fans_out_per_site_row_with_country(spark, tables):
    site_with_country = {"website_name": "a", "country_name": "MU"}
    sites = [
        {**site_with_country, "id": 1},
        {**site_with_country, "id": 1, "website_name": "b"},
        {"id": 2},
        {**site_with_country, "id": None},
    ]
    keys = [
        (7, 1, "moon"),
        (7, 1, "sun"),
        (7, 1, None),
        (None, 1, "moon"),
        (7, 2, "moon"),
        (7, None, "moon"),
    ]
    keys = [
        (company_id, "2016-03-01", site_id, title)
        for company_id, site_id, title in keys
    ]
    title_mart_df = make_df(
        spark, hosted.TITLE_MART_SCHEMA, *((*key, "tier1", *[1] * 10) for key in keys)
    )
    removals_schema = "company_id bigint, report_day date, site_id bigint, title string, removed bigint, removal_minutes bigint"
    removals_df = make_df(
        spark, removals_schema, *((*key, 1, 30) for key in keys * 2 if "sun" not in key)
    )
    mart_df = hosted.build_site_mart(
        title_mart_df,
        removals_df,
        SourceTables.of(spark, tables.set(sites=sites)).sites,
    )
    assert collect_sorted_rows(mart_df, "site", "company_id", "title", "removed") == [
        (site, *row)
        for site in "ab"
        for row in [(None, "moon", 0), (7, None, 0), (7, "moon", 2), (7, "sun", 0)]
    ]


def test_dashboard_run_validates_schemas_before_writing(spark, tables, output_dir):
    pq.write_table(
        pa.table({"id": ["not a number"]}),
        f"{tables.path}/p2p_sightings.parquet/part-0.parquet",
    )
    with pytest.raises(SchemaError):
        jobs.daily_dashboard_run(spark, tables.path, output_dir)
    assert not Path(output_dir).exists()


def test_dashboard_run_resumes_from_failed_stage(
    spark, tables, output_dir, run, monkeypatch
):
    removed_match = {**NOTICED_MATCH, "takeoff_time": "2016-03-02"}
    sighting = {
        **FOUND_MATCH,
        "isp_name": "net",
        "country_name": "MU",
        "peer_ip_address": "192.0.2.1",
    }
    tables.set_with_dimensions(
        matched_videos=[removed_match, {**removed_match, "hide_flag": 0}],
        p2p_sightings=[sighting],
    )

    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(peers, "provider_counts", raise_connection_error)
        jobs.daily_dashboard_run(spark, tables.path, output_dir)
    assert run.table(marts.SITES).exists() and not run.table(marts.COUNTRIES).exists()

    summary_df = jobs.daily_dashboard_run(spark, tables.path, output_dir)
    assert dict(collect_sorted_rows(summary_df, "stage", "total")) == {
        **dict.fromkeys(
            [
                "match_daily",
                "title_dashboard_daily",
                "site_dashboard_daily",
                "country_daily",
            ],
            2,
        ),
        **{"removal_daily": 1, "isp_daily": 1, "removal_rate_violations": 2},
    }
    assert run.table(marts.SITES).current().number == 1
    stage_log_df = run.run_log().where("stage = 'isp_daily' AND state <> 'started'")
    assert collect_sorted_rows(stage_log_df, "state", "row_count", "message") == [
        ("failed", None, "cluster lost"),
        ("finished", 1, None),
    ]
    assert collect_sorted_rows(run.alerts(marts.VIOLATIONS), "alert") == [
        ("2 removed but only 1 infringing",)
    ]


def test_site_changes_propagate_to_stored_marts_without_recomputing_metrics(
    spark, tables, output_dir, run
):
    removed_match = {**NOTICED_MATCH, "takeoff_time": "2016-05-01"}
    matches = [
        {**removed_match, "site_id": HYBRID_SITE},
        {**removed_match, "created_at": "2016-02-09"},
    ]
    tables.set_with_dimensions(matched_videos=matches)
    for refresh in (
        marts.refresh_matches,
        marts.refresh_removals,
        marts.refresh_titles,
        marts.refresh_sites,
    ):
        refresh(run)
    metrics_df = run.read(marts.SITES).drop(*hosted.SITE_LABELS)
    february_location = run.table(marts.SITES).locations()[0]
    updated_site = {
        **SITES[1],
        "map_name": "",
        "display_name": "New Name ",
        "website_type": "UGC",
        "country_name": "MU",
    }

    with pytest.raises(Exception, match="is repeated"):
        jobs.dashboard_label_refresh(
            spark, tables.set(sites=[updated_site, updated_site]), output_dir
        )
    for _ in range(2):
        mart_df = jobs.dashboard_label_refresh(
            spark, tables.set(sites=[updated_site], matched_videos=[]), output_dir
        )
    expected_labels = [("new name", "ugc", "mu"), ("ugc.test", "ugc", "atlantis")]
    assert (
        collect_sorted_rows(mart_df, *hosted.SITE_LABELS)
        == collect_sorted_rows(run.read(marts.SITE_REMOVALS), *hosted.SITE_LABELS)
        == expected_labels
    )
    assert (
        collect_sorted_rows(mart_df, *metrics_df.columns)
        == collect_sorted_rows(metrics_df)
        and run.table(marts.SITES).locations()[0] == february_location
    )
    assert (
        "site" not in run.read(marts.REMOVALS).columns
        and run.table(marts.REMOVALS).current().number == 2
    )

    tables.set(titles=[{**TITLES[0], "priority_type": "TIER 3"}])
    assert (
        collect_sorted_rows(
            jobs.mart_dimension_refresh(spark, tables.path, output_dir, "match_daily"),
            "channel",
            "tier",
        )
        == [("ugc", "tier3")] * 2
    )


def test_load_to_dashboard_builds_marts_from_loaded_tables(
    spark, tables, output_dir, run, monkeypatch
):
    stale_match = {
        "created_at": "2016-03-01",
        "updated_at": "2016-03-02",
        "clip_duration": 999,
    }
    matches = [
        {"id": 1, **stale_match},
        {"id": 3, **stale_match},
        {"id": 4, **FOUND_MATCH},
    ]
    views = [
        {
            "match_id": 4,
            "report_at": "2016-03-01",
            "view_count": n,
            "loaded_at": f"2016-03-0{n}",
        }
        for n in (2, 3)
    ]
    tables.set_with_dimensions(
        inbox_files=make_inbox_rows(
            "match_extract", a=make_match_extract((1, "2016-03-02"), (2, "2016-03-02"))
        ),
        matched_videos=matches,
        daily_views=[*views, *[{"report_at": "2016-03-01", "cms_count": 5}] * 2],
    )
    sites_table = run.table(Mart("curated_sites"))
    sites_table.overwrite(run.sources.sites.replace("UGC.test", "curated"))
    sources = {"sites": sites_table.path}

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(hosted, "all_feeds_merged")
        jobs.load_to_dashboard_run(spark, tables.path, output_dir, sources=sources)
    mart_df = jobs.load_to_dashboard_run(
        spark, SourceTables.of(spark, tables.path), output_dir, sources=sources
    )
    assert collect_sorted_rows(
        mart_df,
        "report_day",
        "site",
        "matched",
        "size_sum",
        "reported_views",
        "cms_count",
    ) == [
        ("2016-02-29", "curated", 1, 60.0, 0, 0),
        ("2016-03-01", "curated", 1, 100.0, 3, 10),
    ]
    assert run.table(marts.MATCHES).current().number == 1


def test_load_to_dashboard_matches_site_dashboard_sql_on_loaded_tables(
    spark, sample_dir, tables
):
    load_queries = {
        "matched_videos": load_statement("synced_mirror"),
        "daily_views": load_statement("ingested_views"),
    }
    for table_name in (*load_queries, "file_items", "sites", "titles"):
        with connect(sample_dir) as connection:
            relation = connection.sql(
                load_queries.get(table_name, f"FROM {table_name}")
            )
            relation.write_parquet(f"{tables.path}/{table_name}.parquet/part-0.parquet")
    mart_df = jobs.load_to_dashboard_run(spark, sample_dir)
    assert (
        assert_matches_sql(mart_df, load_statement("site_dashboard_daily"), tables.path)
        > 0
    )
