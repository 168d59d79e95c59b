"""Tests for physical plan properties that affect scalability, such as pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from noticemart import Period, Settings
from noticemart.operators import joins, merge, reshape
from noticemart.plans.compliance import cohorts
from noticemart.plans.dashboard import hosted, peers
from noticemart.plans.league import sites
from noticemart.plans.listings import titles
from noticemart.plans.loads import jobs as loads
from noticemart.plans.notices import log
from noticemart.plans.operations import funnel, metrics
from noticemart.plans.quality import volumes
from noticemart.session import materialize
from noticemart.settings import DEFAULT_SETTINGS
from noticemart.sources.tables import SourceTables
from tests.tables import make_df, collect_sorted_rows

# Simulate large data with a few thousand rows: disable auto-broadcast and lower the AQE partition size thresholds.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_pushed_filters(table: str, plan: str) -> list[str]:
    """Return the pushed filters for each scan of a source table."""
    return re.findall(
        rf"{table}\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema", plan
    )


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def sources(spark, sample_dir) -> SourceTables:
    return SourceTables.of(spark, sample_dir)


def test_scan_pushes_down_tenant_and_period_filters_and_prunes_columns(
    sources, plan_of
):
    plan = plan_of(
        hosted.count_matches(
            sources, Settings(period=Period.months("2016-03"), tenants=(7,))
        )
    )
    scans = re.findall(
        r"matched_videos\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert scans
    for filters, schema in scans:
        assert (
            "EqualTo(company_id,7)" in filters
            and "GreaterThanOrEqual(created_at,2016-03-01T08:00)" in filters
        )
        assert "notes" not in schema and "clip_url" not in schema


@pytest.mark.parametrize("tenants", [64, 65])
def test_minimum_watermark_is_pushed_down(spark, tables, plan_of, tenants):
    tables.set(matched_videos=[{"company_id": tenant} for tenant in range(tenants)])
    watermark_rows = (
        (tenant, f"2016-03-{tenant % 9 + 1:02d}") for tenant in range(tenants)
    )
    watermarks_df = make_df(
        spark, "company_id bigint, updated_at timestamp_ntz", *watermark_rows
    )
    plan = plan_of(
        merge.filter_after_watermarks(
            SourceTables.of(spark, tables.path).matched_videos,
            watermarks_df,
            "company_id",
        )
    )
    assert get_pushed_filters("matched_videos", plan) == [
        "[Or(IsNull(company_id),GreaterThan(updated_at,2016-03-01T00:00))]"
    ]


def test_site_league_and_title_mart_avoid_redundant_scans(
    sources, plan_of, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(sites, "materialize", capture_plan_and_materialize)
    plans.append(
        plan_of(
            sites.monthly_league(
                sites.build_site_detail(sources, DEFAULT_SETTINGS), sources.sites
            )
        )
    )
    assert len(get_pushed_filters("matched_videos", "".join(plans))) == 2
    assert len(get_pushed_filters("search_hits", "".join(plans))) == 1

    plan = plan_of(
        hosted.all_feeds_merged(
            hosted.count_matches(sources, DEFAULT_SETTINGS), sources, DEFAULT_SETTINGS
        )
    )
    assert len(get_pushed_filters("daily_views", plan)) == 1 and not re.search(
        "FullOuter|Window", plan
    )


def test_sighting_shuffles_exclude_title_attributes(sources, plan_of):
    plan = plan_of(peers.provider_counts(sources, DEFAULT_SETTINGS))
    shuffles = [columns for columns in get_shuffled_columns(plan) if "isp" in columns]
    assert shuffles and not any(columns & {"title", "tier"} for columns in shuffles)


def test_seen_and_noticed_peers_are_preaggregated_and_share_shuffles(sources, plan_of):
    plan = plan_of(peers.provider_counts(sources, DEFAULT_SETTINGS))
    shuffles = [columns for columns in get_shuffled_columns(plan) if "isp" in columns]
    assert len(shuffles) == 2 and not any(
        columns & {"noticed", "peer_ip_address"} for columns in shuffles
    )


def test_site_mart_shuffles_exclude_site_labels(configure, sources, plan_of):
    aggregates_df = materialize(
        hosted.all_feeds_merged(
            hosted.count_matches(sources, DEFAULT_SETTINGS), sources, DEFAULT_SETTINGS
        )
    )
    removals_df = materialize(
        hosted.count_removals(sources.matched_videos, sources, DEFAULT_SETTINGS)
    )
    configure(LARGE_DATA_CONFIG)
    shuffles = get_shuffled_columns(
        plan_of(hosted.build_site_mart(aggregates_df, removals_df, sources.sites))
    )
    assert len(shuffles) == 2 and not any(
        columns & set(hosted.SITE_LABELS) for columns in shuffles
    )


def test_export_read_avoids_per_row_path_parsing(spark, tables, plan_of):
    plan = plan_of(
        loads.warehouse_daily_export(
            spark, tables.set(matched_videos=[{"created_at": "2016-03-01"}])
        )
    )
    assert plan.count(") Scan text") == 1 and not re.search(
        "regexp_extract|file_path", plan
    )


def test_export_partition_discovery_runs_one_spark_job(spark, run, configure):
    export = run.export("days")
    partition_cols = ["basis", "day"]
    sc = spark.sparkContext
    export.write_extracts(
        spark.range(6).selectExpr("id % 2 AS basis", "id % 3 AS day", "id"),
        partition_cols,
        None,
    )
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "2"})
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        export.read_lines()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("listing")) == 1


def test_weekly_audit_pushes_date_filters_to_match_scan(sources, plan_of):
    settings = Settings(period=Period.last_week(DEFAULT_SETTINGS.as_of))
    [filters] = get_pushed_filters(
        "matched_videos", plan_of(titles.build_series_audit(sources, settings))
    )
    assert all(
        f"GreaterThanOrEqual({column},2016-05-30T00:00)" in filters
        for column in ("created_at", "takeoff_time")
    )


@pytest.mark.parametrize(
    "report",
    [
        lambda sources: sites.monthly_league(
            sites.build_site_detail(sources, DEFAULT_SETTINGS), sources.sites
        ),
        lambda sources: log.build_daily_log(sources, DEFAULT_SETTINGS),
        lambda sources: cohorts.build_title_report(sources, DEFAULT_SETTINGS),
        lambda sources: metrics.rolling_compliance(
            sources, DEFAULT_SETTINGS.closed_days
        ),
        lambda sources: volumes.check_periodic_volumes(sources, DEFAULT_SETTINGS),
    ],
    ids=[
        "site league",
        "notice log",
        "title sheet",
        "rolling compliance",
        "periodic levels",
    ],
)
def test_zero_filled_and_windowed_reports_avoid_cross_joins_and_python_udfs(
    sources, plan_of, report
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas", plan_of(report(sources))
    )


def test_upsert_into_empty_target_skips_join(spark, plan_of):
    source_df = spark.range(5).selectExpr("id AS k", "id AS v")
    assert "Join" not in plan_of(
        merge.upsert(reshape.empty_dataframe(spark, source_df.schema), source_df, ["k"])
    )


def test_dimension_is_broadcast_only_within_size_limit(configure, sources, plan_of):
    configure(LARGE_DATA_CONFIG)
    matches_df = sources.matched_videos
    sites_df = sources.sites
    assert "BroadcastHashJoin" in plan_of(
        matches_df.join(joins.broadcast_if_small(sites_df), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        matches_df.join(joins.broadcast_if_small(sites_df, max_bytes=100), "id")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda facts_df, keys_df: facts_df.join(
            joins.per_key(keys_df, ["k"], F.count("*").alias("n")), "k", "left"
        ),
        lambda facts_df, keys_df: joins.restrict_to(facts_df, keys_df, ["k"]),
        lambda facts_df, keys_df: joins.fan_out(keys_df, facts_df, ["k"]),
        lambda facts_df, keys_df: facts_df.join(keys_df, "k")
        .groupBy(joins.skew_safe_group_key("k"))
        .agg(F.max("payload")),
    ],
    ids=["per_key", "restrict_to", "fan_out", "regrouped"],
)
def test_skewed_join_key_is_split_across_tasks(spark, configure, plan_of, join):
    facts_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    configure(LARGE_DATA_CONFIG)
    joined_df = join(facts_df, spark.range(60_000).selectExpr("id AS k"))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_file_id_skewed_on_both_sides_avoids_join_explosion(spark, tables):
    row_count = 100_000
    match = {
        "file_id": 5,
        "created_at": "2016-03-01",
        "first_send_notice_date": "2016-03-01",
    }
    tables.set_with_dimensions(
        matched_videos=[match] * row_count,
        file_items=[{"file_id": 5, "takeoff_time": "2016-03-01 01:00"}] * row_count,
    )
    sources = SourceTables.of(spark, tables.path)
    funnel_df = funnel.build_channel_funnel(sources, DEFAULT_SETTINGS).where(
        "channel = 'cyberlocker'"
    )
    assert collect_sorted_rows(funnel_df, "discovered", "matched", "removed") == [
        (row_count * row_count, row_count, row_count)
    ]
    rates_df = metrics.compute_compliance_rates(
        metrics.rolling_compliance(sources, Period.months("2016-03"))
    )
    first_day_df = rates_df.where(
        "channel = 'cyberlocker' AND report_day = '2016-03-01'"
    )
    assert collect_sorted_rows(first_day_df, "units", "mean_seconds") == [
        (row_count * row_count, 3600.0)
    ]
