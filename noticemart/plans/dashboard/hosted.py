"""Daily metrics for copies hosted on video sites, hybrid sites and file hosts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import business_day
from noticemart.functions.domain import (
    FILE_HOST,
    HOSTING_CHANNELS,
    UGC,
    canonical_title,
    is_infringing,
    is_removed_after_notice,
    minutes_to_removal,
    site_alias,
    site_channel,
    tier_code,
)
from noticemart.functions.numbers import (
    BYTES_PER_MIB,
    bucket_counts,
    null_as_zero,
    total,
    sum_columns,
)
from noticemart.functions.text import UNKNOWN, first_non_empty, normalize_name
from noticemart.operators.joins import broadcast_if_small, zero_fill
from noticemart.operators.merge import upsert
from noticemart.operators.reshape import union_by_name
from noticemart.periods import Period
from noticemart.plans.dimensions import (
    get_latest_ranks,
    filter_by_channels,
    with_tenant_title,
    with_site,
)
from noticemart.plans.scope import with_report_dates, scoped_daily_views
from noticemart.plans.units import is_single_clip, with_units
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

# The dashboard grain, and the measures populated by each feed of the title mart.
GRAIN_KEYS = ("company_id", "report_day", "site_id", "title")
MATCH_MEASURES = (
    "matched",
    "infringing",
    "matched_sized",
    "infringing_sized",
    "size_sum",
    "infringing_size_sum",
)
VIEW_MEASURES = ("reported_views", "infringing_views")
CLAIM_MEASURES = ("cms_count", "cms_views")
TITLE_MEASURES = (*MATCH_MEASURES, *VIEW_MEASURES, *CLAIM_MEASURES)
REMOVAL_MEASURES = ("removed", "removal_minutes")
SITE_LABELS = ("site", "channel", "host_country")

TITLE_MART_SCHEMA = """
    company_id bigint, report_day date, site_id bigint, title string, tier string, matched bigint, infringing bigint,
    matched_sized bigint, infringing_sized bigint, size_sum double, infringing_size_sum double,
    reported_views bigint, infringing_views bigint, cms_count bigint, cms_views bigint
"""

# Duration buckets with their exclusive upper bounds in seconds.
DURATION_BUCKETS = {
    "under_30s": 30,
    "from_30s_to_1m": 60,
    "from_1m_to_2m": 120,
    "from_2m_to_3m": 180,
    "from_3m_to_4m": 240,
    "from_4m_to_5m": 300,
    "over_5m": None,
}


def count_matches(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate matched and infringing units and their sizes by detection day, site and title id.

    The run date is excluded because it is incomplete. Size is the duration in seconds for clips and MiB for hosted
    files. Files on hybrid sites have no size.
    """
    before_run_date = settings.during(
        settings.period.intersect(Period(end=settings.as_of))
    )
    units = _get_found_units(sources.matched_videos, sources, before_run_date)
    is_file_host = F.col("channel") == FILE_HOST
    has_size = F.col("is_whole") | is_file_host

    def sum_size_if(condition: Column) -> Column:
        seconds = total("clip_duration", condition & F.col("is_whole"))
        return F.when(
            is_file_host, total("file_bytes", condition) / BYTES_PER_MIB
        ).otherwise(seconds)

    counts = units.groupBy(
        "company_id", "report_day", "site_id", "title_id", "channel"
    ).agg(
        total("units").alias("matched"),
        total("units", is_infringing()).alias("infringing"),
        total("units", has_size).alias("matched_sized"),
        total("units", has_size & is_infringing()).alias("infringing_sized"),
        sum_size_if(F.lit(True)).alias("size_sum"),
        sum_size_if(is_infringing()).alias("infringing_size_sum"),
    )
    return with_tenant_title(counts, sources.titles, tier=tier_code()).select(
        "company_id",
        "report_day",
        "site_id",
        "title_id",
        "channel",
        "tier",
        *MATCH_MEASURES,
    )


def count_removals(
    matches: DataFrame, sources: SourceTables, settings: Settings
) -> DataFrame:
    """Sum infringing units removed after a notice and their minutes to removal, by detection day and removal day.

    Files inherit the timestamps of their match. Removals on the run date are deferred to the next run.
    """
    before_run_date = Period(end=settings.as_of).holds_time(
        F.col("takeoff_time"), settings.hour_offset
    )
    removed = matches.where(
        is_infringing() & is_removed_after_notice() & before_run_date
    )
    takeoff_day = business_day("takeoff_time", settings.hour_offset).alias(
        "takeoff_day"
    )
    return (
        with_tenant_title(
            _get_found_units(removed, sources, settings),
            sources.titles,
            title=canonical_title(),
        )
        .groupBy("company_id", "report_day", takeoff_day, "site_id", "title", "channel")
        .agg(
            total("units").alias("removed"),
            total(F.col("units") * minutes_to_removal()).alias("removal_minutes"),
        )
    )


def find_removal_rate_violations(
    sources: SourceTables, settings: Settings
) -> DataFrame:
    """Return dashboard rows with more removals than infringements, which occur when a removed match is reclassified."""
    units = _get_found_units(
        sources.matched_videos.where(is_infringing() | is_removed_after_notice()),
        sources,
        settings,
    )
    return (
        with_tenant_title(units, sources.titles, title=canonical_title())
        .groupBy(*GRAIN_KEYS)
        .agg(
            total("units", is_infringing()).alias("infringing"),
            total("units", is_removed_after_notice()).alias("removed"),
        )
        .where((F.col("infringing") > 0) & (F.col("removed") > F.col("infringing")))
        .withColumn("removal_rate", F.col("removed") / F.col("infringing"))
    )


def build_match_feed(match_counts: DataFrame, titles: DataFrame) -> DataFrame:
    """Roll up the output of `count_matches` by canonical title, taking the highest tier among its title ids."""
    counts_with_title = with_tenant_title(match_counts, titles, title=canonical_title())
    return counts_with_title.groupBy(*GRAIN_KEYS).agg(
        F.min("tier").alias("tier"), *sum_columns(*MATCH_MEASURES)
    )


def build_view_feed(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate daily views of matched clips on video sites."""
    views = _get_video_site_views(sources, settings).where(
        F.col("match_id").isNotNull()
    )
    return views.groupBy(*GRAIN_KEYS).agg(*build_view_aggs())


def build_claim_feed(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate clip and view counts from video sites' self-reported claims, which have no match id."""
    claims = _get_video_site_views(sources, settings).where(F.col("match_id").isNull())
    return claims.groupBy(*GRAIN_KEYS).agg(*sum_columns(*CLAIM_MEASURES))


def build_title_feeds(
    match_counts: DataFrame, sources: SourceTables, settings: Settings
) -> dict[str, DataFrame]:
    """Return the three title mart feeds keyed by name, given the output of `count_matches`."""
    return {
        "matches": build_match_feed(match_counts, sources.titles),
        "views": build_view_feed(sources, settings),
        "claims": build_claim_feed(sources, settings),
    }


def build_title_events(
    match_counts: DataFrame, sources: SourceTables, settings: Settings
) -> DataFrame:
    """Union the unaggregated rows of all three feeds, each with only its own measures. Views and claims share one scan."""
    is_claim = F.col("match_id").isNull()
    views_and_claims = _get_video_site_views(sources, settings).select(
        *GRAIN_KEYS,
        F.when(~is_claim, F.col("view_count")).alias("reported_views"),
        F.when(~is_claim & is_infringing(), F.col("view_count")).alias(
            "infringing_views"
        ),
        *(F.when(is_claim, F.col(name)).alias(name) for name in CLAIM_MEASURES),
    )
    counts_with_title = with_tenant_title(
        match_counts, sources.titles, title=canonical_title()
    )
    return union_by_name(
        [
            counts_with_title.select(*GRAIN_KEYS, "tier", *MATCH_MEASURES),
            views_and_claims,
        ]
    )


def all_feeds_merged(
    match_counts: DataFrame, sources: SourceTables, settings: Settings
) -> DataFrame:
    """Merge all three feeds in a single aggregation. Equivalent to `merge_feeds` on an empty mart."""
    tier = F.coalesce(F.min("tier"), F.lit(UNKNOWN)).alias("tier")
    return (
        build_title_events(match_counts, sources, settings)
        .groupBy(*GRAIN_KEYS)
        .agg(tier, *sum_columns(*TITLE_MEASURES))
    )


def build_view_aggs() -> list[Column]:
    return [
        total("view_count").alias("reported_views"),
        total("view_count", is_infringing()).alias("infringing_views"),
    ]


def merge_feeds(mart: DataFrame, feeds: Iterable[DataFrame]) -> DataFrame:
    """Upsert feeds into the title mart. Each feed overwrites only its own columns, so order does not matter."""
    defaults = {"tier": UNKNOWN, **dict.fromkeys(TITLE_MEASURES, 0)}
    return reduce(
        lambda merged, feed: upsert(merged, feed, GRAIN_KEYS, defaults), feeds, mart
    )


def get_site_label_columns() -> dict[str, Column]:
    """Return the site columns denormalized into the dashboard marts, keyed by the names in `SITE_LABELS`."""
    return {
        "site": normalize_name(site_alias()),
        "channel": site_channel(),
        "host_country": normalize_name("country_name"),
    }


def join_site_labels(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `site`, `channel` and `host_country`, dropping rows whose site has no host country."""
    return with_site(
        df.drop("channel"),
        _filter_sites_with_country(sites),
        **get_site_label_columns(),
    )


def build_site_mart(
    title_mart: DataFrame, removals: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join the title mart with site labels and with removal totals across all removal days."""
    removal_totals = removals.groupBy(*GRAIN_KEYS).agg(*sum_columns(*REMOVAL_MEASURES))
    # Filter before joining the removals and add the site labels afterwards to keep the shuffle small.
    filtered_mart = with_site(
        title_mart, _filter_sites_with_country(sites), how="left_semi"
    )
    site_mart = join_site_labels(
        zero_fill(filtered_mart, removal_totals, GRAIN_KEYS), sites
    )
    return site_mart.select(
        *GRAIN_KEYS, *SITE_LABELS, *TITLE_MEASURES, *REMOVAL_MEASURES
    )


def build_site_removals(removals: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site dashboard's labels to the output of `count_removals`."""
    return join_site_labels(removals, sites).select(
        "company_id",
        "report_day",
        "takeoff_day",
        "site_id",
        "title",
        *SITE_LABELS,
        *REMOVAL_MEASURES,
    )


def with_traffic_rank(
    df: DataFrame, sites: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Add `site_rank` and `top_country` from the latest snapshot, defaulting to 0 and "unknown" for missing sites.

    To preserve point-in-time ranks, a row keeps its rank from `existing` unless the row is newer than
    the snapshot or has no rank yet.
    """
    latest_ranks = get_latest_ranks(sites)
    ranked = df.join(broadcast_if_small(latest_ranks), "site_id", "left").withColumns(
        {
            "site_rank": null_as_zero("site_rank"),
            "top_country": first_non_empty("top_country", F.lit(UNKNOWN)),
        }
    )
    if existing is not None:
        has_rank = (F.col("site_rank") != 0) | (F.col("top_country") != UNKNOWN)
        is_after_snapshot = (
            F.col("report_day") > latest_ranks.agg(F.max("create_date")).scalar()
        )
        historical_rows = existing.where(has_rank & ~is_after_snapshot.eqNullSafe(True))
        historical_ranks = historical_rows.select(
            *GRAIN_KEYS, F.struct("site_rank", "top_country").alias("kept")
        )
        ranked = ranked.join(historical_ranks, list(GRAIN_KEYS), "left").withColumns(
            {
                name: F.coalesce(F.col("kept")[name], name)
                for name in ("site_rank", "top_country")
            }
        )
    return ranked.select(*df.columns, "site_rank", "top_country")


def aggregate_views_by_title_id(
    daily_views: DataFrame, sites: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate daily views of matched clips by video site and title id."""
    views = scoped_daily_views(daily_views, settings).where(
        F.col("match_id").isNotNull() & F.col("title_id").isNotNull()
    )
    return (
        filter_by_channels(views, sites, [UGC])
        .groupBy("company_id", "report_day", "site_id", "title_id")
        .agg(*build_view_aggs())
    )


def build_duration_histogram(matches: DataFrame, settings: Settings) -> DataFrame:
    """Build histograms of clip duration and matched duration per tenant and detection day."""
    durations = with_report_dates(matches, "created_at", settings).unpivot(
        ["company_id", "report_day"],
        [
            F.col("clip_duration").alias("clip"),
            F.col("matched_duration").alias("matched"),
        ],
        "measure",
        "seconds",
    )
    return durations.groupBy("company_id", "report_day", "measure").agg(
        *bucket_counts("seconds", DURATION_BUCKETS),
        F.count_if(F.col("seconds").isNull()).alias("missing"),
    )


def _filter_sites_with_country(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("country_name").isNotNull())


def _get_found_units(
    matches: DataFrame, sources: SourceTables, settings: Settings
) -> DataFrame:
    hosted_matches = filter_by_channels(
        with_report_dates(matches, "created_at", settings),
        sources.sites,
        HOSTING_CHANNELS,
    )
    return with_units(hosted_matches, sources.file_items, is_single_clip())


def _get_video_site_views(sources: SourceTables, settings: Settings) -> DataFrame:
    views = filter_by_channels(
        scoped_daily_views(sources.daily_views, settings), sources.sites, [UGC]
    )
    return with_tenant_title(views, sources.titles, title=canonical_title())
