"""Monthly site metrics and league tables of the top infringing sites in each channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.domain import (
    FILE_HOST,
    HOSTING_CHANNELS,
    LINKING_SITE,
    SEARCH_ENGINE,
    UGC,
    is_enforced,
    is_removed,
    minutes_to_removal,
    site_name,
)
from noticemart.functions.formats import BLANK
from noticemart.functions.numbers import (
    ESTIMATE_TYPE,
    null_as_zero,
    rounded_ratio,
    total,
    sum_columns,
    widen_integer,
)
from noticemart.functions.text import first_non_empty, normalize_name
from noticemart.operators.joins import restrict_to, zero_fill
from noticemart.operators.merge import update_from
from noticemart.operators.ranking import top_k_with_totals
from noticemart.operators.reshape import union_by_name
from noticemart.periods import Period
from noticemart.plans.dimensions import (
    get_month_end_ranks,
    filter_by_channels,
    with_site,
    with_title,
)
from noticemart.plans.league import cubes
from noticemart.plans.league.years import (
    RESERVED_NAMES,
    reconcile_to_monthly_totals,
    sum_trailing_years,
)
from noticemart.plans.scope import (
    with_report_dates,
    month_to_ym,
    filter_by_tenants,
    with_month,
)
from noticemart.plans.units import is_not_on_file_host, with_units
from noticemart.session import materialize
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

PLACES = 10
TOTAL_PLACE = PLACES + 2

SITE_MONTH_KEYS = ("company_id", "month", "site_id")
CHANNEL_MONTH_KEYS = ("company_id", "month", "channel")
MEASURES = (
    "infringing",
    "views",
    "estimated",
    "duration",
    "takedowns",
    "takedown_minutes",
)
YEARLY_MEASURES = ("infringing", "views", "estimated", "takedowns", "takedown_minutes")
LEAGUE_COLUMNS = (
    "company_id",
    "ym",
    "channel",
    "place",
    "site",
    "site_id",
    *MEASURES,
    "host_country",
    "site_rank",
    "top_country",
)

_ENFORCEMENT_FIELDS = (
    "id",
    "company_id",
    "title_id",
    "site_id",
    "file_id",
    "hide_flag",
    "count_send_notice",
    "clip_duration",
    "first_send_notice_date",
    "takeoff_time",
)

# Percentage of infringements reported as taken down when adding claims would exceed the infringement count.
SUBSTITUTE_PERCENT = 97


def aggregate_hosting_sites(
    cube: DataFrame, sources: SourceTables, settings: Settings
) -> DataFrame:
    """Aggregate the six league measures for each hosting site and month in the cube.

    `duration` is in bytes for file hosts and in seconds otherwise, assuming claimed clips have the same average length
    as that day's matched clips. Takedowns are attributed to the month of the first notice, regardless of removal date.
    """
    claims_ratio = F.try_divide("cms_count", "infringing")
    duration = F.when(F.col("channel") == FILE_HOST, F.col("file_bytes")).otherwise(
        F.col("video_seconds") * (1 + claims_ratio)
    )
    notice_metrics = (
        cubes.by_month(cube)
        .groupBy(*SITE_MONTH_KEYS, "channel")
        .agg(
            total(cubes.reported_infringing_expr()).alias("infringing"),
            total(cubes.reported_views()).alias("views"),
            total(cubes.estimated_consumption_expr(settings))
            .cast(ESTIMATE_TYPE)
            .alias("estimated"),
            total(duration).alias("duration"),
        )
    )
    removed_matches = filter_by_channels(
        _get_enforced_matches(sources, settings).where(is_removed()),
        sources.sites,
        HOSTING_CHANNELS,
    )
    units = with_units(removed_matches, sources.file_items, is_not_on_file_host())
    takedown_metrics = units.groupBy(*SITE_MONTH_KEYS, "channel").agg(
        *build_takedown_aggs(F.col("units"))
    )
    return zero_fill(notice_metrics, takedown_metrics, [*SITE_MONTH_KEYS, "channel"])


def aggregate_linking_sites(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate links to enforced matches per linking site, weighting each link by its file count.

    Each link inherits its tenant, month and removal status from the match.
    """
    links = sources.link_urls.select(
        "match_id", "site_id", F.greatest("item_count", F.lit(1)).alias("weight")
    )
    matches = (
        _get_enforced_matches(sources, settings)
        .drop("site_id")
        .withColumnRenamed("id", "match_id")
    )
    matched_links = with_site(links, sources.sites).join(matches, "match_id")
    return matched_links.groupBy(*SITE_MONTH_KEYS).agg(
        total("weight").alias("infringing"), *build_takedown_aggs(F.col("weight"))
    )


def get_noticed_search_hits(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return each noticed search hit with its URL (`address`) and the `title_id` of its match.

    The URL comes from the hit's link, file or match, in that order; hits referencing a missing link or file are dropped.
    Links and files are looked up in one join, so the hits are scanned once. Hits with neither are keyed by match id,
    which avoids skew from the many rows whose link and file ids are both 0.
    """
    hits = with_site(
        with_report_dates(sources.search_hits, "first_send_notice_date", settings),
        sources.sites,
    )
    # The three join key types are arrays of different lengths, so they cannot collide.
    links = filter_by_tenants(sources.link_urls, settings).select(
        F.array("id", "match_id", "company_id"), "link_url"
    )
    files = sources.file_items.select(F.array("id"), "clip_url")
    url_lookup = (
        links.union(files).toDF("shown", "address").withColumn("found", F.lit(True))
    )
    no_link = F.col("link_id") == 0
    no_file = F.col("item_id") == 0
    join_key = (
        F.when(~no_link, F.array("link_id", "match_id", "company_id"))
        .when(no_link & ~no_file, F.array("item_id"))
        .when(no_link & no_file, F.array("match_id", "company_id"))
    )
    joined = (
        hits.withColumn("shown", join_key)
        .dropna(subset="shown")
        .join(url_lookup, "shown", "left")
    )
    valid_hits = joined.where(F.col("found") | (no_link & no_file)).drop(
        "shown", "found"
    )
    matches = filter_by_tenants(sources.matched_videos, settings).select(
        F.col("id").alias("match_id"), "company_id", "title_id", "clip_url"
    )
    url = F.when(no_link & no_file, F.col("clip_url")).otherwise(F.col("address"))
    return valid_hits.join(matches, ["match_id", "company_id"]).withColumn(
        "address", url
    )


def aggregate_search_engines(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count distinct infringing (URL, title) pairs per search engine and month.

    A URL can appear in many hits, so delistings are estimated from the fraction of hits that were removed.
    """
    hits = with_title(
        get_noticed_search_hits(sources, settings.by_month()),
        sources.titles,
        how="left",
        title=normalize_name("meta_title"),
    )
    hit_counts = hits.groupBy(*SITE_MONTH_KEYS).agg(
        F.count("*").alias("hits"),
        F.count_if(is_removed()).alias("removed_hits"),
        F.count_distinct("address", "title").alias("infringing"),
    )
    return hit_counts.withColumn(
        "takedowns",
        rounded_ratio(widen_integer("removed_hits") * F.col("infringing"), "hits"),
    )


def extract_enforced_sources(sources: SourceTables, settings: Settings) -> SourceTables:
    """Filter the sources to enforced matches in the run's months and their files, materializing both tables.

    The hosted cube and the hosting and linking site aggregations read these several times and need no other rows.
    """
    matches = materialize(
        _get_enforced_matches(sources, settings).select(*_ENFORCEMENT_FIELDS)
    )
    files = restrict_to(
        sources.file_items.select("file_id", "file_size", "takeoff_time"),
        matches,
        ["file_id"],
    )
    return sources.with_tables(matched_videos=matches, file_items=materialize(files))


def build_site_detail(
    sources: SourceTables,
    settings: Settings,
    cube: DataFrame | None = None,
    delistings: DataFrame | None = None,
) -> DataFrame:
    """Compute the six monthly measures per site and channel, using 0 for measures that a channel lacks.

    `cube` is the stored hosted cube, if available. `delistings` (company_id, ym, site_id, takedowns) holds counts
    self-reported by search engines, which override the estimates.
    """
    engine_metrics = aggregate_search_engines(sources, settings)
    enforced_sources = extract_enforced_sources(sources, settings)
    if delistings is not None:
        engine_metrics = update_from(
            engine_metrics,
            with_month(delistings).select(*SITE_MONTH_KEYS, "takedowns"),
            SITE_MONTH_KEYS,
        )
    channel_metrics = [
        aggregate_hosting_sites(
            (
                cubes.build_hosted_cube(enforced_sources, settings)
                if cube is None
                else cube
            ),
            enforced_sources,
            settings,
        ),
        aggregate_linking_sites(enforced_sources, settings).withColumn(
            "channel", F.lit(LINKING_SITE)
        ),
        engine_metrics.withColumn("channel", F.lit(SEARCH_ENGINE)),
    ]
    return union_by_name(channel_metrics).select(
        *CHANNEL_MONTH_KEYS,
        "site_id",
        *(null_as_zero(name).alias(name) for name in MEASURES),
    )


def monthly_league(detail: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the top ten sites by infringements per channel and month, with host country and month-end traffic rank."""
    league = with_host_country(_rank_sites(detail, sites, MEASURES), sites)
    enriched = league.join(
        get_month_end_ranks(sites), ["site_id", "month"], "left"
    ).withColumns(
        {
            "site_rank": F.when(F.col("site_rank") > 0, F.col("site_rank")),
            "top_country": first_non_empty("top_country", F.lit(BLANK)),
        }
    )
    return month_to_ym(enriched).select(*LEAGUE_COLUMNS)


def yearly_league(
    detail: DataFrame, monthly: DataFrame, sites: DataFrame, end_months: Period
) -> DataFrame:
    """Re-rank all sites over trailing 12-month windows, taking Total from the `monthly` leagues."""
    yearly_detail = sum_trailing_years(
        detail, [*CHANNEL_MONTH_KEYS, "site_id"], YEARLY_MEASURES, end_months
    )
    monthly_totals = with_month(monthly.where(F.col("place") == TOTAL_PLACE))
    league = _rank_sites(yearly_detail, sites, YEARLY_MEASURES)
    return month_to_ym(
        reconcile_to_monthly_totals(
            league,
            monthly_totals,
            CHANNEL_MONTH_KEYS,
            YEARLY_MEASURES,
            PLACES,
            end_months,
        )
    )


def with_host_country(league: DataFrame, sites: DataFrame) -> DataFrame:
    joined = with_site(league, sites, "country_name", how="left")
    return joined.select(
        *league.columns,
        first_non_empty("country_name", F.lit(BLANK)).alias("host_country"),
    )


def with_default_adjustment_columns(league: DataFrame) -> DataFrame:
    """Add the `adjust_takedowns` columns with defaults indicating that no adjustment was applied."""
    flags = {"substituted": F.lit(False), "capped": F.lit(False)}
    return league.withColumns(
        {
            "raw_takedowns": F.col("takedowns"),
            "claims": F.lit(0).cast("bigint"),
            **flags,
        }
    )


def adjust_takedowns(
    published: DataFrame, cube: DataFrame, settings: Settings
) -> DataFrame:
    """Add the claims site's self-reported claims to the takedowns on its own row and the UGC channel's Total row.

    If the sum exceeds the infringement count, `SUBSTITUTE_PERCENT` of that count is used and the row is flagged
    `substituted`. Any other excess is `capped`. Always starts from `raw_takedowns`, so the operation is idempotent.
    """
    is_claims_site = F.col("site_id") == settings.claims_site_id
    monthly_claims = (
        cubes.by_month(cube.where(is_claims_site))
        .groupBy("company_id", "month")
        .agg(*sum_columns("cms_count"))
    )
    should_add_claims = null_as_false(
        (F.col("channel") == UGC) & (is_claims_site | (F.col("place") == TOTAL_PLACE))
    )
    claims = F.when(should_add_claims, null_as_zero("cms_count")).otherwise(0)
    infringing = F.col("infringing")
    takedowns_with_claims = F.col("raw_takedowns") + claims
    is_substituted = should_add_claims & (takedowns_with_claims > infringing)
    uncapped_takedowns = F.when(
        is_substituted,
        rounded_ratio(widen_integer(infringing) * SUBSTITUTE_PERCENT, F.lit(100)),
    ).otherwise(takedowns_with_claims)
    column_updates = {
        "claims": claims,
        "takedowns": F.least(uncapped_takedowns, infringing),
        "substituted": is_substituted,
        "capped": uncapped_takedowns > infringing,
    }
    return (
        published.join(month_to_ym(monthly_claims), ["company_id", "ym"], "left")
        .withColumns(column_updates)
        .select(*published.columns)
    )


def build_takedown_aggs(weight: Column) -> list[Column]:
    """Return weighted aggregates for the count of removed matches and their minutes from first notice to removal."""
    return [
        total(weight, is_removed()).alias("takedowns"),
        total(weight * minutes_to_removal()).alias("takedown_minutes"),
    ]


def _get_enforced_matches(sources: SourceTables, settings: Settings) -> DataFrame:
    return with_report_dates(
        sources.matched_videos.where(is_enforced()),
        "first_send_notice_date",
        settings.by_month(),
    )


def _rank_sites(
    detail: DataFrame, sites: DataFrame, measures: tuple[str, ...]
) -> DataFrame:
    detail_with_names = with_site(detail, sites, site=site_name())
    return top_k_with_totals(
        detail_with_names,
        CHANNEL_MONTH_KEYS,
        ["site", "site_id"],
        measures,
        PLACES,
        F.col("site").isin(*RESERVED_NAMES),
    )
