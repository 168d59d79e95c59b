"""Rankings of the most infringed titles by hosting channel and P2P segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.domain import (
    HOSTING_CHANNELS,
    UGC,
    is_enforced,
    normalized_title_name,
    estimate_peer_downloads,
)
from noticemart.functions.numbers import ESTIMATE_TYPE, sum_columns
from noticemart.functions.text import normalize_name, map_lookup
from noticemart.operators.merge import upsert
from noticemart.operators.ranking import all_entries_with_totals, top_k_with_totals
from noticemart.operators.reshape import align_measures, union_by_name, with_subtotal
from noticemart.periods import Period
from noticemart.plans.dimensions import filter_by_channels, with_title
from noticemart.plans.league import cubes, providers, sites
from noticemart.plans.league.years import (
    RESERVED_NAMES,
    reconcile_to_monthly_totals,
    sum_trailing_years,
)
from noticemart.plans.scope import with_report_dates, month_to_ym, with_month
from noticemart.plans.units import is_not_on_file_host, with_units
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

PLACES = 5
SEGMENT_MONTH_KEYS = ("company_id", "month", "segment")
MEASURES = ("infringing", "estimated")

# Maps each provider league panel to the P2P segment that covers the same peers.
PANEL_SEGMENTS = {
    "country": "p2p_all",
    "abroad": "p2p_abroad",
    "home": "p2p_home",
    "brand": "p2p_cas",
}

# Day of the month on which the preliminary month-to-date report runs.
PRELIMINARY_REPORT_DAY = 27


def build_title_detail(
    hosted_cube: DataFrame, peer_cube: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate monthly infringements and estimated consumption by title and segment."""
    hosted = cubes.by_month(hosted_cube).select(
        "company_id",
        "month",
        F.col("channel").alias("segment"),
        "title",
        cubes.reported_infringing_expr().alias("infringing"),
        cubes.estimated_consumption_expr(settings).alias("estimated"),
    )
    is_home = F.col("is_home")
    is_cas = F.col("is_cas")
    peer_segment = F.when(
        is_home, F.when(is_cas, "p2p_cas").otherwise("p2p_home")
    ).when(~is_cas, "p2p_abroad")
    p2p = cubes.by_month(peer_cube).select(
        "company_id",
        "month",
        F.explode(F.array(F.lit("p2p_all"), peer_segment)).alias("segment"),
        "title",
        F.col("ips").alias("infringing"),
        estimate_peer_downloads("ips", settings).alias("estimated"),
    )
    detail = align_measures(
        [hosted, p2p.where(F.col("segment").isNotNull())],
        [*SEGMENT_MONTH_KEYS, "title"],
    )
    return detail.withColumn("estimated", F.col("estimated").cast(ESTIMATE_TYPE))


def monthly_league(detail: DataFrame) -> DataFrame:
    return month_to_ym(_rank_titles(detail))


def yearly_league(
    detail: DataFrame, end_months: Period, published_totals: Sequence[DataFrame] = ()
) -> DataFrame:
    """Rank titles over trailing twelve-month windows, recomputing the ranks from all titles.

    `published_totals` holds the monthly totals of other leagues. Where present, they override that month's
    contribution to the Total row, so this report reconciles with the site and provider reports.
    """
    league = _rank_titles(
        sum_trailing_years(detail, [*SEGMENT_MONTH_KEYS, "title"], MEASURES, end_months)
    )
    if published_totals:
        computed_totals = detail.groupBy(*SEGMENT_MONTH_KEYS).agg(
            *sum_columns(*MEASURES)
        )
        monthly_totals = upsert(
            computed_totals, union_by_name(published_totals), SEGMENT_MONTH_KEYS
        )
        league = reconcile_to_monthly_totals(
            league, monthly_totals, SEGMENT_MONTH_KEYS, MEASURES, PLACES, end_months
        )
    return month_to_ym(league)


def site_league_totals(site_league: DataFrame) -> DataFrame:
    """Return the Total rows of the monthly site league, keyed by title segment."""
    hosted_totals = site_league.where(
        (F.col("place") == sites.TOTAL_PLACE) & F.col("channel").isin(*HOSTING_CHANNELS)
    )
    return with_month(hosted_totals.withColumnRenamed("channel", "segment")).select(
        *SEGMENT_MONTH_KEYS, *MEASURES
    )


def provider_league_totals(provider_league: DataFrame) -> DataFrame:
    """Return the Total rows of the monthly provider league, keyed by title segment."""
    p2p_totals = provider_league.where(
        F.col("place") == providers.TOTAL_ROW_RANK
    ).withColumns(
        {
            "segment": map_lookup("panel", PANEL_SEGMENTS),
            "infringing": F.col("ips"),
            "estimated": F.col("downloads").cast(ESTIMATE_TYPE),
        }
    )
    return with_month(p2p_totals).select(*SEGMENT_MONTH_KEYS, *MEASURES)


def month_to_date(
    sources: SourceTables, settings: Settings, run_day: int = PRELIMINARY_REPORT_DAY
) -> DataFrame:
    """Aggregate the notices sent before `run_day` of each month, grouped by the title's own name.

    Peers without a country are excluded. "Other" sums the titles outside the top five, which are also listed.
    """
    enforced = sources.matched_videos.where(is_enforced())
    noticed = with_report_dates(
        enforced, "first_send_notice_date", settings.by_month()
    ).where(_is_before_day(run_day))
    units = with_units(
        filter_by_channels(noticed, sources.sites, HOSTING_CHANNELS),
        sources.file_items,
        is_not_on_file_host(),
    )
    hosted = units.select(
        "company_id",
        "month",
        F.col("channel").alias("segment"),
        "title_id",
        F.col("units").alias("infringing"),
        F.when(F.col("channel") == UGC, F.col("view_count")).alias("views"),
    )
    geolocated = sources.p2p_sightings.where(F.col("country_code").isNotNull())
    peer_segment = F.when(
        F.col("country_code") == settings.home_country_code, "p2p_home"
    ).otherwise("p2p_abroad")
    p2p = (
        with_report_dates(geolocated, "first_notice_send_time", settings.by_month())
        .where(_is_before_day(run_day))
        .select(
            "company_id",
            "month",
            F.explode(F.array(F.lit("p2p_all"), peer_segment)).alias("segment"),
            "title_id",
        )
        .withColumn("infringing", F.lit(1))
    )
    with_titles = with_title(
        union_by_name([hosted, p2p]), sources.titles, title=normalized_title_name()
    )
    detail = with_titles.groupBy(*SEGMENT_MONTH_KEYS, "title").agg(
        *sum_columns("infringing", "views")
    )
    return all_entries_with_totals(
        detail, SEGMENT_MONTH_KEYS, "title", ["infringing", "views"], PLACES
    )


def count_search_urls_month_to_date(
    sources: SourceTables, settings: Settings, run_day: int = PRELIMINARY_REPORT_DAY
) -> DataFrame:
    """Count the distinct (URL, title) pairs noticed before `run_day` per search `engine`, with an "all" subtotal."""
    search_hits = sites.get_noticed_search_hits(sources, settings.by_month()).where(
        _is_before_day(run_day)
    )
    with_titles = with_title(
        search_hits, sources.titles, title=normalize_name("meta_title")
    ).withColumnRenamed("site_id", "engine")
    distinct_urls = (
        with_titles.select("company_id", "month", "engine", "address", "title")
        .dropna()
        .distinct()
    )
    return with_subtotal(
        distinct_urls,
        ["company_id", "month"],
        "engine",
        "all",
        F.count("*").alias("infringing"),
    )


def _is_before_day(day_of_month: int) -> Column:
    return F.dayofmonth("report_day") < day_of_month


def _rank_titles(detail: DataFrame) -> DataFrame:
    return top_k_with_totals(
        detail,
        SEGMENT_MONTH_KEYS,
        ["title"],
        MEASURES,
        PLACES,
        F.col("title").isin(*RESERVED_NAMES),
    )
