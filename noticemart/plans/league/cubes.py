"""Daily cubes of noticed infringements: hosted copies by site and title, and peers by title and provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import trunc_to_month
from noticemart.functions.domain import (
    FILE_HOST,
    HOSTING_CHANNELS,
    alert_scheme_brand,
    canonical_title,
    estimate_file_host_downloads,
    is_enforced,
    is_domestic_peer,
    is_infringing,
    estimate_peer_downloads,
    site_channel,
)
from noticemart.functions.numbers import ESTIMATE_TYPE, null_as_zero
from noticemart.functions.text import UNKNOWN, normalize_name_or_unknown
from noticemart.operators.reshape import align_measures
from noticemart.plans.dimensions import filter_by_channels, with_site, with_title
from noticemart.plans.scope import with_report_dates, scoped_daily_views
from noticemart.plans.units import is_single_clip, with_units
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

HOSTED_CUBE_KEYS = ("company_id", "report_day", "site_id", "title", "channel")


def build_hosted_cube(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate infringing units by first notice date, together with that day's views, estimates and claims."""
    noticed_matches = with_report_dates(
        sources.matched_videos.where(is_enforced()), "first_send_notice_date", settings
    )
    units = with_units(
        filter_by_channels(noticed_matches, sources.sites, HOSTING_CHANNELS),
        sources.file_items,
        is_single_clip(),
    )
    infringements = with_title(units, sources.titles, title=canonical_title()).select(
        *HOSTED_CUBE_KEYS,
        F.col("units").alias("infringing"),
        F.when(F.col("is_whole"), F.col("clip_duration")).alias("video_seconds"),
        "file_bytes",
    )
    cube = align_measures(
        [infringements, get_infringing_views(sources, settings)], HOSTED_CUBE_KEYS
    )
    return cube.withColumn("estimated", F.col("estimated").cast(ESTIMATE_TYPE))


def get_infringing_views(
    sources: SourceTables, settings: Settings, anywhere: bool = False
) -> DataFrame:
    """Return daily view, estimate and claim records for infringing copies on hosting sites, mapped to cube columns.

    If `anywhere` is set, records for other and unknown sites are also included, with a null `channel`.
    """
    daily_views = scoped_daily_views(
        sources.daily_views.where(is_infringing()), settings
    )
    hosting_sites = sources.sites.where(site_channel().isin(*HOSTING_CHANNELS))
    site_views = with_site(
        daily_views,
        hosting_sites,
        how="left" if anywhere else "inner",
        channel=site_channel(),
    )
    views = with_title(site_views, sources.titles, title=canonical_title())
    return views.select(
        *HOSTED_CUBE_KEYS,
        null_as_zero("view_count").alias("reported_views"),
        null_as_zero("estimated_viewcount").alias("estimated"),
        null_as_zero("cms_count").alias("cms_count"),
        null_as_zero("cms_views").alias("cms_views"),
    )


def get_noticed_peers(sightings: DataFrame, settings: Settings) -> DataFrame:
    """Return noticed sightings, dated by first notice and mapped to peer cube columns."""
    return with_report_dates(sightings, "first_notice_send_time", settings).withColumns(
        {
            "isp": normalize_name_or_unknown("isp_name"),
            "country": normalize_name_or_unknown("country_name"),
            "is_home": is_domestic_peer(settings),
            "ips": F.lit(1).cast("bigint"),
        }
    )


def build_peer_cube(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count noticed peers and estimate their downloads. Sightings with a missing title or provider are retained."""
    peers = with_title(
        get_noticed_peers(sources.p2p_sightings, settings),
        sources.titles,
        how="left",
        title=canonical_title(),
    )
    group_keys = ["company_id", "report_day", "title", "isp", "country", "is_home"]
    peer_counts = (
        peers.fillna({"title": UNKNOWN})
        .groupBy(*group_keys)
        .agg(F.count("*").alias("ips"))
    )
    return peer_counts.select(
        *group_keys,
        alert_scheme_brand("isp", settings).isNotNull().alias("is_cas"),
        "ips",
        estimate_peer_downloads("ips", settings).cast("double").alias("downloads"),
    )


def by_month(cube: DataFrame) -> DataFrame:
    return cube.withColumn("month", trunc_to_month("report_day"))


def reported_infringing_expr() -> Column:
    """Return a cube row's reported infringement count, including self-reported claims on streaming sites."""
    return F.col("infringing") + _zero_if_file_host(F.col("cms_count"))


def reported_views() -> Column:
    """Return a cube row's reported view count including claimed views, or 0 for file hosts."""
    return _zero_if_file_host(F.col("reported_views") + F.col("cms_views"))


def estimated_consumption_expr(settings: Settings) -> Column:
    """Return a cube row's estimated downloads for file hosts, or its estimated streams otherwise."""
    downloads = estimate_file_host_downloads(
        "report_day", "reported_views", "estimated", settings
    )
    return (
        F.when(F.col("channel") == FILE_HOST, downloads)
        .otherwise(F.col("estimated") + reported_views())
        .cast(ESTIMATE_TYPE)
    )


def _zero_if_file_host(value: Column) -> Column:
    return F.when(F.col("channel") == FILE_HOST, 0).otherwise(value)
