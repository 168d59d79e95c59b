"""Match-level listings, mostly for the titles on a tracking list."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import (
    business_day,
    apply_hour_offset,
    time_text,
    timestamp,
    trunc_to_week,
)
from noticemart.functions.domain import (
    FILE_HOST,
    P2P,
    STREAMING_CHANNELS,
    UGC,
    coverage_percent,
    is_infringing,
    is_issued_notice,
    is_monitored,
    is_not_whitelisted,
    is_removed,
    match_status,
    match_type,
)
from noticemart.functions.formats import format_duration, zero_as_blank
from noticemart.functions.numbers import BYTES_PER_MIB, rounded_ratio, widen_integer
from noticemart.functions.text import first_non_empty
from noticemart.operators.joins import (
    broadcast_if_small,
    fan_out,
    per_key,
    skew_safe_group_key,
)
from noticemart.operators.ranking import with_row_number
from noticemart.plans.dimensions import (
    filter_by_channels,
    filter_by_tracking_list,
    with_site,
    with_title,
)
from noticemart.plans.scope import with_report_dates, filter_by_tenants
from noticemart.session import materialize
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

NO_URL = "None"


def list_hosted_matches(
    sources: SourceTables, settings: Settings, tracking_list: str
) -> DataFrame:
    """List matches on streaming sites, one row per linking page. Whitelisted posters are kept only for UGC sites."""
    matches = _get_listing_matches(sources, settings, tracking_list, STREAMING_CHANNELS)
    match_details = matches.where(
        (F.col("channel") == UGC) | is_not_whitelisted()
    ).select(
        "match_id",
        "company_id",
        "report_day",
        "channel",
        "site_id",
        "title_id",
        first_non_empty("clip_url", "download_url").alias("hosting_url"),
        "status",
        match_type().alias("match_type"),
        coverage_percent("matched_video_duration").alias("video_percent"),
        coverage_percent("matched_audio_duration").alias("audio_percent"),
        format_duration("clip_duration").alias("clip_time"),
        "title",
        "site",
        zero_as_blank("view_count").alias("views"),
    )
    return _join_link_urls(match_details, sources.link_urls)


def list_file_host_urls(
    sources: SourceTables, settings: Settings, tracking_list: str
) -> DataFrame:
    """List infringing matches on file hosts, one row per linking page and distinct file URL."""
    matches = _get_listing_matches(sources, settings, tracking_list, [FILE_HOST]).where(
        is_infringing() & is_not_whitelisted()
    )
    detail_columns = [
        "company_id",
        "site_id",
        "report_day",
        "title",
        "clip_title",
        "size_mib",
        "status",
    ]
    match_details = matches.withColumn(
        "size_mib", F.col("clip_size") / BYTES_PER_MIB
    ).select("match_id", "file_id", *detail_columns)
    file_urls = sources.file_items.select(
        "file_id", F.coalesce("clip_url", F.lit(NO_URL)).alias("hosting_url")
    ).distinct()
    match_urls = _join_link_urls(match_details, sources.link_urls).join(
        file_urls, "file_id"
    )
    return match_urls.select("match_id", "link_url", "hosting_url", *detail_columns)


def list_torrent_matches(
    sources: SourceTables, settings: Settings, tracking_list: str
) -> DataFrame:
    """List matched torrents, one row per linking page, with the countries in which their peers were seen."""
    torrent_keys = ["company_id", "torrent"]
    sightings = filter_by_tenants(sources.p2p_sightings, settings).where(
        F.col("country_name").isNotNull()
    )
    # The list collected per torrent is bounded by the number of countries, regardless of peer count.
    countries = per_key(
        sightings.select(
            "company_id", F.lower("protocol_hash").alias("torrent"), "country_name"
        ).distinct(),
        torrent_keys,
        F.array_join(F.sort_array(F.collect_list("country_name")), ";").alias(
            "peer_countries"
        ),
    )
    matches = _get_listing_matches(sources, settings, tracking_list, [P2P]).where(
        is_not_whitelisted()
    )
    match_details = matches.select(
        "match_id",
        "company_id",
        "report_day",
        "title",
        F.col("clip_url").alias("source_url"),
        F.col("view_count").alias("infringers"),
        "status",
        F.lower("key_id").alias("torrent"),
    )
    with_links = _join_link_urls(match_details, sources.link_urls)
    return with_links.join(countries, torrent_keys, "left").select(
        *with_links.drop("torrent").columns, "peer_countries"
    )


def list_notice_histories(
    sources: SourceTables,
    settings: Settings,
    tracking_list: str,
    since: date,
    hour_offset: int,
) -> DataFrame:
    """List matches found on the claims site from `since` to the start of the run date, with their notice times.

    All times, including the two bounds, are in the local time given by `hour_offset`.
    """
    start_time, end_time = (
        timestamp(datetime.combine(day, time()) - timedelta(hours=hour_offset))
        for day in (since, settings.as_of)
    )
    matches = filter_by_tenants(sources.matched_videos, settings).where(
        (F.col("site_id") == settings.claims_site_id)
        & is_not_whitelisted()
        & F.col("created_at").between(start_time, end_time)
    )
    match_details = with_title(
        matches, filter_by_tracking_list(sources.titles, tracking_list), "meta_title"
    ).select(
        F.col("id").alias("match_id"),
        "company_id",
        F.col("meta_title").alias("title"),
        "clip_url",
        "view_count",
        match_status().alias("status"),
        rounded_ratio(
            widen_integer("matched_video_duration") * 100, "clip_duration"
        ).alias("video_percent"),
        apply_hour_offset("created_at", hour_offset).alias("found_at"),
        apply_hour_offset("last_send_notice_date", hour_offset).alias("last_notice_at"),
        apply_hour_offset("takeoff_time", hour_offset).alias("removed_at"),
    )
    match_keys = ["match_id", "company_id"]
    issued_notices = sources.notice_items.where(
        is_issued_notice() & F.col("created_at").isNotNull()
    )
    # Pre-aggregate each match's notice times by hour, so its final task only concatenates the partial results.
    notice_times = (
        issued_notices.join(match_details, match_keys, "left_semi")
        .groupBy(
            skew_safe_group_key(*match_keys).alias("match"),
            time_text(apply_hour_offset("created_at", hour_offset)).alias("time"),
        )
        .count()
        .withColumn(
            "times",
            F.array_join(F.array_repeat("time", F.col("count").cast("int")), ","),
        )
    )
    sorted_times = F.array_join(F.sort_array(F.collect_list("times")), ",")
    hourly_times = notice_times.groupBy("match", F.substring_index("time", ":", 1)).agg(
        sorted_times.alias("times")
    )
    histories = (
        hourly_times.groupBy("match")
        .agg(sorted_times.alias("notice_times"))
        .select("match.*", "notice_times")
    )
    return match_details.join(histories, match_keys, "left")


def list_open_torrent_links(sources: SourceTables, settings: Settings) -> DataFrame:
    """List links to infringing torrents that are not noticed, queued or removed, numbered per tenant and UTC week."""
    is_open = (
        (F.col("count_send_notice") == 0)
        & (F.col("is_in_takedown_queue") == "false")
        & ~is_removed()
    )
    torrents = filter_by_channels(
        sources.matched_videos.where(is_infringing() & is_open), sources.sites, [P2P]
    )
    with_titles = with_title(
        torrents, sources.titles, how="left", title=F.col("meta_title")
    )
    links = with_report_dates(
        sources.link_urls,
        "created_at",
        settings.in_utc().during(settings.period.whole_weeks()),
    )
    open_links = (
        with_site(links, sources.sites, linking_site=F.col("website_name"))
        .join(
            with_titles.select(F.col("id").alias("match_id"), "company_id", "title"),
            ["match_id", "company_id"],
        )
        .select(
            F.col("id").alias("link_id"),
            "company_id",
            trunc_to_week("report_day").alias("week_start"),
            "title",
            "linking_site",
            "link_url",
        )
    )
    sort_keys = [F.lower("title"), F.lower("linking_site"), "link_url", "link_id"]
    numbered = with_row_number(
        open_links, ["company_id", "week_start"], sort_keys, "line_no"
    )
    return numbered.select(
        "link_id",
        "company_id",
        "week_start",
        "line_no",
        "title",
        "linking_site",
        "link_url",
    )


def build_clip_catalogue(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return the distinct URLs of matches and their files, with site, title ID and match state."""
    match_state = (
        F.when(is_infringing(), "infringing")
        .when(is_monitored(), "monitored")
        .otherwise("other")
    )
    matches = (
        filter_by_tenants(sources.matched_videos, settings)
        .where(F.col("title_id").isNotNull())
        .withColumn("match_state", match_state)
    )
    entry_columns = ["site_id", "clip_url", "title_id", "match_state"]
    # Deduplicate both sides before the join, so a file set shared by many equivalent matches is expanded once.
    file_sets = matches.select(
        "file_id", "site_id", "title_id", "match_state"
    ).distinct()
    files = file_sets.join(
        sources.file_items.select("file_id", "clip_url").distinct(), "file_id"
    )
    entries = (
        matches.select(*entry_columns)
        .unionByName(files.select(*entry_columns))
        .where(F.col("clip_url") != "")
        .distinct()
    )
    return with_site(
        entries, sources.sites, "website_name", "website_domain", "website_type"
    )


def _get_listing_matches(
    sources: SourceTables,
    settings: Settings,
    tracking_list: str,
    channels: Sequence[str],
) -> DataFrame:
    matches = filter_by_tenants(sources.matched_videos, settings).withColumnRenamed(
        "id", "match_id"
    )
    channel_matches = filter_by_channels(
        matches,
        sources.sites,
        channels,
        site=first_non_empty("display_name", "website_name"),
    )
    with_titles = with_title(
        channel_matches,
        filter_by_tracking_list(sources.titles, tracking_list),
        title=F.col("meta_title"),
    )
    return with_titles.withColumns(
        {"report_day": business_day("created_at"), "status": match_status()}
    )


def _join_link_urls(matches: DataFrame, link_urls: DataFrame) -> DataFrame:
    """Left join each match to the distinct `link_url` values recorded by its tenant, defaulting to `NO_URL`.

    The matches are materialized first, so their size is known and only their links need to be deduplicated.
    """
    match_keys = ["match_id", "company_id"]
    matches = materialize(matches)
    matched_links = link_urls.join(
        broadcast_if_small(matches.select(*match_keys)), match_keys, "left_semi"
    )
    links = matched_links.select(
        skew_safe_group_key(*match_keys).alias("match"),
        F.coalesce("link_url", F.lit(NO_URL)).alias("link_url"),
    )
    distinct_links = materialize(links.distinct().select("match.*", "link_url"))
    with_links = fan_out(matches, distinct_links, match_keys).fillna(
        {"link_url": NO_URL}
    )
    return with_links.select("match_id", "link_url", *matches.drop("match_id").columns)
