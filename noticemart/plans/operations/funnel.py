"""Daily discovery-to-removal funnel metrics per tenant and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import business_day
from noticemart.functions.domain import (
    FILE_HOST,
    LINKING_SITE,
    P2P,
    SEARCH_ENGINE,
    STREAMING_CHANNELS,
    is_enforced,
    is_infringing,
    is_noticed,
    is_removed,
)
from noticemart.functions.numbers import total
from noticemart.operators.joins import skew_safe_group_key
from noticemart.operators.reshape import align_measures, union_by_name, aggregate_events
from noticemart.plans.dimensions import filter_by_channels
from noticemart.plans.scope import with_report_dates, filter_by_tenants
from noticemart.plans.units import aggregate_file_sets
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

FUNNEL_KEYS = ("company_id", "report_day", "channel")
MEASURES = ("discovered", "matched", "noticed", "torrents", "removed")


def build_channel_funnel(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count units `discovered` per UTC day, their infringing (`matched`) and `noticed` subsets, and daily removals.

    Depending on the channel, a unit is a match, a match's file, a link to a match or a search hit.
    `removed` counts distinct matches by removal date.
    """
    settings = settings.in_utc()
    matches = filter_by_tenants(sources.matched_videos, settings)
    measure_dfs = [
        *_count_match_events(matches, sources, settings),
        *_files(matches, sources, settings),
        _count_link_and_search_events(matches, sources, settings),
    ]
    in_period = settings.period.holds_day(F.col("report_day"))
    return (
        align_measures(measure_dfs, FUNNEL_KEYS)
        .where(in_period)
        .select(*FUNNEL_KEYS, *MEASURES)
    )


def build_torrent_link_funnel(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count links to infringing torrents by UTC discovery date, with their current notice and removal counts.

    `matched` counts the distinct linked matches. `noticed` and `removed` are based on link-level notices.
    """
    infringing = filter_by_tenants(sources.matched_videos, settings).where(
        is_infringing()
    )
    torrents = filter_by_channels(infringing, sources.sites, [P2P]).select(
        F.col("id").alias("match_id"), "company_id"
    )
    return (
        with_report_dates(sources.link_urls, "created_at", settings.in_utc())
        .join(torrents, ["match_id", "company_id"], "left_semi")
        .groupBy("company_id", "report_day")
        .agg(
            F.count("*").alias("links"),
            F.count_distinct(skew_safe_group_key("match_id")).alias("matched"),
            F.count_if(is_noticed()).alias("noticed"),
            F.count_if(is_noticed() & is_removed()).alias("removed"),
        )
    )


def _count_funnel_events(
    units: DataFrame, extra_keys: list[str], settings: Settings
) -> DataFrame:
    discovery_measures = {
        "discovered": F.lit(1),
        "matched": is_infringing(),
        "noticed": is_enforced(),
    }
    events = [
        (business_day("created_at"), discovery_measures),
        (business_day("takeoff_time"), {"removed": F.lit(1)}),
    ]
    in_period = settings.period.holds_time(
        F.col("created_at")
    ) | settings.period.holds_time(F.col("takeoff_time"))
    return aggregate_events(
        units.where(in_period),
        ["company_id", "channel", *extra_keys],
        "report_day",
        events,
    )


def _count_match_events(
    matches: DataFrame, sources: SourceTables, settings: Settings
) -> list[DataFrame]:
    torrents = (
        filter_by_channels(
            with_report_dates(matches.where(is_infringing()), "created_at", settings),
            sources.sites,
            [P2P],
        )
        .groupBy(*FUNNEL_KEYS)
        .agg(F.count_distinct(F.lower("key_id")).alias("torrents"))
    )
    return [
        _count_funnel_events(
            filter_by_channels(matches, sources.sites, [*STREAMING_CHANNELS, P2P]),
            [],
            settings,
        ),
        torrents,
    ]


def _files(
    matches: DataFrame, sources: SourceTables, settings: Settings
) -> list[DataFrame]:
    """Count match-file pairs by multiplying counts per file set. A file counts as matched at most once per day."""
    file_count = F.col("files")
    channel = F.lit(FILE_HOST).alias("channel")
    discovered = (
        with_report_dates(matches, "created_at", settings)
        .groupBy("company_id", "report_day", "file_id")
        .agg(
            F.count("*").alias("matches"),
            F.bool_or(is_infringing()).alias("any_infringing"),
            F.count_if(is_enforced()).alias("enforced"),
        )
        .join(aggregate_file_sets(sources.file_items), "file_id")
        .select(
            *("company_id", "report_day", channel),
            (file_count * F.col("matches")).alias("discovered"),
            F.when(F.col("any_infringing"), file_count).alias("matched"),
            (file_count * F.col("enforced")).alias("noticed"),
        )
    )
    removal_days = (
        sources.file_items.where(settings.period.holds_time(F.col("takeoff_time")))
        .select("file_id", business_day("takeoff_time").alias("report_day"))
        .distinct()
    )
    removed = (
        matches.groupBy("company_id", "file_id").count().join(removal_days, "file_id")
    )
    return [
        discovered,
        removed.groupBy("company_id", "report_day", channel).agg(
            total("count").alias("removed")
        ),
    ]


def _count_link_and_search_events(
    matches: DataFrame, sources: SourceTables, settings: Settings
) -> DataFrame:
    """Count link and search hit events. Links use their own notices and count as matched once per match and day."""
    ref_columns = ["match_id", "company_id", "created_at", "takeoff_time"]
    links = sources.link_urls.select(
        *ref_columns, F.col("count_send_notice").alias("own_notices")
    )
    references = union_by_name(
        df.withColumn("channel", F.lit(channel))
        for channel, df in (
            (LINKING_SITE, links),
            (SEARCH_ENGINE, sources.search_hits.select(*ref_columns)),
        )
    )
    match_attributes = matches.select(
        F.col("id").alias("match_id"), "company_id", "hide_flag", "count_send_notice"
    )
    is_link = F.col("channel") == LINKING_SITE
    units = references.join(match_attributes, ["match_id", "company_id"]).withColumn(
        "count_send_notice",
        F.when(is_link, F.col("own_notices")).otherwise(F.col("count_send_notice")),
    )
    capped_measures = {
        "matched": F.when(is_link, F.least("matched", F.lit(1))).otherwise(
            F.col("matched")
        ),
        "removed": F.least("removed", F.lit(1)),
    }
    per_match = _count_funnel_events(
        units.withColumn("target", skew_safe_group_key("match_id")),
        ["target"],
        settings,
    )
    return per_match.withColumns(capped_measures).drop("target")
