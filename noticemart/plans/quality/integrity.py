"""Checks for table freshness, referential integrity and job run status."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.dates import business_day, parse_time
from noticemart.functions.domain import P2P
from noticemart.functions.numbers import parse_whole_number, total
from noticemart.operators.reshape import union_by_name
from noticemart.operators.spines import explode_values
from noticemart.operators.windows import latest_per_key
from noticemart.periods import Period
from noticemart.plans.dimensions import filter_by_channels
from noticemart.plans.scope import (
    with_report_dates,
    scoped_daily_views,
    month_to_ym,
    filter_by_tenants,
    tenants,
)
from noticemart.settings import Settings
from noticemart.sources.inbox import filter_by_kind, parse_tsv_records
from noticemart.sources.tables import SourceTables

TIMESTAMPED_FEEDS = (
    "matched_videos",
    "link_urls",
    "search_hits",
    "notice_items",
    "p2p_sightings",
    "view_history",
)

# Maps each referenced column to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "sites.id": ("matched_videos.site_id",),
    "titles.id": ("matched_videos.title_id", "p2p_sightings.title_id"),
    "file_items.file_id": ("matched_videos.file_id",),
    "matched_videos.id": (
        *("link_urls.match_id", "search_hits.match_id", "notice_items.match_id"),
        *("view_history.match_id", "daily_views.match_id"),
    ),
}
# Columns that use 0 as a sentinel for null.
ZERO_AS_NULL_COLUMNS = ("matched_videos.file_id",)


def check_freshness(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return the latest UTC day with data before the run date per table and tenant. `fresh` means it is yesterday."""
    cutoff_settings = settings.in_utc().during(Period(end=settings.as_of))
    feeds = {
        name: with_report_dates(getattr(sources, name), "created_at", cutoff_settings)
        for name in TIMESTAMPED_FEEDS
    }
    feeds["daily_views"] = scoped_daily_views(sources.daily_views, cutoff_settings)
    keys = ["company_id", "table_name"]
    feed_days = union_by_name(
        df.select("company_id", F.lit(name).alias("table_name"), "report_day")
        for name, df in feeds.items()
    )
    return (
        explode_values(tenants(sources.titles, settings), "table_name", list(feeds))
        .join(
            feed_days.groupBy(*keys).agg(F.max("report_day").alias("last_day")),
            keys,
            "left",
        )
        .withColumn(
            "days_behind",
            F.datediff(F.lit(settings.as_of - timedelta(days=1)), "last_day"),
        )
        .withColumn("fresh", null_as_false(F.col("days_behind") == 0))
        .withColumn(
            "all_fresh", F.bool_and("fresh").over(Window.partitionBy("company_id"))
        )
    )


def check_referential_integrity(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count total rows, null references and orphaned references per foreign key column and tenant.

    Rows are pre-aggregated by key value, so a heavily skewed key contributes only one row per tenant to the join.
    """

    def read_key_values(name: str, target: str) -> DataFrame:
        table, column = name.split(".")
        value = (
            F.nullif(F.col(column), F.lit(0))
            if name in ZERO_AS_NULL_COLUMNS
            else F.col(column)
        )
        return getattr(sources, table).withColumns(
            {"reference_name": F.lit(name), "target": F.lit(target), "value": value}
        )

    join_keys = ["target", "value"]
    group_keys = ["reference_name", "company_id"]
    references = union_by_name(
        filter_by_tenants(read_key_values(name, target), settings).select(
            *group_keys, *join_keys
        )
        for target, names in FOREIGN_KEYS.items()
        for name in names
    )
    parent_keys = union_by_name(
        read_key_values(name, name).select(*join_keys, F.lit(True).alias("exists"))
        for name in FOREIGN_KEYS
    ).distinct()
    is_unset = F.col("value").isNull()
    is_orphan = ~is_unset & F.col("exists").isNull()
    return (
        references.groupBy(*group_keys, *join_keys)
        .count()
        .join(parent_keys, join_keys, "left")
        .groupBy(*group_keys)
        .agg(
            total("count").alias("row_count"),
            total("count", is_unset).alias("unset"),
            total("count", is_orphan).alias("orphans"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def find_torrents_without_sightings(
    sources: SourceTables, settings: Settings
) -> DataFrame:
    """Count matched torrents with no peer sighting in the same month, per title and UTC month.

    A sighting with a null hash could belong to any torrent in its group, so even one sets `surely_unsighted` to 0.
    """
    monthly_settings = settings.by_month().in_utc()
    group_keys = ["company_id", "title_id", "month"]
    torrents = filter_by_channels(
        sources.matched_videos.where(F.col("key_id").isNotNull()), sources.sites, [P2P]
    )

    def select_hashes(df: DataFrame, hash_column: str, is_match: bool) -> DataFrame:
        scoped_df = with_report_dates(
            df.where(F.col("title_id").isNotNull()), "created_at", monthly_settings
        )
        return scoped_df.select(
            *group_keys,
            F.lower(hash_column).alias("torrent"),
            F.lit(is_match).alias("is_match"),
        )

    by_hash = (
        union_by_name(
            [
                select_hashes(torrents, "key_id", True),
                select_hashes(sources.p2p_sightings, "protocol_hash", False),
            ]
        )
        .groupBy(*group_keys, "torrent")
        .agg(
            F.bool_or("is_match").alias("is_matched"),
            F.bool_and("is_match").alias("is_unsighted"),
        )
    )
    unsighted_count = F.count_if("is_unsighted")
    torrent_counts = by_hash.groupBy(*group_keys).agg(
        F.count_if("is_matched").alias("torrents"),
        unsighted_count.alias("unsighted"),
        F.when(F.bool_or(F.col("torrent").isNull()), 0)
        .otherwise(unsighted_count)
        .alias("surely_unsighted"),
    )
    return month_to_ym(torrent_counts.where(F.col("torrents") > 0))


def get_latest_job_runs(inbox: DataFrame, period: Period) -> DataFrame:
    """Return the latest logged run per job and day, flagged as `failed` if its error count or message shows errors."""
    log_entries = parse_tsv_records(
        filter_by_kind(inbox, "run_log"), "job_name", "ended_at", "errors", "message"
    )
    runs = (
        log_entries.where((F.col("job_name") != "") & ~F.col("errors").startswith("-"))
        .withColumns(
            {"ended_at": parse_time("ended_at"), "errors": parse_whole_number("errors")}
        )
        .where(F.col("errors").isNotNull() & period.holds_time(F.col("ended_at")))
        .select(
            "job_name",
            business_day("ended_at").alias("run_day"),
            "ended_at",
            "errors",
            "message",
        )
    )
    latest_runs = latest_per_key(
        runs,
        ["job_name", "run_day"],
        ["ended_at", "errors", "message"],
        runs=F.count("*"),
    )
    message = F.col("message")
    is_failed = (F.col("errors") > 0) | (
        F.lower(message).contains("error") & ~message.contains("ERRORS: 0")
    )
    return latest_runs.select(
        "job_name",
        "run_day",
        "runs",
        "ended_at",
        "errors",
        "message",
        is_failed.alias("failed"),
    )
