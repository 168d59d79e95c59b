"""Cohort reports comparing enforced and monitor-only matches by UTC month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.domain import (
    FILE_HOST,
    HOSTING_CHANNELS,
    UGC,
    is_infringing,
    is_monitored,
    is_removed,
    normalized_title_name,
    site_alias,
)
from noticemart.functions.formats import BLANK
from noticemart.functions.numbers import sum_columns
from noticemart.functions.text import (
    display_case,
    normalize_name,
    normalize_name_or_unknown,
)
from noticemart.operators.joins import zero_fill
from noticemart.operators.ranking import top_k_with_totals
from noticemart.operators.reshape import union_by_name
from noticemart.operators.spines import explode_months, explode_values
from noticemart.plans.dimensions import filter_by_channels, with_tenant_title, with_site
from noticemart.plans.scope import with_report_dates, month_to_ym, filter_by_tenants
from noticemart.plans.units import is_not_on_file_host, with_units
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

TOP_K = 10
COHORT_MONTH_KEYS = ("company_id", "month", "cohort", "channel")
MEASURES = ("matched", "removed", "views", "size")
COHORT_CHANNELS = {"infringing": (UGC, FILE_HOST), "monitored": HOSTING_CHANNELS}

# Site and country display names that override the default of capitalizing only the first letter.
DISPLAY_NAME_OVERRIDES = {
    "qq": "QQ",
    "pptv": "PPTV",
    "vk": "VK",
    "us": "US",
    "uk": "UK",
    "korea, republic of": "Korea",
}


def build_site_ranking(sources: SourceTables, settings: Settings) -> DataFrame:
    """Rank the top ten sites by matched copies per cohort and channel, merging sites with the same name and country."""
    by_site_id = (
        _get_cohort_matches(sources, settings)
        .groupBy(*COHORT_MONTH_KEYS, "site_id")
        .agg(*sum_columns(*MEASURES))
    )
    enriched = with_site(
        by_site_id,
        sources.sites,
        site=normalize_name(site_alias()),
        country=normalize_name_or_unknown("country_name"),
    )
    by_site_name = enriched.groupBy(*COHORT_MONTH_KEYS, "site", "country").agg(
        *sum_columns(*MEASURES)
    )
    ranking = top_k_with_totals(
        by_site_name, COHORT_MONTH_KEYS, ["site", "country"], MEASURES, TOP_K
    )
    return month_to_ym(ranking).fillna({"country": BLANK})


def with_display_names(ranking: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    return ranking.withColumns(
        {f"{name}_label": display_case(name, overrides) for name in ("site", "country")}
    )


def build_title_report(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate measures by tenant, title name, closed month, cohort and channel, zero-filling missing combinations."""
    months = settings.closed_months()
    matches = with_tenant_title(
        _get_cohort_matches(sources, settings.during(months)),
        sources.titles,
        title=normalized_title_name(),
    )
    by_title = matches.groupBy(*COHORT_MONTH_KEYS, "title").agg(*sum_columns(*MEASURES))
    title_names = (
        filter_by_tenants(sources.titles, settings)
        .select("company_id", normalized_title_name().alias("title"))
        .distinct()
    )
    spine = union_by_name(
        explode_values(
            title_names.withColumn("cohort", F.lit(cohort)), "channel", channels
        )
        for cohort, channels in COHORT_CHANNELS.items()
    )
    return month_to_ym(
        zero_fill(
            explode_months(spine, months), by_title, [*COHORT_MONTH_KEYS, "title"]
        )
    )


def _get_cohort_matches(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return infringing matches dated by first notice and monitored matches dated by discovery, with their measures.

    File hosts are counted per file, using file-level removals and byte sizes, and have no view counts.
    """

    def build_cohort(name: str, matches: DataFrame, timestamp_col: str) -> DataFrame:
        cohort_matches = with_report_dates(
            matches, timestamp_col, settings.by_month().in_utc()
        ).withColumn("cohort", F.lit(name))
        return filter_by_channels(cohort_matches, sources.sites, COHORT_CHANNELS[name])

    cohorts = [
        build_cohort(
            "infringing",
            sources.matched_videos.where(is_infringing()),
            "first_send_notice_date",
        ),
        build_cohort(
            "monitored", sources.matched_videos.where(is_monitored()), "created_at"
        ),
    ]
    is_match_level = F.col("is_whole")
    return with_units(
        union_by_name(cohorts), sources.file_items, is_not_on_file_host()
    ).withColumns(
        {
            "matched": F.col("units"),
            "removed": F.when(is_match_level, is_removed().cast("bigint")).otherwise(
                F.col("removed_files")
            ),
            "views": F.when(is_match_level, F.col("view_count")),
            "size": F.when(is_match_level, F.col("clip_duration")).otherwise(
                F.col("file_bytes")
            ),
        }
    )
