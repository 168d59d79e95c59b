"""Point-in-time monthly site metrics and manual host country overrides."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from noticemart.functions.dates import timestamp
from noticemart.functions.domain import is_infringing
from noticemart.functions.formats import BLANK
from noticemart.functions.text import display_case, normalize_name
from noticemart.operators.joins import broadcast_if_small
from noticemart.operators.merge import apply_overrides
from noticemart.plans.dimensions import select_site_columns
from noticemart.plans.scope import with_report_dates, month_to_ym
from noticemart.settings import Settings
from noticemart.sources.inbox import filter_by_kind, parse_tsv_records
from noticemart.sources.tables import SourceTables


def get_site_metrics_as_of(
    matches: DataFrame, build_time: datetime, settings: Settings
) -> DataFrame:
    """Count reported and removed infringements per site and notice month, as of `build_time`."""
    cutoff = timestamp(build_time)
    matches_as_of = matches.where(
        F.col("site_id").isNotNull() & (F.col("first_send_notice_date") < cutoff)
    )
    removed_count = F.count_if(F.col("takeoff_time") < cutoff).alias("removed")
    return month_to_ym(
        _group_by_site_and_month(matches_as_of, settings).agg(
            F.count("*").alias("reported"), removed_count
        )
    )


def apply_country_overrides(sources: SourceTables) -> DataFrame:
    """Return each `site_id` with its `source_country` and the `country` from the last override for its name, if any.

    Overrides are read from TSV files of website name and country, and are ordered by file path and line number.
    """
    records = parse_tsv_records(
        filter_by_kind(sources.inbox_files, "corrections"), "name", "country"
    )
    overrides = records.where((F.col("name") != "") & (F.col("country") != "")).select(
        normalize_name("name").alias("name"), "file_path", "line_no", "country"
    )
    sites = select_site_columns(
        sources.sites,
        name=normalize_name("website_name"),
        source_country=F.col("country_name"),
    )
    return apply_overrides(sites, overrides, "name", ["file_path", "line_no"]).drop(
        "name"
    )


def correct_league_countries(
    published: DataFrame, countries: DataFrame, spellings: Sequence[str] = ()
) -> DataFrame:
    """Update a site league's `host_country` from `apply_country_overrides`, flagging overridden rows as `corrected`.

    All countries are capitalized (first letter only), except those in `spellings`. The originally published country is
    preserved in `raw_host_country` and used as the input on reruns, so the operation is idempotent.
    """
    raw_country = F.coalesce(
        *(
            name
            for name in ("raw_host_country", "host_country")
            if name in published.columns
        )
    )
    case_exceptions = {spelling.lower().rstrip(" "): spelling for spelling in spellings}
    column_updates = {
        "host_country": display_case(
            F.coalesce("country", raw_country), case_exceptions
        ),
        "raw_host_country": raw_country,
        "corrected": F.col("country").isNotNull(),
    }
    joined = published.join(
        broadcast_if_small(countries.select("site_id", "country")), "site_id", "left"
    )
    return joined.withColumns(column_updates).select(
        *dict.fromkeys([*published.columns, *column_updates])
    )


def build_corrected_country_report(
    sources: SourceTables, settings: Settings
) -> DataFrame:
    """Count reported infringements per site and month, with the host country from `apply_country_overrides`."""
    reported_counts = _group_by_site_and_month(sources.matched_videos, settings).agg(
        F.count("*").alias("reported")
    )
    return (
        month_to_ym(reported_counts)
        .join(apply_country_overrides(sources), "site_id")
        .select(
            "company_id",
            "ym",
            "site_id",
            "reported",
            "source_country",
            F.coalesce("country", "source_country", F.lit(BLANK)).alias("host_country"),
            F.col("country").isNotNull().alias("corrected"),
        )
    )


def _group_by_site_and_month(matches: DataFrame, settings: Settings) -> GroupedData:
    noticed_matches = with_report_dates(
        matches.where(is_infringing()), "first_send_notice_date", settings.by_month()
    )
    return noticed_matches.groupBy("company_id", "month", "site_id")
