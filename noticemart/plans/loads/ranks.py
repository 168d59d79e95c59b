"""Parse traffic ranks from stored HTML pages and backfill the rank history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import is_month_end
from noticemart.functions.numbers import null_as_zero
from noticemart.functions.text import (
    UNKNOWN,
    first_non_empty,
    short_domain,
    text_between,
    title_case,
)
from noticemart.operators.joins import restrict_to
from noticemart.operators.spines import explode_days
from noticemart.periods import Period
from noticemart.plans.dimensions import get_latest_ranks
from noticemart.sources.tables import SourceTables

# Start and end delimiters of each field on a rank page.
DOMAIN_MARKERS = ("<h1>", "</h1>")
RANK_MARKERS = ('<strong class="rank">', "</strong>")
TOP_COUNTRY_MARKERS = ('{title:"', ":")
HOST_COUNTRY_MARKERS = ('<span class="host">', "</span>")


def parse_rank_pages(pages: DataFrame) -> DataFrame:
    """Extract the first occurrence of the domain, rank, top audience country and host country from each page."""
    rank_digits = F.regexp_replace(text_between("body", *RANK_MARKERS), "[^0-9]", "")
    top_country = title_case(
        F.replace(text_between("body", *TOP_COUNTRY_MARKERS), F.lit("'"))
    )
    return pages.withColumn(
        "domain", F.lower(F.trim(text_between("body", *DOMAIN_MARKERS)))
    ).select(
        "file_path",
        "file_day",
        "domain",
        short_domain("domain").alias("short_domain"),
        null_as_zero(rank_digits.try_cast("bigint")).alias("site_rank"),
        F.coalesce(top_country, F.lit(UNKNOWN)).alias("top_country"),
        F.coalesce(
            F.trim(text_between("body", *HOST_COUNTRY_MARKERS)), F.lit("")
        ).alias("host_country"),
        is_month_end("file_day").alias("is_month_end"),
    )


def expand_latest_ranks_by_day(sources: SourceTables, period: Period) -> DataFrame:
    """Expand the latest snapshot of every site that has a match to one row per day in `period`."""
    ranks = restrict_to(
        get_latest_ranks(sources.sites), sources.matched_videos, ["site_id"]
    )
    return explode_days(ranks, period).select(
        "site_id",
        "report_day",
        F.col("create_date").alias("snapshot_date"),
        null_as_zero("site_rank").alias("site_rank"),
        first_non_empty("top_country", F.lit(UNKNOWN)).alias("top_country"),
    )
