"""Cleaned dimension tables that dashboards join to.

Each has the `ENTRY_COLUMNS`. The site and title dimensions also pass through the source fields that dashboards use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import timestamp
from noticemart.functions.domain import site_channel, tier_code
from noticemart.functions.formats import BLANK
from noticemart.functions.text import (
    clean_domain,
    first_non_empty,
    normalize_name,
    title_case,
)
from noticemart.operators.reshape import union_by_name
from noticemart.runs import Mart, Run
from noticemart.sources.tables import SourceTables

ENTRY_COLUMNS = ("entry", "label", "category", "detail")
SITE_FIELDS = (
    "id",
    "website_name",
    "display_name",
    "map_name",
    "website_type",
    "country_name",
    "ranks",
)
TITLE_FIELDS = ("id", "company_id", "meta_title", "map_title", "priority_type")


def site_entries(sources: SourceTables) -> DataFrame:
    """Build the site dimension with each site's display name, channel and domain."""
    label = first_non_empty("display_name", F.lit(BLANK))
    return _entries(
        sources.sites,
        SITE_FIELDS,
        F.col("id"),
        label,
        site_channel(),
        clean_domain("website_domain"),
    )


def title_entries(sources: SourceTables) -> DataFrame:
    """Build the title dimension with each title's name, tier and type."""
    return _entries(
        sources.titles,
        TITLE_FIELDS,
        F.col("id"),
        F.col("meta_title"),
        tier_code(),
        F.col("meta_type"),
    )


def country_entries(sources: SourceTables) -> DataFrame:
    """Build the country dimension from the distinct site and peer countries, labelled in title case."""
    raw_names = sources.sites.select("country_name").unionByName(
        sources.p2p_sightings.select("country_name")
    )
    names = (
        raw_names.dropna()
        .select(normalize_name("country_name").alias("name"))
        .distinct()
    )
    return _entries(
        names, (), F.col("name"), title_case("name"), F.lit(None), F.lit(None)
    )


DIMENSIONS = {"site": site_entries, "title": title_entries, "country": country_entries}


def get_dimension_mart(name: str) -> Mart:
    return Mart(f"{name}_dimension")


def synchronize(run: Run) -> DataFrame:
    """Upsert every dimension with the run timestamp as `refreshed_at`, and return all stored entries."""
    for name, build_entries in DIMENSIONS.items():
        updates = build_entries(run.sources).withColumn(
            "refreshed_at", timestamp(run.settings.now)
        )
        run.table(get_dimension_mart(name)).upsert(updates, ["entry"])
    stored = {name: run.table(get_dimension_mart(name)).read() for name in DIMENSIONS}
    return union_by_name(
        df.select(F.lit(name).alias("dimension"), *ENTRY_COLUMNS)
        for name, df in stored.items()
    )


def _entries(
    df: DataFrame, passthrough_columns: tuple[str, ...], *exprs: Column
) -> DataFrame:
    return df.select(
        *(
            expr.cast("string").alias(name)
            for name, expr in zip(ENTRY_COLUMNS, exprs, strict=True)
        ),
        *passthrough_columns,
    )
