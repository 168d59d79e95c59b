"""Join site, title and traffic rank dimensions to fact tables.

Derived columns are computed on the dimension before the join to avoid evaluating them for every fact row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import trunc_to_month
from noticemart.functions.domain import site_channel
from noticemart.operators.joins import filter_latest_snapshot, broadcast_if_small
from noticemart.operators.windows import latest_per_key


def select_site_columns(
    sites: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Select `site_id`, the given site columns, and each `derived` expression aliased to its keyword."""
    return sites.select(
        F.col("id").alias("site_id"),
        *columns,
        *(expr.alias(name) for name, expr in derived.items()),
    )


def select_title_columns(
    titles: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Select `title_id`, the given title columns, and each `derived` expression aliased to its keyword."""
    return titles.select(
        F.col("id").alias("title_id"),
        *columns,
        *(expr.alias(name) for name, expr in derived.items()),
    )


def with_site(
    facts: DataFrame,
    sites: DataFrame,
    *columns: str,
    how: str = "inner",
    **derived: Column,
) -> DataFrame:
    """Join site columns to the facts. The default inner join drops facts with no matching site."""
    return facts.join(
        broadcast_if_small(select_site_columns(sites, *columns, **derived)),
        "site_id",
        how,
    )


def filter_by_channels(
    facts: DataFrame,
    sites: DataFrame,
    channels: Sequence[str],
    *columns: str,
    **derived: Column,
) -> DataFrame:
    """Filter facts to sites in the given channels and add the `channel` column."""
    return with_site(
        facts,
        sites.where(site_channel().isin(*channels)),
        *columns,
        channel=site_channel(),
        **derived,
    )


def with_title(
    facts: DataFrame,
    titles: DataFrame,
    *columns: str,
    how: str = "inner",
    **derived: Column,
) -> DataFrame:
    """Join title columns to the facts, regardless of tenant. The default inner join drops facts with no matching title."""
    return facts.join(
        broadcast_if_small(select_title_columns(titles, *columns, **derived)),
        "title_id",
        how,
    )


def with_tenant_title(
    facts: DataFrame, titles: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Join title columns to the facts, keeping only facts whose title belongs to the same tenant."""
    tenant_titles = select_title_columns(titles, "company_id", *columns, **derived)
    return facts.join(broadcast_if_small(tenant_titles), ["company_id", "title_id"])


def filter_by_tracking_list(titles: DataFrame, name: str) -> DataFrame:
    return titles.where(F.array_contains("tracking_lists", name))


def get_latest_ranks(sites: DataFrame) -> DataFrame:
    """Return each site's `site_rank` and `top_country` from the latest snapshot, with the snapshot's `create_date`."""
    return _get_latest_snapshot_ranks(sites, per=[]).drop("month")


def get_month_end_ranks(sites: DataFrame) -> DataFrame:
    """Return each site's `site_rank` and `top_country` from the last snapshot of each `month`."""
    return _get_latest_snapshot_ranks(sites, per=["month"]).drop("create_date")


def _get_latest_snapshot_ranks(sites: DataFrame, per: list[str]) -> DataFrame:
    """Return the latest snapshot's ranks for each `per` group, deduplicated to each site's last array entry."""
    entries = (
        sites.select(
            F.col("id").alias("site_id"),
            F.posexplode("ranks").alias("position", "entry"),
        )
        .select("site_id", "position", "entry.*")
        .withColumn("month", trunc_to_month("create_date"))
    )
    return latest_per_key(
        filter_latest_snapshot(entries, "create_date", per),
        ["site_id", *per],
        ["position"],
    ).drop("position")
