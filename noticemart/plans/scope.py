"""Helpers for filtering facts to a run's tenants and period and adding report date columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import (
    business_day,
    parse_year_month,
    format_year_month,
    trunc_to_month,
)
from noticemart.settings import Settings


def build_tenant_filter(settings: Settings) -> Column | None:
    """Return the filter condition for the run's tenants, or None if the run covers all tenants."""
    return (
        None
        if settings.tenants is None
        else F.col("company_id").isin(list(settings.tenants))
    )


def filter_by_tenants(df: DataFrame, settings: Settings) -> DataFrame:
    return df if settings.tenants is None else df.where(build_tenant_filter(settings))


def with_report_dates(
    facts_df: DataFrame, timestamp_col: str, settings: Settings
) -> DataFrame:
    """Filter facts to the run's scope and derive the business `report_day` and `month` from `timestamp_col`.

    Rows with a null timestamp are dropped.
    """
    day = business_day(timestamp_col, settings.hour_offset)
    in_period = settings.period.holds_time(F.col(timestamp_col), settings.hour_offset)
    return (
        filter_by_tenants(facts_df, settings)
        .where(in_period)
        .withColumns({"report_day": day, "month": trunc_to_month(day)})
    )


def scoped_daily_views(daily_views_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter daily views to the run's scope and add `report_day` and `month`. The source already uses business days."""
    day = F.col("report_at")
    in_period = settings.period.holds_day(day)
    return (
        filter_by_tenants(daily_views_df, settings)
        .where(in_period)
        .withColumns({"report_day": day, "month": trunc_to_month(day)})
    )


def tenants(titles_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the `company_id` of each of the run's tenants. A company is a tenant if it has a title."""
    return filter_by_tenants(titles_df, settings).select("company_id").distinct()


def expand_per_tenant(
    dimension_df: DataFrame, titles_df: DataFrame, settings: Settings
) -> DataFrame:
    """Replicate each dimension row per tenant, for reports that include tenants with no activity."""
    company_ids = (
        filter_by_tenants(titles_df, settings).agg(F.collect_set("company_id")).scalar()
    )
    return dimension_df.withColumn("company_id", company_ids).withColumn(
        "company_id", F.explode("company_id")
    )


def month_to_ym(df: DataFrame) -> DataFrame:
    """Replace the `month` date column with the `ym` string column used in published reports."""
    return df.select(
        *(
            format_year_month("month").alias("ym") if name == "month" else name
            for name in df.columns
        )
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add a `month` date column parsed from `ym`."""
    return df.withColumn("month", parse_year_month("ym"))
