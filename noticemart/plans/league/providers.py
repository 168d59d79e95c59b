"""Peer-to-peer league tables for countries, providers and alert-scheme brands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.domain import alert_scheme_brand, estimate_peer_downloads
from noticemart.functions.formats import BLANK
from noticemart.functions.numbers import sum_columns
from noticemart.operators.ranking import top_k_with_totals
from noticemart.operators.reshape import align_measures
from noticemart.periods import Period
from noticemart.plans.league import cubes
from noticemart.plans.league.years import (
    reconcile_to_monthly_totals,
    sum_trailing_years,
)
from noticemart.plans.scope import month_to_ym, with_month
from noticemart.settings import Settings

TOP_N = 10
TOTAL_ROW_RANK = TOP_N + 2
PANEL_MONTH_KEYS = ("company_id", "month", "panel")


def build_panel_detail(peers: DataFrame, settings: Settings) -> DataFrame:
    """Count noticed peers per month and panel entry, from the peer cube or individual sightings. The panels are:

    - country: all peers, by country;
    - abroad and home: providers outside the alert scheme, by name and country;
    - brand: domestic providers in the alert scheme, by brand.
    """
    provider_counts = (
        cubes.by_month(peers)
        .groupBy("company_id", "month", "isp", "country", "is_home")
        .agg(*sum_columns("ips"))
    )
    brand = alert_scheme_brand("isp", settings)
    is_domestic = F.col("is_home")

    def build_entry(panel: Column, label: Column, country: Column) -> Column:
        return F.struct(
            panel.alias("panel"), label.alias("label"), country.alias("country")
        )

    country_entry = build_entry(F.lit("country"), F.col("country"), F.lit(BLANK))
    isp_entry = build_entry(
        F.when(is_domestic, "home").otherwise("abroad"), F.col("isp"), F.col("country")
    )
    isp_or_brand_entry = F.when(brand.isNull(), isp_entry).when(
        is_domestic, build_entry(F.lit("brand"), brand, F.lit(BLANK))
    )
    entries = provider_counts.select(
        "company_id",
        "month",
        "ips",
        F.inline(F.array_compact(F.array(country_entry, isp_or_brand_entry))),
    )
    return entries.groupBy(*PANEL_MONTH_KEYS, "label", "country").agg(
        *sum_columns("ips")
    )


def monthly_league(detail: DataFrame, settings: Settings) -> DataFrame:
    return _format_league(_rank_panel_entries(detail), settings)


def build_yearly_league(
    detail: DataFrame, monthly: DataFrame, settings: Settings, end_months: Period
) -> DataFrame:
    """Re-rank all panel entries over trailing 12-month windows, taking Total from the `monthly` leagues."""
    league = _rank_panel_entries(
        sum_trailing_years(
            detail, [*PANEL_MONTH_KEYS, "label", "country"], ["ips"], end_months
        )
    )
    return _format_league(
        reconcile_to_monthly_totals(
            league,
            _get_total_rows(monthly),
            PANEL_MONTH_KEYS,
            ["ips"],
            TOP_N,
            end_months,
        ),
        settings,
    )


def find_stale_totals(detail: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return months and panels whose published Total differs from the peer count, e.g. due to late-arriving data."""
    current_counts = detail.select(*PANEL_MONTH_KEYS, F.col("ips").alias("counted"))
    published_totals = _get_total_rows(monthly).select(
        *PANEL_MONTH_KEYS, F.col("ips").alias("published")
    )
    return month_to_ym(
        align_measures([current_counts, published_totals], PANEL_MONTH_KEYS).where(
            F.col("counted") != F.col("published")
        )
    )


def _rank_panel_entries(detail: DataFrame) -> DataFrame:
    return top_k_with_totals(
        detail, PANEL_MONTH_KEYS, ["label", "country"], ["ips"], TOP_N
    )


def _get_total_rows(monthly: DataFrame) -> DataFrame:
    return with_month(monthly.where(F.col("place") == TOTAL_ROW_RANK))


def _format_league(league: DataFrame, settings: Settings) -> DataFrame:
    """Format the league for output. The brand panel's empty Other row is dropped, as all brands fit in the top N."""
    is_empty_brand_other = (
        (F.col("panel") == "brand")
        & (F.col("place") == TOP_N + 1)
        & (F.col("ips") == 0)
    )
    report_rows = league.where(~is_empty_brand_other).fillna({"country": BLANK})
    return month_to_ym(report_rows).withColumn(
        "downloads", estimate_peer_downloads("ips", settings).cast("double")
    )
