"""Stream and download estimates for infringing copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import month_index
from noticemart.functions.domain import (
    FILE_HOST,
    P2P,
    STREAMING_CHANNELS,
    UGC,
    estimate_file_host_downloads,
    estimate_peer_downloads,
)
from noticemart.functions.numbers import ESTIMATE_TYPE, total, sum_columns
from noticemart.functions.text import UNKNOWN
from noticemart.operators.ranking import top_k_with_totals
from noticemart.operators.reshape import align_measures, union_by_name
from noticemart.operators.spines import explode_month_windows
from noticemart.operators.windows import trailing_sum
from noticemart.periods import Period
from noticemart.plans.dimensions import filter_by_channels
from noticemart.plans.league import cubes
from noticemart.plans.league.years import MONTHS_PER_YEAR
from noticemart.plans.scope import scoped_daily_views, month_to_ym
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

TOP_N = 5


def build_consumption_detail(
    sources: SourceTables, peer_cube: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate estimated consumption and views reported by video sites per month, channel and title.

    Reads the delivered views instead of the hosted cube, which also contains notice-only rows.
    Views outside the hosting channels have a null `channel` and null measures, but ensure their month has a league table.
    """
    group_keys = ["company_id", "month", "channel", "title"]
    hosted = cubes.by_month(
        cubes.get_infringing_views(sources, settings.by_month(), anywhere=True)
    ).select(
        *group_keys,
        F.when(F.col("channel") == UGC, cubes.reported_views()).alias("reported_views"),
        F.when(
            F.col("channel").isNotNull(), cubes.estimated_consumption_expr(settings)
        ).alias("estimated"),
    )
    peer_downloads = cubes.by_month(peer_cube).withColumns(
        {"channel": F.lit(P2P), "estimated": estimate_peer_downloads("ips", settings)}
    )
    detail = align_measures(
        [hosted, peer_downloads.select(*group_keys, "estimated")], group_keys
    )
    return detail.withColumn("estimated", F.col("estimated").cast(ESTIMATE_TYPE))


def summarize_by_channel(detail: DataFrame) -> DataFrame:
    channel_detail = detail.where(F.col("channel").isNotNull())
    summary = channel_detail.groupBy("company_id", "month", "channel").agg(
        *sum_columns("reported_views", "estimated")
    )
    return month_to_ym(summary).withColumn(
        "estimated", F.col("estimated").cast(ESTIMATE_TYPE)
    )


def get_top_streamed_titles(
    detail: DataFrame, months: Period, window_end_months: Period
) -> DataFrame:
    """Return the top five titles for each of `months` and for each 12-month window ending in `window_end_months`.

    Titles are ranked by streams. Downloads are reported but do not qualify a title for the ranking.
    """
    windowed = union_by_name(
        explode_month_windows(detail, window_size, end_months).withColumn(
            "months", F.lit(window_size)
        )
        for window_size, end_months in (
            (1, months),
            (MONTHS_PER_YEAR, window_end_months),
        )
    )
    group_keys = ["company_id", "month", "months"]
    is_streamed = F.col("channel").isin(*STREAMING_CHANNELS)
    title_totals = windowed.groupBy(*group_keys, "title").agg(
        total("estimated", is_streamed).cast(ESTIMATE_TYPE).alias("streams"),
        total("estimated", ~is_streamed).cast(ESTIMATE_TYPE).alias("downloads"),
    )
    exclude_from_ranking = (F.col("title") == UNKNOWN) | (F.col("streams") <= 0)
    league = top_k_with_totals(
        title_totals,
        group_keys,
        ["title"],
        ["streams", "downloads"],
        TOP_N,
        exclude_from_ranking,
    )
    return month_to_ym(league).withColumn(
        "consumption", (F.col("streams") + F.col("downloads")).cast(ESTIMATE_TYPE)
    )


def aggregate_file_host_daily(sources: SourceTables, settings: Settings) -> DataFrame:
    """Sum estimated file host downloads per day, site and title id, including non-infringing copies."""
    views = scoped_daily_views(
        sources.daily_views.where(F.col("title_id").isNotNull()), settings
    )
    downloads = estimate_file_host_downloads(
        "report_day", "view_count", "estimated_viewcount", settings
    )
    return (
        filter_by_channels(views, sources.sites, [FILE_HOST])
        .groupBy("company_id", "report_day", "site_id", "title_id")
        .agg(total(downloads).cast(ESTIMATE_TYPE).alias("estimated"))
    )


def aggregate_file_host_monthly(
    daily_totals: DataFrame, settings: Settings
) -> DataFrame:
    """Roll daily downloads up to months, adding the estimate's `basis` and a trailing 12-month sum."""
    monthly_totals = (
        cubes.by_month(daily_totals)
        .groupBy("company_id", "month", "site_id", "title_id")
        .agg(*sum_columns("estimated"))
    )
    partition_keys = ["company_id", "site_id", "title_id"]
    trailing_year_sum = trailing_sum(
        "estimated",
        partition_keys,
        month_index("month"),
        MONTHS_PER_YEAR,
        with_current=True,
    )
    return month_to_ym(
        monthly_totals.select(
            "company_id",
            "month",
            "site_id",
            "title_id",
            F.when(F.col("month") < settings.estimate_cutover, "legacy")
            .otherwise("model")
            .alias("basis"),
            F.col("estimated").cast(ESTIMATE_TYPE),
            trailing_year_sum.cast(ESTIMATE_TYPE).alias("estimated_12m"),
        )
    )
