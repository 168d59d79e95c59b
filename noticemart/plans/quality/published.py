"""Checks of the monthly reports as they were published, which notice a close that never ran."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noticemart.functions.dates import month_index
from noticemart.functions.domain import (
    HOSTING_CHANNELS,
    LINKING_SITE,
    P2P,
    SEARCH_ENGINE,
)
from noticemart.functions.numbers import ESTIMATE_TYPE, total, widen_integer
from noticemart.operators.joins import zero_fill
from noticemart.operators.reshape import empty_dataframe, union_by_name
from noticemart.operators.spines import explode_months
from noticemart.operators.windows import trailing_sum
from noticemart.plans.league import consumption, marts, sites, titles
from noticemart.plans.quality.volumes import (
    BASELINE_MONTHS,
    MONTHLY_FLOOR,
    level_percent,
)
from noticemart.plans.scope import month_to_ym, tenants, with_month
from noticemart.runs import Mart, Run

SERIES_KEYS = ("company_id", "report", "segment")
ALL_SEGMENTS = "all"
# Volumes have eight decimal places; times this, they are whole numbers and can be compared exactly.
_SCALE_FACTOR = 10**8


@dataclass(frozen=True)
class MonitoredReport:
    """The stored `rows` of a report, the `segment` each belongs to, and what each adds to that segment's `volume`."""

    mart: Mart
    volume: Column
    rows: Column
    segment: Column
    segments: Sequence[str] = (ALL_SEGMENTS,)


def get_monitored_reports() -> dict[str, MonitoredReport]:
    def on_total(measure: str, places: int) -> Column:
        return F.when(F.col("place") == places + 2, F.col(measure))

    all_rows = F.lit(True)
    whole = F.lit(ALL_SEGMENTS)
    is_torrent = marts.is_torrent_channel()
    site_total = on_total("infringing", sites.PLACES)
    title_total = on_total("infringing", titles.PLACES)
    channels = (*HOSTING_CHANNELS, LINKING_SITE, SEARCH_ENGINE)
    title_segment = F.when(
        F.col("segment").isin(*HOSTING_CHANNELS), F.col("segment")
    ).otherwise(P2P)
    consumed = on_total("consumption", consumption.TOP_N)
    return {
        "site_league_monthly": MonitoredReport(
            marts.SITE_LEAGUE, site_total, ~is_torrent, F.col("channel"), channels
        ),
        "title_league_monthly": MonitoredReport(
            marts.TITLE_LEAGUE,
            title_total,
            all_rows,
            title_segment,
            (*HOSTING_CHANNELS, P2P),
        ),
        "torrent_hosts_monthly": MonitoredReport(
            marts.SITE_LEAGUE, site_total, is_torrent, whole
        ),
        "top_consumption": MonitoredReport(
            marts.TOP_CONSUMPTION, consumed, F.col("months") == 1, whole
        ),
        "isp_league_monthly": MonitoredReport(
            marts.PROVIDER_LEAGUE, F.col("ips"), all_rows, whole
        ),
        "estimated_summary_monthly": MonitoredReport(
            marts.SUMMARY, F.col("estimated"), all_rows, whole
        ),
    }


def check_published_reports(run: Run) -> DataFrame:
    """Check for every tenant, report, segment and closed month that rows exist, are not all zero and have not dropped.

    A table that was never published has no rows. `healthy` is the verdict over all checks of a tenant's month.
    """
    reports = get_monitored_reports()
    months = run.settings.closed_months(BASELINE_MONTHS)
    with_baseline = run.during(months.with_months_before(BASELINE_MONTHS))
    key = [*SERIES_KEYS, "month"]
    nothing = StructType.fromDDL(
        f"company_id bigint, report string, segment string, month date, volume {ESTIMATE_TYPE}"
    )
    stored = (
        with_month(with_baseline.read(report.mart).where(report.rows))
        .withColumns(
            {
                "report": F.lit(name),
                "segment": report.segment,
                "volume": report.volume.cast(ESTIMATE_TYPE),
            }
        )
        .select(*key, "volume")
        for name, report in reports.items()
        if run.table(report.mart).exists()
    )
    by_month = union_by_name([empty_dataframe(run.spark, nothing), *stored]).groupBy(
        *key
    )
    measured = by_month.agg(
        F.count("*").alias("row_count"),
        total("volume").cast(ESTIMATE_TYPE).alias("volume"),
    )

    pairs = [
        F.struct(F.lit(name), F.lit(segment))
        for name, report in reports.items()
        for segment in report.segments
    ]
    series = (
        tenants(run.sources.titles, run.settings)
        .select("company_id", F.inline(F.array(*pairs)))
        .toDF(*SERIES_KEYS)
    )
    baseline = trailing_sum(
        "volume", SERIES_KEYS, month_index("month"), BASELINE_MONTHS
    ).cast(ESTIMATE_TYPE)
    level = level_percent(
        widen_integer(F.col("volume") * _SCALE_FACTOR) * BASELINE_MONTHS,
        F.col("baseline") * _SCALE_FACTOR,
    )
    all_pass = F.col("has_rows") & F.col("not_zero") & F.col("no_drop")
    return month_to_ym(
        zero_fill(explode_months(series, with_baseline.settings.period), measured, key)
        .withColumn("baseline", baseline)
        .where(months.holds_day(F.col("month")))
        .withColumn("level_percent", level)
        .withColumn("has_rows", F.col("row_count") > 0)
        .withColumn("not_zero", F.round("volume") != 0)
        .withColumn("no_drop", F.col("level_percent") >= MONTHLY_FLOOR)
        .withColumn(
            "healthy",
            F.bool_and(all_pass).over(Window.partitionBy("company_id", "month")),
        )
    )
