"""Backlog of infringing copies that are still online after a takedown notice, audited every Friday at 00:00 UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName
from noticemart.functions.dates import business_day, hours_between, interval
from noticemart.functions.domain import is_infringing, is_issued_notice
from noticemart.functions.numbers import sum_columns
from noticemart.operators.reshape import union_by_name
from noticemart.periods import Period
from noticemart.plans.scope import filter_by_tenants
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

MEASURES = ("open_matches", "views", "clip_seconds", "notices_sent")


def compute_weekly_backlog(sources: SourceTables, settings: Settings) -> DataFrame:
    """Compute the count, totals and maximum age of open matches per site and audit in the period, up to the run date.

    Each match or notice counts towards an interval of audit dates. Rows are pre-aggregated by interval before being
    exploded to one row per audit, so the fan-out is bounded by the number of dates rather than the input size.
    """
    period = settings.period.intersect(
        Period.days(settings.history_start, settings.as_of)
    )
    before_cutoff = Period(end=period.last_day)
    still_online = ~Period(end=period.start).holds_time(F.col("takeoff_time"))
    is_noticed = (
        is_infringing()
        & F.col("site_id").isNotNull()
        & before_cutoff.holds_time(F.col("first_send_notice_date"))
    )
    day_before_start = F.lit(period.start - timedelta(days=1))
    first_audit = _next_audit_date(
        F.greatest(business_day("first_send_notice_date"), day_before_start)
    )
    last_audit = F.date_sub(
        _next_audit_date(F.least(business_day("takeoff_time"), F.lit(period.last_day))),
        7,
    )
    matches = filter_by_tenants(sources.matched_videos, settings).where(
        is_noticed & still_online
    )
    match_intervals = matches.withColumns(
        {"match_id": F.col("id"), "first": first_audit, "last": last_audit}
    )
    backlog_intervals = match_intervals.where("first <= last")

    issued = filter_by_tenants(sources.notice_items, settings).where(
        is_issued_notice() & before_cutoff.holds_time(F.col("send_at"))
    )
    notices = issued.groupBy("company_id", "match_id", "notice_id").agg(
        F.min("send_at").alias("send_at")
    )
    interval_keys = ["company_id", "site_id", "first", "last"]
    measure_dfs = [
        backlog_intervals.select(
            *interval_keys,
            F.lit(1).alias("open_matches"),
            F.col("view_count").alias("views"),
            F.col("clip_duration").alias("clip_seconds"),
            F.col("first_send_notice_date").alias("oldest"),
        ),
        notices.join(backlog_intervals, ["company_id", "match_id"])
        .withColumn(
            "first", F.greatest("first", _next_audit_date(business_day("send_at")))
        )
        .select(*interval_keys, F.lit(1).alias("notices_sent")),
    ]
    aggregates = [*sum_columns(*MEASURES), F.min("oldest").alias("oldest")]
    age_days = F.floor(
        hours_between("oldest", F.col("audit_date").cast("timestamp_ntz")) / 24
    )
    return (
        union_by_name(measure_dfs)
        .where("first <= last")
        .groupBy(*interval_keys)
        .agg(*aggregates)
        .withColumn(
            "audit_date", F.explode(F.sequence("first", "last", interval(7, "day")))
        )
        .groupBy("company_id", "audit_date", "site_id")
        .agg(*aggregates)
        .withColumn("oldest_days", age_days.cast("int"))
        .drop("oldest")
    )


def _next_audit_date(day: ColumnOrName) -> Column:
    return F.next_day(day, "Friday")
