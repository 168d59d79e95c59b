"""Listings of the title catalogue and its tracking history."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.dates import business_day, trunc_to_week
from noticemart.functions.domain import ACTIVE, is_infringing, title_status
from noticemart.functions.formats import BLANK
from noticemart.functions.text import normalize_name_or_unknown
from noticemart.operators.joins import zero_fill
from noticemart.operators.reshape import aggregate_events
from noticemart.operators.spines import explode_months, explode_weeks
from noticemart.periods import Period, week_start
from noticemart.plans.dimensions import select_title_columns
from noticemart.plans.scope import with_report_dates, filter_by_tenants
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

TITLE_WEEK_KEYS = ("company_id", "week_start", "title_id")
_REVISION_FIELDS = (
    "priority_type",
    "tracking_setting_id",
    "is_valid",
    "start_at",
    "stop_at",
)


def build_tracking_snapshots(titles: DataFrame, period: Period) -> DataFrame:
    """Aggregate the catalogue by name, tier and tracking state at each month start (`as_of`) in the period.

    `days_tracked` runs from the earliest start to the latest stop; a null stop defaults to `as_of`.
    """
    normalized = titles.withColumns(
        {
            "meta_type": normalize_name_or_unknown("meta_type"),
            "title": normalize_name_or_unknown("meta_title"),
            "tier": normalize_name_or_unknown("priority_type"),
            "released": F.coalesce(F.col("release_date").cast("string"), F.lit(BLANK)),
        }
    )
    status = title_status(F.col("as_of").cast("timestamp_ntz")).alias("status")
    days_tracked = F.datediff(
        F.max(F.coalesce(business_day("stop_at"), "as_of")),
        F.min(business_day("start_at")),
    )
    return (
        explode_months(normalized, period, "as_of")
        .groupBy(
            "company_id", "as_of", "meta_type", "title", "tier", status, "released"
        )
        .agg(F.count("*").alias("title_count"), days_tracked.alias("days_tracked"))
    )


def list_new_title_media(titles: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per title and media instance, with the UTC week in which the title was added."""
    new_titles = with_report_dates(
        titles, "created_at", settings.in_utc().during(settings.period.whole_weeks())
    )
    instances = new_titles.select(
        "*", F.posexplode("instances").alias("position", "instance")
    )
    return instances.where(F.col("instance").isNotNull()).select(
        F.col("id").alias("title_id"),
        (F.col("position") + 1).alias("instance_no"),
        trunc_to_week("report_day").alias("week_start"),
        "meta_duration",
        "instance.instance_duration",
        F.col("instance.created_at").alias("instance_created_at"),
    )


def build_series_audit(sources: SourceTables, settings: Settings) -> DataFrame:
    """List the series that were active at the end of each week in the period, or were added or changed that week.

    A title's tier is unknown before its first revision, so `tier` and `tier_changed` are null. The three counts are
    the infringements found, first noticed and removed in the UTC week.
    """
    period = settings.period
    week = F.col("week_start")
    title_window = Window.partitionBy("title_id").orderBy(week)
    created_week = trunc_to_week(business_day("created_at"))
    audit_rows = (
        _get_weekly_states(sources, settings.during(period.with_days_before(7)))
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(title_window)
                for name in ("status", "tier")
            }
        )
        .where(period.holds_day(week) & ~null_as_false(created_week > week))
        .withColumn("is_new", null_as_false(created_week == week))
        .select(
            *TITLE_WEEK_KEYS,
            "title",
            "previous_status",
            "status",
            "previous_tier",
            "tier",
            "is_new",
        )
        .withColumn("status_changed", F.col("status") != F.col("previous_status"))
        .withColumn("tier_changed", F.col("tier") != F.col("previous_tier"))
        .where(
            (F.col("status") == ACTIVE)
            | F.col("is_new")
            | F.col("status_changed")
            | F.col("tier_changed")
        )
    )
    time_columns = {
        "found": "created_at",
        "noticed": "first_send_notice_date",
        "removed": "takeoff_time",
    }
    events = [
        (trunc_to_week(business_day(column)), {name: F.lit(1)})
        for name, column in time_columns.items()
    ]
    in_period = reduce(
        or_, (period.holds_time(F.col(column)) for column in time_columns.values())
    )
    infringing = filter_by_tenants(sources.matched_videos, settings).where(
        is_infringing() & in_period
    )
    return zero_fill(
        audit_rows,
        aggregate_events(infringing, ["company_id", "title_id"], "week_start", events),
        TITLE_WEEK_KEYS,
    )


def _get_weekly_states(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return each series' `status` and `tier` at the end of each week, based on its latest timestamped revision.

    Ties are broken by the highest `id`. Before the first revision, status comes from the catalogue's tracking period.
    """
    period = settings.period
    state = F.struct(*_REVISION_FIELDS)
    first_week = F.lit(week_start(period.start + timedelta(days=6)))
    revision_week = F.greatest(
        trunc_to_week(business_day("changed_at")), first_week
    ).alias("week_start")
    revisions = sources.title_history.where(
        Period(end=period.end).holds_time(F.col("changed_at"))
    )
    latest_revisions = revisions.groupBy("title_id", revision_week).agg(
        F.max_by(state, F.struct("changed_at", "id")).alias("saved")
    )
    series = filter_by_tenants(sources.titles, settings).where(
        F.lower("meta_type") == "tv"
    )
    catalogue = select_title_columns(
        series, "company_id", "created_at", title=F.col("meta_title"), present=state
    )
    return (
        explode_weeks(catalogue, period)
        .join(latest_revisions, ["title_id", "week_start"], "left")
        .withColumn(
            "saved",
            F.last("saved", True).over(
                Window.partitionBy("title_id").orderBy("week_start")
            ),
        )
        .withColumns(
            {name: F.coalesce("saved", "present")[name] for name in _REVISION_FIELDS}
        )
        .withColumn(
            "status", title_status(F.date_add("week_start", 7).cast("timestamp_ntz"))
        )
        .withColumn(
            "tier",
            F.when(
                F.col("saved").isNotNull(), normalize_name_or_unknown("priority_type")
            ),
        )
    )
