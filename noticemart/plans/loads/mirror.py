"""Incremental sync of the match table mirror using high-water marks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.operators.joins import broadcast_if_small
from noticemart.operators.merge import filter_after_watermarks
from noticemart.operators.reshape import union_by_name
from noticemart.operators.windows import latest_per_key
from noticemart.periods import Period
from noticemart.runs import Mart
from noticemart.session import materialize
from noticemart.sources.marts import StoredTable

MIRROR = Mart("match_mirror", "created_at")
STATE_FIELDS = (
    "company_id",
    "title_id",
    "site_id",
    "hide_flag",
    "view_count",
    "count_send_notice",
    "first_send_notice_date",
    "takeoff_time",
    "created_at",
    "updated_at",
)
# The two extra columns give the mirror every match field that the daily dashboard needs.
MIRROR_FIELDS = (*STATE_FIELDS, "file_id", "clip_duration")

# Sort key for the extracted states of a match; the state that sorts highest is the latest.
STATE_ORDER = ("updated_at", "file_path", "line_no")


def get_latest_states(extract_rows: DataFrame) -> DataFrame:
    """Return the latest extracted state of each match, projected to the mirror's schema."""
    states = extract_rows.select("id", *MIRROR_FIELDS, "file_path", "line_no")
    return latest_per_key(states, ["id"], STATE_ORDER).drop("file_path", "line_no")


def compute_pending_changes(
    existing: DataFrame, matches: DataFrame, since: date
) -> DataFrame:
    """Return each changed id with its `action` ("inserted", "updated" or "deleted"), `new` row and `stored_at` date.

    Live matches created on or after `since` are picked up if they were created or updated after their tenant's
    corresponding watermark. A mirrored match is deleted once it is missing from both the live and archive stores.
    Only key columns are shuffled for existing rows and unchanged matches.
    """
    watermarks = existing.groupBy("company_id").agg(
        *(F.max(name).alias(name) for name in ("created_at", "updated_at"))
    )
    live = matches.where(
        ~F.col("is_archived") & Period(since).holds_time(F.col("created_at"))
    )
    upserts = filter_after_watermarks(live, watermarks, "company_id").select(
        "id", F.struct(*MIRROR_FIELDS).alias("new")
    )
    mirror_keys = existing.select(
        "id",
        "company_id",
        F.col("created_at").alias("stored_at"),
        F.lit(True).alias("is_stored"),
    )
    source_keys = matches.select("id", F.col("company_id").alias("holder"))
    action = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(F.col("new").isNotNull(), "updated")
        .when(~F.col("holder").eqNullSafe(F.col("company_id")), "deleted")
    )
    joined = mirror_keys.join(source_keys, "id", "left").join(upserts, "id", "full")
    return joined.select("id", action.alias("action"), "stored_at", "new").where(
        F.col("action").isNotNull()
    )


def synchronize(
    mirror: StoredTable, extract_rows: DataFrame, matches: DataFrame, since: date
) -> DataFrame:
    """Merge the pending changes in one step, rewriting only the old and new partitions of changed matches.

    If the mirror does not exist, it is bootstrapped from `extract_rows`. Returns every existing or changed match with
    its `action`, which is "kept" for unchanged rows.
    """
    if not mirror.exists():
        mirror.overwrite(get_latest_states(extract_rows))
    existing = mirror.read()
    changes = materialize(compute_pending_changes(existing, matches, since))
    upserts = changes.where(F.col("action") != "deleted").select(
        "id", "action", "new.*"
    )
    actions = broadcast_if_small(changes.select("id", "action"))
    affected_dates = upserts.select("created_at").union(
        changes.where(F.col("action") != "inserted").select("stored_at")
    )
    mirror.rewrite(
        affected_dates,
        lambda df: union_by_name(
            [df.join(actions, "id", "left_anti"), upserts.drop("action")]
        ),
    )
    kept_or_deleted = (
        existing.join(actions, "id", "left")
        .fillna({"action": "kept"})
        .where(F.col("action") != "updated")
    )
    return union_by_name([upserts, kept_or_deleted]).select(
        "id", "action", *STATE_FIELDS
    )
