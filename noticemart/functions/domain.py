"""Copyright enforcement business rules, as expressions over the source tables' column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName, to_column, null_as_false
from noticemart.functions.dates import interval, minutes_between
from noticemart.functions.numbers import ESTIMATE_TYPE
from noticemart.functions.text import (
    UNKNOWN,
    first_matching_label,
    first_non_empty,
    normalize_name,
    normalize_name_or_unknown,
    map_lookup,
)
from noticemart.settings import Settings

# Values of hide_flag: confirmed infringements, and copies that are only monitored.
INFRINGING_FLAG = 2
MONITORED_FLAGS = (23, 63)

# Channels (lowercased website_type values).
UGC = "ugc"
HYBRID = "hybrid"
FILE_HOST = "cyberlocker"
P2P = "p2p"
LINKING_SITE = "linkingsite"
SEARCH_ENGINE = "searchengine"
STREAMING_CHANNELS = (UGC, HYBRID)
HOSTING_CHANNELS = (UGC, HYBRID, FILE_HOST)

# Dashboard codes for the priority tiers.
TIER_CODES = {"tier 1": "tier1", "tier 2": "tier2", "tier 3": "tier3"}

# Notice statuses that count as issued.
ISSUED_NOTICE_STATES = ("sent", "saved", "removed", "submitted")

ACTIVE = "Active"


def is_infringing() -> Column:
    return F.col("hide_flag") == INFRINGING_FLAG


def is_monitored() -> Column:
    return F.col("hide_flag").isin(*MONITORED_FLAGS)


def is_noticed() -> Column:
    return F.col("count_send_notice") > 0


def is_enforced() -> Column:
    """Return whether a match is infringing and at least one notice has been sent."""
    return is_infringing() & is_noticed()


def is_issued_notice() -> Column:
    return F.lower("notice_status").isin(*ISSUED_NOTICE_STATES)


def is_removed() -> Column:
    return F.col("takeoff_time").isNotNull()


def is_removed_after_notice() -> Column:
    return is_noticed() & (F.col("first_send_notice_date") < F.col("takeoff_time"))


def is_single_file() -> Column:
    return F.col("file_id") == 0


def is_not_whitelisted() -> Column:
    return F.col("is_poster_whitelist_filtered") == "false"


def minutes_to_removal() -> Column:
    return minutes_between("first_send_notice_date", "takeoff_time")


def match_status() -> Column:
    """Return a match's takedown status, or an empty string if none applies."""
    is_queued = F.col("is_in_takedown_queue")
    return (
        F.when(is_removed(), "Removed")
        .when((F.col("count_send_notice") == 0) & (is_queued == "false"), ACTIVE)
        .when(is_noticed(), "sent-Not Removed")
        .when(is_queued == "true", "in_queue")
        .when(F.col("is_content_rule_applied") == "true", "Filtered")
        .otherwise("")
    )


def match_type() -> Column:
    """Classify a clip by whether its audio, video or both matched."""
    has_video = F.col("matched_video_duration") > 0
    has_audio = F.col("matched_audio_duration") > 0
    return (
        F.when(has_video & has_audio, "Audio/Video")
        .when(has_video, "Video")
        .when(has_audio, "Audio")
        .otherwise("N/A")
    )


def coverage_percent(matched_seconds: ColumnOrName) -> Column:
    """Return the percentage of a clip that matched; null if the clip duration is 0 or null."""
    return F.try_divide(to_column(matched_seconds) * 100.0, F.col("clip_duration"))


def site_channel() -> Column:
    return F.lower("website_type")


def site_name() -> Column:
    """Return a site's normalized name, ignoring any reporting alias."""
    return normalize_name(first_non_empty("display_name", "website_name"))


def site_alias() -> Column:
    """Return a site's reporting name, without normalization."""
    return F.nullif(
        first_non_empty("map_name", "display_name", "website_name"), F.lit("")
    )


def normalized_title_name() -> Column:
    """Return a title's normalized name, ignoring any reporting alias."""
    return normalize_name_or_unknown("meta_title")


def canonical_title() -> Column:
    """Return a title's normalized reporting name, shared by all seasons and cuts of the same work."""
    return normalize_name_or_unknown("map_title", "meta_title")


def tier_code() -> Column:
    return F.coalesce(map_lookup(F.lower("priority_type"), TIER_CODES), F.lit(UNKNOWN))


def title_status(as_of: Column) -> Column:
    """Return a title's tracking status as of a UTC timestamp. Null values never exclude a title from tracking."""
    is_stopped = F.col("stop_at") + interval(1, "day") <= as_of
    return (
        F.when(F.col("is_valid") == "delete", "Deleted")
        .when((F.col("tracking_setting_id") == 0) | is_stopped, "Inactive")
        .when(F.col("start_at") > as_of, "Requested")
        .otherwise(ACTIVE)
    )


def is_domestic_peer(settings: Settings) -> Column:
    return null_as_false(F.col("country_code") == settings.home_country_code)


def alert_scheme_brand(normalized_isp: ColumnOrName, settings: Settings) -> Column:
    """Return the brand of an ISP in the copyright alert scheme; null for any other ISP."""
    return first_matching_label(normalized_isp, settings.alert_scheme_brands)


def estimate_peer_downloads(peer_count: ColumnOrName, settings: Settings) -> Column:
    return (to_column(peer_count) * F.lit(settings.downloads_per_peer)).cast(
        ESTIMATE_TYPE
    )


def estimate_file_host_downloads(
    day: ColumnOrName,
    views: ColumnOrName,
    model_estimate: ColumnOrName,
    settings: Settings,
) -> Column:
    """Estimate file host downloads: a multiple of views before the cutover date, the model estimate from then on."""
    legacy_estimate = (
        to_column(views).cast("decimal(20,0)") * settings.legacy_downloads_per_view
    )
    return F.when(
        to_column(day) < settings.estimate_cutover, legacy_estimate.cast(ESTIMATE_TYPE)
    ).otherwise(to_column(model_estimate))
