"""Daily torrent peer metrics, and their comparison with hosted copies by country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions.dates import business_day
from noticemart.functions.domain import (
    alert_scheme_brand,
    canonical_title,
    is_domestic_peer,
)
from noticemart.functions.numbers import null_as_zero, total
from noticemart.functions.text import normalize_name
from noticemart.operators.joins import broadcast_if_small, per_key
from noticemart.operators.reshape import align_measures
from noticemart.operators.spines import explode_values
from noticemart.plans.dimensions import select_title_columns, with_title
from noticemart.plans.scope import filter_by_tenants
from noticemart.session import materialize
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables


def provider_counts(sources: SourceTables, settings: Settings) -> DataFrame:
    """Count peers and distinct torrents per day, canonical title and provider, for seen and noticed events.

    `ips` counts sightings with a non-null IP address, so repeat peers are not deduplicated.
    """
    titles = _add_title_surrogate_keys(
        select_title_columns(
            sources.titles, title=canonical_title(), tier=F.lower("priority_type")
        )
    )
    events = (
        _build_peer_events(sources.p2p_sightings, settings)
        .join(broadcast_if_small(titles.drop("title", "tier")), "title_id")
        .withColumn("is_home", is_domestic_peer(settings))
    )
    group_keys = [
        "report_day",
        "company_id",
        "title_number",
        "is_home",
        "isp",
        "country",
    ]
    title_lookup = broadcast_if_small(titles.drop("title_id").distinct())
    counts = _aggregate_peer_events(events, group_keys).join(
        title_lookup, ["title_number", "tier_number"]
    )
    output_keys = [
        "company_id",
        "report_day",
        "title",
        "isp",
        "country",
        "is_home",
        "noticed",
    ]
    return counts.select(
        *output_keys, _is_cas(settings).alias("is_cas"), "tier", "ips", "hashes"
    )


def get_individual_peers(sources: SourceTables, settings: Settings) -> DataFrame:
    """Return the unaggregated events behind `provider_counts`, for reports that sum `ips` across providers."""
    events = with_title(
        _build_peer_events(sources.p2p_sightings, settings),
        sources.titles,
        title=canonical_title(),
    )
    has_address = F.col("peer_ip_address").isNotNull()
    return events.withColumns(
        {"is_cas": _is_cas(settings), "ips": has_address.cast("bigint")}
    )


def aggregate_provider_swarms(sources: SourceTables, settings: Settings) -> DataFrame:
    """Aggregate peers, torrents, matches and match duration, with separate columns for all and noticed peers.

    A swarm is one torrent's peers at one provider on one day. A torrent's matches are counted once per swarm.
    Swarms whose torrent has no match contribute only to the `noticed_*` columns.
    """
    group_keys = ["company_id", "report_day", "title_id", "isp", "country"]
    join_keys = ["company_id", "title_id", "torrent"]
    swarms = (
        _build_peer_events(
            sources.p2p_sightings.dropna(subset=["title_id", "protocol_hash"]), settings
        )
        .groupBy(*group_keys, "torrent", "noticed")
        .agg(F.count("peer_ip_address").alias("ips"), F.lit(1).alias("hashes"))
    )
    match_totals = per_key(
        filter_by_tenants(sources.matched_videos, settings).withColumn(
            "torrent", F.lower("key_id")
        ),
        join_keys,
        F.count("*").alias("matches"),
        total("clip_duration").alias("duration"),
    )
    noticed = F.col("noticed")
    sums = [
        total(measure, condition).alias(f"{prefix}_{measure}")
        for prefix, condition in (("all", ~noticed), ("noticed", noticed))
        for measure in ("ips", "hashes", "matches", "duration")
    ]
    return (
        swarms.join(match_totals, join_keys, "left")
        .where(noticed | F.col("matches").isNotNull())
        .groupBy(*group_keys)
        .agg(*sums)
    )


def aggregate_by_country(site_metrics: DataFrame, providers: DataFrame) -> DataFrame:
    """Aggregate hosted copies (including claims) and peers at providers outside the alert scheme, per country.

    All measures are additive, so `site_metrics` may have one row per feed and `providers` one row per peer.
    """
    hosted = site_metrics.select(
        "company_id",
        "report_day",
        F.col("host_country").alias("country"),
        "title",
        (null_as_zero("matched") + null_as_zero("cms_count")).alias("matched"),
        (null_as_zero("infringing") + null_as_zero("cms_count")).alias("infringing"),
    )
    group_keys = ["company_id", "report_day", "country", "title"]
    peers = providers.where(~F.col("is_cas")).select(
        *group_keys,
        F.when(~F.col("noticed"), F.col("ips")).alias("all_ips"),
        F.when(F.col("noticed"), F.col("ips")).alias("noticed_ips"),
    )
    return align_measures([hosted, peers], group_keys)


def _is_cas(settings: Settings) -> Column:
    return alert_scheme_brand("isp", settings).isNotNull()


def _add_title_surrogate_keys(titles: DataFrame) -> DataFrame:
    """Add a `title_number` surrogate key per `title`, and a `tier_number` that ranks the tiers within that title.

    Sightings are aggregated on these integers: title strings would widen every shuffled row, and a max over tier
    strings would force a sort. Title keys are nondeterministic, so they are materialized to stay stable across joins.
    """
    title_window = Window.partitionBy("title")
    return materialize(
        titles.withColumn(
            "tier_number", F.dense_rank().over(title_window.orderBy("tier"))
        )
        .withColumn("serial", F.monotonically_increasing_id())
        .withColumn("title_number", F.min("serial").over(title_window))
        .drop("serial")
    )


def _aggregate_peer_events(events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the maximum `tier_number`, total `ips` and distinct `hashes` by `group_keys` and `noticed`.

    A swarm often has both seen and noticed peers on one day, so both event types are pivoted into one row for the
    shuffle. Every event has a tier number, so a null tier number means the group has no events of that type.
    """
    noticed = F.col("noticed")
    tier = F.col("tier_number")
    address = F.col("peer_ip_address")
    swarm_aggs, group_aggs = [], []
    for prefix, condition in (("seen", ~noticed), ("noticed", noticed)):
        tier_col = f"{prefix}_tier_number"
        ips_col = f"{prefix}_ips"
        swarm_aggs += [
            F.max(F.when(condition, tier)).alias(tier_col),
            F.count(F.when(condition, address)).alias(ips_col),
        ]
        group_aggs += [
            F.max(tier_col).alias(tier_col),
            F.sum(ips_col).alias(ips_col),
            F.count(F.when(F.col(tier_col).isNotNull(), F.col("torrent"))).alias(
                f"{prefix}_hashes"
            ),
        ]
    swarms = events.groupBy(*group_keys, "torrent").agg(*swarm_aggs)
    exploded = explode_values(
        swarms.groupBy(*group_keys).agg(*group_aggs), "noticed", [False, True]
    )
    measures = [
        F.when(noticed, F.col(f"noticed_{name}"))
        .otherwise(F.col(f"seen_{name}"))
        .alias(name)
        for name in ("tier_number", "ips", "hashes")
    ]
    return exploded.select(*group_keys, "noticed", *measures).where(tier.isNotNull())


def _build_peer_events(sightings: DataFrame, settings: Settings) -> DataFrame:
    """Explode each sighting with a known provider into an event on the day seen and a `noticed` event on its notice day."""
    seen_at = F.col("created_at")
    noticed_at = F.col("first_notice_send_time")
    period = settings.period
    offset = settings.hour_offset
    valid_sightings = (
        filter_by_tenants(sightings, settings)
        .where(F.col("isp_name").isNotNull() & F.col("country_name").isNotNull())
        .where(
            period.holds_time(seen_at, offset) | period.holds_time(noticed_at, offset)
        )
        .withColumns(
            {
                "isp": normalize_name("isp_name"),
                "country": normalize_name("country_name"),
                "torrent": F.lower("protocol_hash"),
            }
        )
    )
    report_day = business_day(
        F.when(F.col("noticed"), noticed_at).otherwise(seen_at), offset
    )
    events = explode_values(valid_sightings, "noticed", [False, True]).withColumn(
        "report_day", report_day
    )
    return events.where(period.holds_day(F.col("report_day")))
