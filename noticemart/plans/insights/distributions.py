"""Distinct counts, percentiles and heavy hitters. All are mergeable, so hot keys are pre-aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import seconds_between
from noticemart.functions.domain import (
    HOSTING_CHANNELS,
    is_infringing,
    is_removed_after_notice,
)
from noticemart.functions.numbers import total
from noticemart.operators.reshape import with_subtotal
from noticemart.plans.dimensions import filter_by_channels
from noticemart.plans.scope import with_report_dates, month_to_ym
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1.2 percent and takes at most 8 KiB.
SKETCH_BITS = 13

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

HEAVY_HITTER_PERCENT = 1


def build_peer_sketches(sightings: DataFrame, settings: Settings) -> DataFrame:
    """Count sightings per title and month, and build a HyperLogLog `sketch` of their IP addresses."""
    valid_sightings = with_report_dates(
        sightings.dropna(subset=["title_id", "peer_ip_address"]),
        "created_at",
        settings.by_month(),
    )
    # Hash the address first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("peer_ip_address"), SKETCH_BITS)
    return month_to_ym(
        valid_sightings.groupBy("company_id", "title_id", "month").agg(
            F.count("*").alias("sightings"), sketch.alias("sketch")
        )
    )


def estimate_distinct_peers(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Sum sightings and estimate distinct peers per title and `period`, using only the monthly sketches.

    Each of `periods` is an expression over `ym` that maps a month to a period label.
    """
    merged = F.hll_union_agg("sketch")
    # An unmerged sketch's estimate depends on input order. A union with itself forces a register-only estimate,
    # which is unaffected by row order and duplicate rows.
    peer_estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("company_id", "title_id", "period")
        .agg(
            total("sightings").alias("sightings"),
            F.greatest(peer_estimate, F.lit(1)).alias("peers"),
        )
    )


def compute_removal_percentiles(sources: SourceTables, settings: Settings) -> DataFrame:
    """Compute p50, p90 and p99 seconds from first notice to removal per hosting site, with a rollup per channel."""
    removed = sources.matched_videos.where(is_infringing() & is_removed_after_notice())
    hosted = filter_by_channels(
        with_report_dates(removed, "first_send_notice_date", settings),
        sources.sites,
        HOSTING_CHANNELS,
    )
    latency = seconds_between("first_send_notice_date", "takeoff_time")
    latencies = hosted.select(
        "channel", F.col("site_id").alias("site"), latency.alias("latency")
    )
    percentiles = F.percentile_approx(
        "latency", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    ).alias("percentiles")
    summary = with_subtotal(
        latencies,
        ["channel"],
        "site",
        "all",
        F.count("*").alias("removed"),
        percentiles,
    )
    return summary.withColumns(
        {name: F.col("percentiles")[index] for index, name in enumerate(PERCENTILES)}
    ).drop("percentiles")


def find_heavy_hitter_swarms(sightings: DataFrame, settings: Settings) -> DataFrame:
    """Return the torrents that account for at least one percent of a month's sightings.

    Partial aggregation reduces a heavy hitter to one row per task, so exact counts are as cheap as a sketch.
    """
    valid_sightings = with_report_dates(
        sightings.where(F.col("protocol_hash").isNotNull()),
        "created_at",
        settings.by_month(),
    )
    swarms = valid_sightings.groupBy(
        "month", F.lower("protocol_hash").alias("protocol_hash")
    ).agg(F.count("*").alias("sightings"))
    # Safe to broadcast: there is only one row per month.
    monthly_totals = F.broadcast(
        swarms.groupBy("month").agg(total("sightings").alias("month_sightings"))
    )
    is_heavy_hitter = (
        F.col("sightings") * 100 >= F.col("month_sightings") * HEAVY_HITTER_PERCENT
    )
    return month_to_ym(swarms.join(monthly_totals, "month").where(is_heavy_hitter))
