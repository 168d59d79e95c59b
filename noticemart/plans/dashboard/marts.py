"""Refresh the stored dashboard marts. Each refresh stage writes its mart and returns the rows read back from storage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noticemart.functions.dates import apply_hour_offset
from noticemart.functions.domain import tier_code
from noticemart.operators.merge import (
    filter_after_watermarks,
    update_from,
    assert_unique_keys,
)
from noticemart.operators.reshape import empty_dataframe
from noticemart.periods import ALL_TIME, Period
from noticemart.plans.dashboard import hosted, peers
from noticemart.plans.dimensions import select_site_columns, select_title_columns
from noticemart.runs import Mart, Run, daily_mart
from noticemart.session import materialize
from noticemart.sources.marts import StoredTable

MATCHES = daily_mart("match_daily")
REMOVALS = daily_mart("removal_daily")
TITLES = daily_mart("title_dashboard_daily")
SITES = daily_mart("site_dashboard_daily")
SITE_REMOVALS = daily_mart("site_removal_daily")
PROVIDERS = daily_mart("isp_daily")
COUNTRIES = daily_mart("country_daily")
VIOLATIONS = daily_mart("removal_rate_violations")
VIEWS = daily_mart("title_views_daily")

# Marts with labels denormalized from the site dimension.
LABELLED_MARTS = (MATCHES, REMOVALS, SITES, SITE_REMOVALS)

TITLE_FEEDS = ("matches", "views", "claims")
RESTATEMENT_LOOKBACK_DAYS = 10


def refresh_matches(run: Run) -> DataFrame:
    return run.publish(MATCHES, hosted.count_matches(run.sources, run.settings))


def refresh_removals(run: Run) -> DataFrame:
    """Incrementally refresh an existing mart, then recompute the detection days in the run's period, if set.

    The incremental refresh runs first and covers all detection days, because recomputing a period also advances the
    watermark (the last removal day). A run without a period also backfills the full history of any tenant that has not
    been backfilled yet.
    """
    if run.table(REMOVALS).exists():
        _refresh_removals_incrementally(run.during(ALL_TIME))
    removals = hosted.count_removals(
        run.sources.matched_videos, run.sources, run.settings
    )
    if run.settings.period != ALL_TIME:
        return run.publish(REMOVALS, removals)
    run.build_history(REMOVALS, removals)
    return run.read(REMOVALS)


def build_title_mart(
    run: Run, match_counts: DataFrame, feeds: Sequence[str] = TITLE_FEEDS
) -> DataFrame:
    """Return the run's title mart rows with the named feeds merged in.

    When all feeds are recomputed, the stored mart is not read and rows that are no longer in any feed are dropped.
    """
    if set(feeds) == set(TITLE_FEEDS):
        return hosted.all_feeds_merged(match_counts, run.sources, run.settings)
    feeds_by_name = hosted.build_title_feeds(match_counts, run.sources, run.settings)
    empty_mart = empty_dataframe(
        run.spark, StructType.fromDDL(hosted.TITLE_MART_SCHEMA)
    )
    mart = run.read(TITLES) if run.table(TITLES).exists() else empty_mart
    return hosted.merge_feeds(mart, (feeds_by_name[name] for name in feeds))


def refresh_titles(run: Run) -> DataFrame:
    return run.publish(TITLES, build_title_mart(run, run.read(MATCHES)))


def publish_sites(run: Run, title_mart: DataFrame, removals: DataFrame) -> DataFrame:
    """Publish the site mart and the site removals mart, which breaks the same removals down by removal day."""
    sites = run.sources.sites
    run.publish(SITE_REMOVALS, hosted.build_site_removals(removals, sites))
    existing = run.read(SITES) if run.table(SITES).exists() else None
    site_mart = hosted.build_site_mart(title_mart, run.read(SITE_REMOVALS), sites)
    return run.publish(SITES, hosted.with_traffic_rank(site_mart, sites, existing))


def refresh_sites(run: Run) -> DataFrame:
    return publish_sites(run, run.read(TITLES), run.read(REMOVALS))


def refresh_providers(run: Run) -> DataFrame:
    return run.publish(PROVIDERS, peers.provider_counts(run.sources, run.settings))


def refresh_countries(run: Run) -> DataFrame:
    return run.publish(
        COUNTRIES, peers.aggregate_by_country(run.read(SITES), run.read(PROVIDERS))
    )


def check_removal_rates(run: Run) -> DataFrame:
    violations = run.publish(
        VIOLATIONS, hosted.find_removal_rate_violations(run.sources, run.settings)
    )
    run.alert(
        VIOLATIONS,
        violations,
        F.format_string("%d removed but only %d infringing", "removed", "infringing"),
    )
    return violations


def restate_recent_views(
    run: Run, lookback_days: int = RESTATEMENT_LOOKBACK_DAYS
) -> DataFrame:
    """Capture late-arriving view counts by recomputing a lookback window that ends on the source's latest day.

    Recomputed rows are upserted with `restated` set to true, and earlier days are unchanged. Tenants that are new to
    the mart are fully backfilled first. An empty source raises an alert and leaves existing data unchanged.
    """
    views = run.sources.daily_views
    sites = run.sources.sites
    table = run.table(VIEWS)

    def recompute_views(period: Period, restated: bool) -> DataFrame:
        view_counts = hosted.aggregate_views_by_title_id(
            views, sites, run.settings.during(period)
        )
        return view_counts.withColumn("restated", F.lit(restated))

    (last_day,) = views.agg(F.max("report_at")).first()
    if last_day is None:
        if not table.exists():
            table.overwrite(recompute_views(ALL_TIME, restated=False))
        run_date = run.spark.range(1).select(
            F.lit(run.settings.as_of).alias("run_date")
        )
        run.alert(Mart(VIEWS.name), run_date, F.lit("daily_views has no rows"))
    else:
        run.build_history(VIEWS, recompute_views(ALL_TIME, restated=False))
        lookback_period = Period.days(
            last_day - timedelta(days=lookback_days - 1), last_day
        )
        table.upsert(
            recompute_views(lookback_period, restated=True),
            ["company_id", "report_day", "site_id", "title_id"],
        )
    return run.read(VIEWS)


def refresh_labels(mart: StoredTable, sites: DataFrame, titles: DataFrame) -> DataFrame:
    """Overwrite a mart's denormalized `site_name`, `website_type` and `tier` with the current dimension values."""
    site_labels = select_site_columns(
        sites, "website_type", site_name=F.col("display_name")
    )
    update_labels_from_dimensions(
        [mart],
        {
            "site_id": site_labels,
            "title_id": select_title_columns(titles, tier=F.col("priority_type")),
        },
    )
    return mart.read()


def refresh_dashboard_labels(
    run: Run, marts: Sequence[Mart] = LABELLED_MARTS, with_tiers: bool = False
) -> None:
    """Overwrite the site name, channel and host country in existing marts, and the title tier if `with_tiers` is set."""
    dimensions = {
        "site_id": select_site_columns(
            run.sources.sites, **hosted.get_site_label_columns()
        )
    }
    if with_tiers:
        dimensions["title_id"] = select_title_columns(
            run.sources.titles, tier=tier_code()
        )
    update_labels_from_dimensions(
        [table for table in map(run.table, marts) if table.exists()], dimensions
    )


def update_labels_from_dimensions(
    marts: Sequence[StoredTable], dimensions: Mapping[str, DataFrame]
) -> None:
    """Update labels from `dimensions`, keyed by join key, in each mart that has the key and at least one label column.

    No rows are inserted or deleted, unmatched rows keep their labels, and only partitions with stale labels are
    rewritten. A dimension with duplicate keys raises an error before any mart is modified.
    """
    validated_dimensions = {
        key: materialize(assert_unique_keys(labels, [key]))
        for key, labels in dimensions.items()
    }

    def apply_labels(df: DataFrame) -> DataFrame:
        for key, labels in validated_dimensions.items():
            common_columns = [name for name in labels.columns if name in df.columns]
            if key in common_columns and len(common_columns) > 1:
                df = update_from(df, labels.select(*common_columns), [key])
        return df

    for mart in marts:
        existing = mart.read()
        labels = F.struct(
            *(
                name
                for labels in validated_dimensions.values()
                for name in labels.columns
                if name in existing.columns
            )
        )
        mart.rewrite(
            apply_labels(existing.withColumn("_before", labels)).where(
                F.col("_before") != labels
            ),
            apply_labels,
        )


def _refresh_removals_incrementally(run: Run) -> None:
    """Recompute and upsert removals from each tenant's last stored removal day (inclusive) to avoid duplicates and gaps."""
    last_day_start = apply_hour_offset(
        F.max("takeoff_day").cast("timestamp_ntz"), -run.settings.hour_offset
    )
    watermarks = (
        run.read(REMOVALS)
        .groupBy("company_id")
        .agg(last_day_start.alias("takeoff_time"))
    )
    recent_matches = filter_after_watermarks(
        run.sources.matched_videos, watermarks, "company_id", inclusive=True
    )
    run.table(REMOVALS).upsert(
        hosted.count_removals(recent_matches, run.sources, run.settings),
        [*hosted.GRAIN_KEYS, "takeoff_day"],
    )
