"""Publish the league tables. Each `publish` function writes one report, then reads back and returns the run's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.operators.reshape import union_by_name
from noticemart.plans.league import (
    consumption,
    corrections,
    providers,
    sites,
    titles,
    torrents,
)
from noticemart.plans.league.years import (
    get_window_end_months,
    get_trailing_year_period,
)
from noticemart.runs import Mart, Run, monthly_mart
from noticemart.session import materialize
from noticemart.sources.marts import BY_MONTH, StoredTable

HOSTED_CUBE = Mart("noticed_cube", "report_day", BY_MONTH)
PEER_CUBE = Mart("p2p_cube", "report_day", BY_MONTH)
SITE_DETAIL = Mart("site_detail_monthly", "month")
PANEL_DETAIL = Mart("isp_detail_monthly", "month")
TITLE_DETAIL = Mart("title_detail_monthly", "month")
CONSUMPTION_DETAIL = Mart("consumption_detail_monthly", "month")

SITE_LEAGUE = monthly_mart("site_league_monthly")
PROVIDER_LEAGUE = monthly_mart("isp_league_monthly")
TITLE_LEAGUE = monthly_mart("title_league_monthly")
TOP_CONSUMPTION = monthly_mart("top_consumption")
SUMMARY = monthly_mart("estimated_summary_monthly")
SITE_LEAGUE_YEARLY = monthly_mart("site_league_yearly")
TORRENT_HOSTS_YEARLY = monthly_mart("torrent_hosts_yearly")
TITLE_LEAGUE_YEARLY = monthly_mart("title_league_yearly")
PROVIDER_LEAGUE_YEARLY = monthly_mart("isp_league_yearly")
SITE_FIGURES = monthly_mart("site_figures_monthly")
ADJUSTMENT_AUDIT = monthly_mart("takedown_adjustment_audit")

PUBLISHED_MARTS = (
    SITE_LEAGUE,
    PROVIDER_LEAGUE,
    TITLE_LEAGUE,
    TOP_CONSUMPTION,
    SUMMARY,
    SITE_LEAGUE_YEARLY,
    TORRENT_HOSTS_YEARLY,
    TITLE_LEAGUE_YEARLY,
    PROVIDER_LEAGUE_YEARLY,
)

ADJUSTMENT_COLUMNS = (
    "company_id",
    "ym",
    "channel",
    "place",
    "site",
    "infringing",
    "raw_takedowns",
    "claims",
    "takedowns",
    "substituted",
    "capped",
)
CORRECTION_COLUMNS = (
    "league",
    "company_id",
    "ym",
    "channel",
    "place",
    "site",
    "site_id",
    "infringing",
    "takedowns",
    "host_country",
    "corrected",
)


def is_torrent_channel() -> Column:
    """Return a predicate for torrent host rows, which share a table with the site league."""
    return F.col("channel") == torrents.TORRENT_CHANNEL


def extend_to_trailing_years(run: Run) -> Run:
    """Return the run with its period extended to cover all of its trailing 12-month windows."""
    return run.during(get_trailing_year_period(get_window_end_months(run.settings)))


def published_site_league(run: Run) -> DataFrame:
    return run.read(SITE_LEAGUE).where(~is_torrent_channel())


def published_torrent_hosts(run: Run) -> DataFrame:
    return torrents.from_site_league(run.read(SITE_LEAGUE).where(is_torrent_channel()))


def publish_site_league(run: Run, detail: DataFrame) -> DataFrame:
    league = sites.with_default_adjustment_columns(
        sites.monthly_league(detail, run.sources.sites)
    )
    return run.publish(SITE_LEAGUE, league, ~is_torrent_channel()).select(
        *sites.LEAGUE_COLUMNS
    )


def backfill_site_league(run: Run, detail: DataFrame) -> DataFrame:
    """Backfill unpublished months from `detail` and return the run's published rows."""
    league = sites.with_default_adjustment_columns(
        sites.monthly_league(detail, run.sources.sites)
    )
    run.table(SITE_LEAGUE).insert_missing(league, ["company_id", "ym", "channel"])
    return published_site_league(run)


def publish_site_years(run: Run, detail: DataFrame) -> DataFrame:
    """Publish the yearly site league. `detail` must cover all of the run's trailing 12-month windows."""
    published = backfill_site_league(extend_to_trailing_years(run), detail)
    unadjusted = published.withColumn("takedowns", F.col("raw_takedowns"))
    league = sites.yearly_league(
        detail, unadjusted, run.sources.sites, get_window_end_months(run.settings)
    )
    return run.publish(
        SITE_LEAGUE_YEARLY, sites.with_host_country(league, run.sources.sites)
    ).select(*league.columns)


def publish_torrent_hosts(run: Run) -> DataFrame:
    hosts = torrents.rank_monthly_hosts(run.sources.matched_videos, run.settings)
    run.publish(
        SITE_LEAGUE,
        sites.with_default_adjustment_columns(torrents.to_site_league(hosts)),
        is_torrent_channel(),
    )
    return published_torrent_hosts(run)


def publish_torrent_years(run: Run) -> DataFrame:
    hosts = torrents.rank_yearly_hosts(
        run.sources.matched_videos, run.settings, get_window_end_months(run.settings)
    )
    return run.publish(TORRENT_HOSTS_YEARLY, hosts)


def publish_provider_league(run: Run, detail: DataFrame) -> DataFrame:
    return run.publish(PROVIDER_LEAGUE, providers.monthly_league(detail, run.settings))


def publish_provider_years(run: Run, detail: DataFrame) -> DataFrame:
    """Publish the yearly provider league, alerting on any published monthly Total that does not match `detail`.

    `detail` must cover all of the run's trailing 12-month windows.
    """
    extended_run = extend_to_trailing_years(run)
    run.table(PROVIDER_LEAGUE).insert_missing(
        providers.monthly_league(detail, run.settings), ["company_id", "ym", "panel"]
    )
    published = extended_run.read(PROVIDER_LEAGUE)
    alert_message = F.format_string(
        "panel %s was published with %d peers but now has %d",
        "panel",
        "published",
        "counted",
    )
    extended_run.alert(
        PROVIDER_LEAGUE, providers.find_stale_totals(detail, published), alert_message
    )
    return run.publish(
        PROVIDER_LEAGUE_YEARLY,
        providers.build_yearly_league(
            detail, published, run.settings, get_window_end_months(run.settings)
        ),
    )


def publish_title_league(run: Run, detail: DataFrame) -> DataFrame:
    return run.publish(TITLE_LEAGUE, titles.monthly_league(detail))


def publish_title_years(run: Run, detail: DataFrame) -> DataFrame:
    """Publish the yearly title league, using site and provider league totals for the months where each is published."""
    extended_run = extend_to_trailing_years(run)
    totals_fn_by_mart = {
        SITE_LEAGUE: titles.site_league_totals,
        PROVIDER_LEAGUE: titles.provider_league_totals,
    }
    published_totals = [
        totals_fn(extended_run.read(mart))
        for mart, totals_fn in totals_fn_by_mart.items()
        if run.table(mart).exists()
    ]
    return run.publish(
        TITLE_LEAGUE_YEARLY,
        titles.yearly_league(
            detail, get_window_end_months(run.settings), published_totals
        ),
    )


def publish_top_consumption(run: Run, detail: DataFrame) -> DataFrame:
    league = consumption.get_top_streamed_titles(
        detail, run.settings.period.whole_months(), get_window_end_months(run.settings)
    )
    return run.publish(TOP_CONSUMPTION, league)


def publish_summary(run: Run, detail: DataFrame) -> DataFrame:
    return run.publish(SUMMARY, consumption.summarize_by_channel(detail))


def correct_host_countries(run: Run, spellings: Sequence[str] = ()) -> DataFrame:
    """Correct host countries in the published site leagues in place. Returns non-torrent rows, labeled by `league`."""
    countries = materialize(corrections.apply_country_overrides(run.sources))
    leagues = {"monthly": SITE_LEAGUE} | (
        {"yearly": SITE_LEAGUE_YEARLY} if run.table(SITE_LEAGUE_YEARLY).exists() else {}
    )
    for mart in leagues.values():
        run.publish(
            mart,
            corrections.correct_league_countries(run.read(mart), countries, spellings),
        )
    corrected = union_by_name(
        run.read(mart).withColumn("league", F.lit(name))
        for name, mart in leagues.items()
    )
    return corrected.where(~is_torrent_channel()).select(*CORRECTION_COLUMNS)


def apply_takedown_policy(run: Run, hosted_cube: DataFrame) -> DataFrame:
    """Adjust the published site league's takedowns in place and write the changed rows to the audit table."""
    published = published_site_league(run)
    adjusted = sites.adjust_takedowns(published, hosted_cube, run.settings)
    stored = run.publish(SITE_LEAGUE, adjusted, ~is_torrent_channel()).select(
        *ADJUSTMENT_COLUMNS
    )
    is_changed = (
        (F.col("takedowns") != F.col("raw_takedowns"))
        | F.col("substituted")
        | F.col("capped")
    )
    run.publish(ADJUSTMENT_AUDIT, stored.where(is_changed))
    return stored


def restate_months(run: Run, mart: Mart, staging: DataFrame) -> StoredTable:
    """Archive the whole stored mart under the run date, overwrite the run's months, and return the archive."""
    archive = run.archive(mart, whole_table=True)
    run.publish(mart, staging)
    return archive
