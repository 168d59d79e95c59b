"""Rankings of the hosts that serve torrents for enforced matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.domain import is_enforced, is_removed, minutes_to_removal
from noticemart.functions.formats import BLANK
from noticemart.functions.numbers import ESTIMATE_TYPE, sum_columns
from noticemart.functions.text import url_host
from noticemart.operators.ranking import top_k_distinct_with_totals
from noticemart.operators.spines import explode_month_windows
from noticemart.periods import Period
from noticemart.plans.league.sites import LEAGUE_COLUMNS, PLACES
from noticemart.plans.league.years import MONTHS_PER_YEAR, get_trailing_year_period
from noticemart.plans.scope import with_report_dates, month_to_ym
from noticemart.settings import Settings

TORRENT_CHANNEL = "torrent"
MEASURES = ("takedowns", "takedown_minutes")
COLUMNS = ("company_id", "ym", "place", "host", "hashes", *MEASURES)


def rank_monthly_hosts(matches: DataFrame, settings: Settings) -> DataFrame:
    """Rank the top ten hosts by distinct torrents per month. Torrents have many hosts, so counts are non-additive."""
    return _rank_hosts(_get_torrent_urls(matches, settings.by_month()))


def rank_yearly_hosts(
    matches: DataFrame, settings: Settings, end_months: Period
) -> DataFrame:
    """Rank hosts over trailing twelve-month windows, counting a torrent once even if noticed in several months."""
    torrent_urls = _get_torrent_urls(
        matches, settings.during(get_trailing_year_period(end_months))
    )
    monthly = torrent_urls.groupBy("company_id", "month", "host", "torrent").agg(
        *sum_columns(*MEASURES)
    )
    return _rank_hosts(explode_month_windows(monthly, MONTHS_PER_YEAR, end_months))


def to_site_league(hosts: DataFrame) -> DataFrame:
    """Convert the host ranking to a channel of the site league. Hosts are not tracked sites and have no views."""
    column_defaults = {
        "channel": F.lit(TORRENT_CHANNEL),
        "views": F.lit(0).cast("bigint"),
        "estimated": F.lit(0).cast(ESTIMATE_TYPE),
        "duration": F.lit(0.0),
        **dict.fromkeys(("site_id", "site_rank"), F.lit(None).cast("bigint")),
        **dict.fromkeys(("host_country", "top_country"), F.lit(BLANK)),
    }
    return (
        hosts.withColumnsRenamed({"host": "site", "hashes": "infringing"})
        .withColumns(column_defaults)
        .select(*LEAGUE_COLUMNS)
    )


def from_site_league(torrent_channel: DataFrame) -> DataFrame:
    return torrent_channel.withColumnsRenamed(
        {"site": "host", "infringing": "hashes"}
    ).select(*COLUMNS)


def _get_torrent_urls(matches: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per enforced match and torrent URL."""
    enforced = with_report_dates(
        matches.where(is_enforced()), "first_send_notice_date", settings
    )
    torrent_urls = enforced.select(
        "company_id",
        "month",
        F.lower("key_id").alias("torrent"),
        is_removed().cast("bigint").alias("takedowns"),
        minutes_to_removal().alias("takedown_minutes"),
        F.explode("torrent_urls").alias("url"),
    )
    return torrent_urls.where(F.col("url").isNotNull()).withColumn(
        "host", url_host("url")
    )


def _rank_hosts(host_torrents: DataFrame) -> DataFrame:
    league = top_k_distinct_with_totals(
        host_torrents,
        ["company_id", "month"],
        "host",
        "torrent",
        "hashes",
        MEASURES,
        PLACES,
    )
    return month_to_ym(league)
