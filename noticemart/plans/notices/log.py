"""Daily and monthly metrics on notices, their emails and their outcomes for listed sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import trunc_to_month
from noticemart.functions.domain import is_infringing, is_removed, site_name
from noticemart.functions.numbers import null_as_zero, sum_columns
from noticemart.operators.reshape import align_measures, pivot_by_day
from noticemart.operators.spines import explode_days, explode_months
from noticemart.plans.dimensions import select_site_columns, with_site
from noticemart.plans.scope import (
    with_report_dates,
    expand_per_tenant,
    month_to_ym,
    filter_by_tenants,
)
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables

# Lowercase email subject prefix for each escalation stage.
MAIL_STAGES = {"first_mails": "dmca", "second_mails": "2nd", "third_mails": "3rd"}
DAILY_METRICS = ("first_noticed", "removed", "not_removed", *MAIL_STAGES, "total_mails")

UNLISTED_PLACEHOLDER = "/"


def build_daily_log(sources: SourceTables, settings: Settings) -> DataFrame:
    """Build one row per tenant, listed site and closed day. A match is counted once per distinct notice send time."""
    settings = settings.during(settings.closed_days)
    keys = ["company_id", "site_id", "report_day"]
    matches = _get_listed_site_matches(sources, settings)
    noticed_matches = with_report_dates(
        matches.where(is_infringing()), "first_send_notice_date", settings
    )
    measure_dfs = [
        noticed_matches.select(*keys, F.lit(1).alias("first_noticed")),
        _compute_notice_activity(
            matches, sources.notice_items, keys, ["match_id", "send_at"], settings
        ),
    ]
    day_spine = explode_days(_get_tenant_sites(sources, settings), settings.period)
    return _sum_for_expected_keys(day_spine, measure_dfs, keys).withColumn(
        "total_mails", sum(F.col(stage) for stage in MAIL_STAGES)
    )


def pivot_daily_log(daily_log: DataFrame, sites: DataFrame) -> DataFrame:
    """Pivot the daily log into one site-by-day crosstab per tenant, month and metric, each with a total row.

    Sites with the same name share a row, masked before their earliest listing date. Totals include masked values.
    """
    enriched = with_site(daily_log, sites, "listed_from", site=site_name())
    day_keys = ["company_id", "report_day"]
    aggregated = enriched.groupingSets(
        [[*day_keys, "site"], day_keys], *day_keys, "site"
    ).agg(
        (F.grouping("site") == 1).alias("is_total"),
        F.min("listed_from").alias("listed_from"),
        *sum_columns(*DAILY_METRICS),
    )
    is_masked = ~F.col("is_total") & (F.col("report_day") < F.col("listed_from"))
    cells = {
        name: F.when(is_masked, UNLISTED_PLACEHOLDER).otherwise(
            F.col(name).cast("string")
        )
        for name in DAILY_METRICS
    }
    pivot_input = aggregated.withColumns(
        {
            "month": trunc_to_month("report_day"),
            "site": F.coalesce("site", F.lit("total")),
        }
    )
    crosstab = month_to_ym(
        pivot_by_day(
            pivot_input,
            ["company_id", "month", "site", "is_total"],
            F.dayofmonth("report_day"),
            cells,
        )
    )
    leading_columns = ["company_id", "ym", "metric", "site", "is_total"]
    return crosstab.select(*leading_columns, *crosstab.drop(*leading_columns).columns)


def build_scorecard(sources: SourceTables, settings: Settings) -> DataFrame:
    """Build one row per tenant, listed site and closed month, for any match classification. Undefined metrics are 0."""
    settings = settings.during(settings.closed_months())
    keys = ["company_id", "site_id", "month"]
    matches = _get_listed_site_matches(sources, settings)
    response_times = (
        with_report_dates(matches, "first_send_notice_date", settings)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("first_noticed"),
            F.avg(
                null_as_zero(_hours_between("created_at", "first_send_notice_date"))
            ).alias("hours_to_notice"),
            F.avg(_hours_between("first_send_notice_date", "takeoff_time")).alias(
                "hours_to_removal"
            ),
        )
    )
    activity = _compute_notice_activity(
        matches, sources.notice_items, keys, ["match_id"], settings
    )
    month_spine = explode_months(_get_tenant_sites(sources, settings), settings.period)
    return month_to_ym(
        _sum_for_expected_keys(month_spine, [response_times, activity], keys)
    ).select(
        "company_id",
        "site_id",
        "ym",
        "first_noticed",
        "hours_to_notice",
        "hours_to_removal",
        *MAIL_STAGES,
        "removed",
        "not_removed",
        null_as_zero(F.try_divide(100.0 * F.col("removed"), "not_removed")).alias(
            "removed_vs_active"
        ),
    )


def _filter_listed_sites(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("listed_from").isNotNull())


def _get_tenant_sites(sources: SourceTables, settings: Settings) -> DataFrame:
    return expand_per_tenant(
        select_site_columns(_filter_listed_sites(sources.sites)),
        sources.titles,
        settings,
    )


def _get_listed_site_matches(sources: SourceTables, settings: Settings) -> DataFrame:
    return with_site(
        filter_by_tenants(sources.matched_videos, settings),
        _filter_listed_sites(sources.sites),
    )


def _sum_for_expected_keys(
    spine: DataFrame, measure_dfs: list[DataFrame], keys: list[str]
) -> DataFrame:
    """Sum the measures for exactly the keys in `spine`, which excludes companies that are not tenants."""
    aggregated = align_measures(
        [spine.withColumn("expected", F.lit(1)), *measure_dfs], keys
    )
    return aggregated.where(F.col("expected") > 0).drop("expected")


def _compute_notice_activity(
    matches: DataFrame,
    notice_items: DataFrame,
    keys: list[str],
    dedup_keys: list[str],
    settings: Settings,
) -> DataFrame:
    """Return additive counts of the `removed` and `not_removed` matches in notices, and of those notices' emails.

    Notices and matches are many-to-many, so each side is deduplicated before it is counted:
    matches by `dedup_keys`, and notices per site. Two grouping sets do both in one pass over the join.
    """
    outcomes = matches.select(
        F.col("id").alias("match_id"),
        "company_id",
        "site_id",
        is_removed().alias("is_removed"),
    )
    items = with_report_dates(notice_items, "send_at", settings).join(
        outcomes, ["match_id", "company_id"]
    )
    match_keys = [*keys, *dedup_keys, "is_removed"]
    notice_keys = [*keys, "notice_id", "send_at", "mail_subjects"]
    deduplicated = items.groupingSets(
        [match_keys, notice_keys], *dict.fromkeys(match_keys + notice_keys)
    ).count()

    def count_emails(prefix: str) -> Column:
        return F.array_size(
            F.filter(
                "mail_subjects",
                lambda subject: F.lower(F.ltrim(subject)).startswith(prefix),
            )
        )

    return deduplicated.select(
        *keys,
        F.col("is_removed").cast("int").alias("removed"),
        (~F.col("is_removed")).cast("int").alias("not_removed"),
        *(count_emails(prefix).alias(stage) for stage, prefix in MAIL_STAGES.items()),
    )


def _hours_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("decimal(18,6)").cast("double") / 3600
