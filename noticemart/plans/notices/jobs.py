"""Entry points for the enforcement log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticemart.plans.notices import backlog, log
from noticemart.runs import Mart, Run, daily_mart, monthly_mart
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.sources.marts import BY_DAY
from noticemart.sources.tables import Sources

DAILY_LOG = daily_mart("notice_daily")


def notice_daily(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish first notices, removals and emails by escalation stage per listed site and day, even with no activity."""
    run = Run.start(spark, data_dir, output_dir, settings)
    run.execute(
        "notice_daily",
        {
            "publish": lambda _: run.publish(
                DAILY_LOG, log.build_daily_log(run.sources, settings)
            )
        },
    )
    return run.read(DAILY_LOG)


def notice_crosstab(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pivot the daily log into a monthly site-by-day crosstab per metric and export it per tenant, total row last."""
    run = Run.start(spark, data_dir, output_dir, settings.by_month())
    daily_log = log.build_daily_log(run.sources, run.settings)
    crosstab = run.publish(
        monthly_mart("notice_crosstab"),
        log.pivot_daily_log(daily_log, run.sources.sites),
    )
    run.export_per_tenant(
        "notice_crosstab", crosstab, order_by=["ym", "metric", "is_total", "site"]
    )
    return crosstab


def notice_scorecard_monthly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish hours to notice and removal, emails by stage and removed vs. active matches per listed site and month."""
    run = Run.start(spark, data_dir, output_dir, settings)
    return run.publish(
        monthly_mart("notice_scorecard_monthly"),
        log.build_scorecard(run.sources, settings),
    )


def takedown_backlog_weekly(
    spark: SparkSession,
    data_dir: Sources,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the count, views, notices and age of infringements still online after a notice, per Friday and site."""
    run = Run.start(spark, data_dir, output_dir, settings)
    mart = Mart("takedown_backlog_weekly", "audit_date", BY_DAY)
    return run.publish(mart, backlog.compute_weekly_backlog(run.sources, settings))
