"""Executive dashboard: one row per day, aggregated from five stored metric tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.operators.reshape import union_by_name
from noticemart.operators.spines import build_date_spine
from noticemart.periods import Period
from noticemart.plans.loads.tickets import TICKETS
from noticemart.plans.operations.service import ALL_ACCOUNTS
from noticemart.runs import Run, daily_mart

THROUGHPUT = daily_mart("system_throughput_daily")
CAPACITY = daily_mart("fleet_capacity_daily")
UTILISATION = daily_mart("cpu_utilisation_daily")
ALERT_COUNTS = daily_mart("alert_counts_daily")

DATA_CENTRES = ("east", "west")
VERIFICATION = "executive_dashboard"


def build_headline_metrics(run: Run, period: Period) -> DataFrame:
    """Build the daily metrics. If a table has no rows for a day, its metrics are null and `missing` lists its stage."""
    read_mart = run.during(period).read

    def get_overall_speed(centre: str) -> Column:
        is_overall = (F.col("account") == ALL_ACCOUNTS) & (
            F.col("data_center") == centre
        )
        return F.max(F.when(is_overall, F.col("speed"))).alias(f"{centre}_speed")

    def sum_metrics(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    host_samples = F.when(F.col("level") == "host", F.col("samples"))
    mean_busy = F.try_divide(
        F.sum(host_samples * F.col("mean_busy")), F.sum(host_samples)
    ).alias("mean_busy")
    matches_found = F.max("matches_found").alias("matches_found")
    metrics_by_stage = {
        "ticket_stats_load": (TICKETS, [F.count("*").alias("ticket_files")]),
        THROUGHPUT.name: (
            THROUGHPUT,
            [matches_found, *map(get_overall_speed, DATA_CENTRES)],
        ),
        CAPACITY.name: (CAPACITY, sum_metrics("machines", "cores")),
        UTILISATION.name: (UTILISATION, [mean_busy]),
        ALERT_COUNTS.name: (ALERT_COUNTS, sum_metrics("alerts", "unanswered")),
    }
    metrics = union_by_name(
        read_mart(mart)
        .groupBy("report_day", F.lit(stage).alias("stage"))
        .agg(*aggregates)
        for stage, (mart, aggregates) in metrics_by_stage.items()
    )
    missing = F.array_join(
        F.array_except(F.lit(list(metrics_by_stage)), F.collect_list("stage")), ","
    ).alias("missing")
    gap_filled = union_by_name(
        [
            metrics.where(period.holds_day(F.col("report_day"))),
            build_date_spine(run.spark, period),
        ]
    )
    return gap_filled.groupBy("report_day").agg(
        *(F.max(name).alias(name) for name in metrics.columns[2:]), missing
    )


def verify(run: Run) -> DataFrame:
    """Check freshness: alert on and return each stage whose table has no rows for the day before the run date."""
    yesterday = build_headline_metrics(run, Period.yesterday(run.settings.as_of)).where(
        F.col("missing") != ""
    )
    stale_stages = yesterday.select(
        "report_day", F.explode(F.split("missing", ",")).alias("stage")
    )
    run.alert_on_run_date(
        VERIFICATION,
        stale_stages,
        F.concat("stage", F.lit(" has no row for "), "report_day"),
    )
    return stale_stages
