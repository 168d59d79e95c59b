"""SLA and throughput metrics for the identification service queried by video platforms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import (
    business_day,
    business_month,
    interval,
    seconds_between,
    timestamp,
)
from noticemart.functions.numbers import null_as_zero, total, sum_columns
from noticemart.operators.joins import zero_fill
from noticemart.operators.reshape import union_by_name, with_subtotal
from noticemart.periods import Period
from noticemart.plans.scope import month_to_ym
from noticemart.settings import Settings

OVERDUE_SECONDS = 10_800
OPEN_STATES = ("new", "query")
SUCCEEDED = "query_success"
FAILED = "query_failed"
ALL_ACCOUNTS = "all"

SLA_KEYS = ("data_center", "account_id", "report_day")


def compute_sla_metrics(tasks: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate task outcomes by submission date. `abnormal` counts open or ended tasks that exceeded three hours.

    `mean_response` covers only single-attempt tasks, counting unfinished tasks as 0 seconds.
    """
    status = F.lower("task_status")
    submitted = F.count("*")
    finished = F.count_if(status.isin(SUCCEEDED, FAILED))
    is_single_attempt = F.col("query_count") == 1
    response_seconds = total(
        seconds_between("created_at", "end_query_time"), is_single_attempt
    )
    is_overdue = status.isin(*OPEN_STATES) & (
        F.col("created_at")
        < timestamp(settings.now - timedelta(seconds=OVERDUE_SECONDS))
    )
    ended_late = F.col("end_query_time") > F.col("created_at") + interval(
        OVERDUE_SECONDS, "second"
    )
    return (
        _filter_and_add_report_day(tasks, "created_at", settings.period)
        .groupBy(*SLA_KEYS)
        .agg(
            submitted.alias("submitted"),
            finished.alias("finished"),
            F.count_if(status == FAILED).alias("failed"),
            (submitted - finished).alias("pending"),
            F.count_if(F.array_size("task_results") > 0).alias("matched"),
            F.count_if(F.col("fetch_time").isNull()).alias("no_result"),
            (total("clip_duration") / submitted).alias("mean_duration"),
            null_as_zero(
                F.try_divide(response_seconds, F.count_if(is_single_attempt))
            ).alias("mean_response"),
            (F.count_if(is_overdue) + F.count_if(ended_late)).alias("abnormal"),
        )
    )


def summarize_upload_filtering(tasks: DataFrame, settings: Settings) -> DataFrame:
    """Count queries and their TV and movie matches per month and account, with a subtotal across accounts."""
    months = settings.period.whole_months()
    content_type = F.lower("content_type")
    queries = tasks.select("account_id", "created_at", F.lit(1).alias("queries"))
    results = tasks.select("account_id", F.inline("task_results")).where(
        content_type.isin("tv", "movie")
    )
    events = union_by_name([queries, results]).where(
        months.holds_time(F.col("created_at"))
    )
    return month_to_ym(
        with_subtotal(
            events.withColumns(
                {"month": business_month("created_at"), "account": F.col("account_id")}
            ),
            ["month"],
            "account",
            ALL_ACCOUNTS,
            *sum_columns("queries"),
            F.count_if(content_type == "tv").alias("tv_matches"),
            F.count_if(content_type == "movie").alias("movie_matches"),
        )
    )


def compute_throughput(
    tasks: DataFrame, matches: DataFrame, settings: Settings
) -> DataFrame:
    """Compute seconds of media identified per second of query time by task end date, with daily new match counts."""
    media_seconds = total("clip_duration")
    query_seconds = total(seconds_between("created_at", "end_query_time"))
    throughput = with_subtotal(
        _filter_and_add_report_day(
            tasks, "end_query_time", settings.period
        ).withColumnRenamed("account_id", "account"),
        ["report_day", "data_center"],
        "account",
        ALL_ACCOUNTS,
        media_seconds.alias("media_seconds"),
        query_seconds.alias("query_seconds"),
        F.try_divide(media_seconds, query_seconds).alias("speed"),
    )
    match_counts = (
        _filter_and_add_report_day(matches, "created_at", settings.period)
        .groupBy("report_day")
        .agg(F.count("*").alias("matches_found"))
    )
    return zero_fill(throughput, match_counts, ["report_day"])


def _filter_and_add_report_day(
    df: DataFrame, time_column: str, period: Period
) -> DataFrame:
    return df.where(period.holds_time(F.col(time_column))).withColumn(
        "report_day", business_day(time_column)
    )
