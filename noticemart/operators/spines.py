"""Date and category spines, so that reports include every day, month or category even when it has no data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticemart.functions.dates import interval
from noticemart.periods import Period, month_start, week_start


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per `report_day` in a bounded period."""
    return explode_days(spark.range(0, 1, 1, 1).select(), period)


def explode_days(
    df: DataFrame, period: Period, output_col: str = "report_day"
) -> DataFrame:
    return _explode_date_sequence(df, output_col, period.start, period, 1, "day")


def explode_weeks(
    df: DataFrame, period: Period, output_col: str = "week_start"
) -> DataFrame:
    """Repeat each row for every Monday in the period."""
    return _explode_date_sequence(
        df, output_col, week_start(period.start + timedelta(days=6)), period, 7, "day"
    )


def explode_months(
    df: DataFrame, period: Period, output_col: str = "month"
) -> DataFrame:
    """Repeat each row for every month start in the period."""
    return _explode_date_sequence(
        df,
        output_col,
        month_start(period.start - timedelta(days=1), 1),
        period,
        1,
        "month",
    )


def explode_values(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    return df.withColumn(output_col, F.explode(F.lit(list(values))))


def explode_month_windows(
    df: DataFrame, window_months: int, period: Period
) -> DataFrame:
    """Repeat each row for every rolling window of `window_months` months that contains its `month` and ends in `period`.

    In the output, `month` is the window's last month. Aggregate by month first to limit the number of exploded rows.
    """
    exploded = explode_values(df, "_later", range(window_months)).withColumn(
        "month", F.add_months("month", F.col("_later"))
    )
    return exploded.where(period.holds_day(F.col("month"))).drop("_later")


def explode_day_windows(
    df: DataFrame, date_col: str, day_offsets: range, period: Period
) -> DataFrame:
    """Repeat each row for every `report_day` in `period` that equals `date_col` plus one of `day_offsets`."""
    exploded = explode_values(df, "_later", day_offsets).withColumn(
        "report_day", F.date_add(date_col, F.col("_later"))
    )
    return exploded.where(period.holds_day(F.col("report_day"))).drop("_later")


def _explode_date_sequence(
    df: DataFrame,
    output_col: str,
    start_date: date,
    period: Period,
    step: int,
    unit: str,
) -> DataFrame:
    if start_date >= period.end:
        return df.withColumn(output_col, F.lit(start_date)).limit(0)
    return df.withColumn(
        output_col,
        F.explode(
            F.sequence(F.lit(start_date), F.lit(period.last_day), interval(step, unit))
        ),
    )
