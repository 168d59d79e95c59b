"""Helpers to union, align and pivot measures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noticemart.functions.numbers import total, sum_columns

DAY_COLUMNS = tuple(f"d{day:02d}" for day in range(1, 32))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).where(F.lit(False)).select(*columns)


def computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter on it, but never inlines a generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_measures(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine DataFrames into one row per key, summing non-key columns and filling missing measures with 0.

    This replaces a chain of full outer joins with a single shuffle of partial sums.
    """
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *sum_columns(*(name for name in unioned.columns if name not in keys))
    )


def aggregate_events(
    rows: DataFrame,
    keys: Sequence[str],
    date_col: str,
    events: Sequence[tuple[Column, Mapping[str, Column]]],
) -> DataFrame:
    """Sum measures by event date in one scan, for rows with several events such as discovery, notice and removal.

    Each event pairs a date with the measures attributed to it; a boolean measure counts as 1 when true.
    The event date is stored in `date_col`. Events with a null date are skipped.
    """
    exploded = rows.select(
        "*",
        F.posexplode(F.array(*(event_date for event_date, _ in events))).alias(
            "_event", "_when"
        ),
    )
    sums = [
        total(value.cast("bigint"), F.col("_event") == event_index).alias(name)
        for event_index, (_, measures) in enumerate(events)
        for name, value in measures.items()
    ]
    return (
        exploded.where(F.col("_when").isNotNull())
        .groupBy(*keys, F.col("_when").alias(date_col))
        .agg(*sums)
    )


def with_subtotal(
    rows: DataFrame,
    keys: Sequence[str],
    rollup_col: str,
    label: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by `keys` and `rollup_col`, with subtotals by `keys` alone.

    `rollup_col` is cast to string and set to `label` on subtotal rows.
    """
    grouped = rows.groupingSets([[*keys, rollup_col], [*keys]], *keys, rollup_col).agg(
        F.grouping(rollup_col).alias("_all"), *aggregates
    )
    row_label = F.when(F.col("_all") == 1, label).otherwise(
        F.col(rollup_col).cast("string")
    )
    return grouped.withColumn(rollup_col, row_label).drop("_all")


def pivot_by_day(
    rows: DataFrame,
    keys: Sequence[str],
    day_number: Column,
    metrics: Mapping[str, Column],
    fill_value: str | None = None,
) -> DataFrame:
    """Pivot one row per key and day into one row per key and metric, with day columns d01 to d31.

    `day_number` ranges from 1 to 31, and `metrics` maps names to string values. Missing values become `fill_value`.
    """
    values_by_day = F.map_from_entries(
        F.collect_list(F.struct(day_number, F.array(*metrics.values())))
    )
    by_metric = (
        rows.groupBy(*keys)
        .agg(values_by_day.alias("_days"))
        .select("*", F.posexplode(F.lit(list(metrics))).alias("_metric", "metric"))
    )
    columns = [
        F.coalesce(
            F.get(F.try_element_at("_days", F.lit(day)), "_metric"), F.lit(fill_value)
        ).alias(name)
        for day, name in enumerate(DAY_COLUMNS, start=1)
    ]
    return by_metric.select(*keys, "metric", *columns)
