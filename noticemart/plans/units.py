"""Counting units for the hosting reports: one per match or one per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.domain import (
    FILE_HOST,
    HYBRID,
    UGC,
    is_removed,
    is_single_file,
)
from noticemart.functions.numbers import total
from noticemart.operators.joins import per_key
from noticemart.operators.reshape import union_by_name


def is_single_clip() -> Column:
    """Return whether dashboards count a match as one unit: it is on a video site, or a single file on a hybrid site."""
    return (F.col("channel") == UGC) | (
        (F.col("channel") == HYBRID) & null_as_false(is_single_file())
    )


def is_not_on_file_host() -> Column:
    """Return whether monthly reports count a match as one unit: it is not on a file host."""
    return F.col("channel") != FILE_HOST


def aggregate_file_sets(file_items_df: DataFrame) -> DataFrame:
    """Aggregate to one row per `file_id`, with totals for `files`, `file_bytes` and `removed_files`."""
    return per_key(
        file_items_df,
        ["file_id"],
        F.count("*").alias("files"),
        total("file_size").alias("file_bytes"),
        F.count_if(is_removed()).alias("removed_files"),
    )


def with_units(
    matches_df: DataFrame, file_items_df: DataFrame, is_single_unit: Column
) -> DataFrame:
    """Add a `units` weight to each match: 1 where `is_single_unit` is true, otherwise the number of files in its set.

    Per-file matches with no files are dropped. File sets are pre-aggregated to avoid join fan-out when many matches
    share a large set, and single-unit matches skip the join entirely.
    `is_whole` flags the single-unit matches, for which `file_bytes` and `removed_files` are null.
    """
    single_unit_df = matches_df.where(is_single_unit).withColumns(
        {"is_whole": F.lit(True), "units": F.lit(1).cast("bigint")}
    )
    per_file_df = matches_df.where(~is_single_unit).join(
        aggregate_file_sets(file_items_df).withColumnRenamed("files", "units"),
        "file_id",
    )
    return union_by_name(
        [single_unit_df, per_file_df.withColumn("is_whole", F.lit(False))]
    )
