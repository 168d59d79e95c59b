"""Join helpers for skewed keys.

A side is broadcast only when its estimated size allows it. Otherwise both sides are shuffled, and adaptive query
execution (AQE) splits skewed partitions across tasks. These helpers keep query plans eligible for that optimization.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.numbers import null_as_zero
from noticemart.operators.reshape import union_by_name

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    dimension: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a dimension if Spark's file-based size estimate is at most `max_bytes`.

    Broadcasting avoids shuffling the fact table, regardless of key skew. A larger dimension, or one of unknown size,
    falls back to a shuffle join.
    """
    return (
        F.broadcast(dimension) if estimated_bytes(dimension) <= max_bytes else dimension
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes, or a very large value if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def per_key(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate to one row per join key. With no aggregates, return the distinct keys.

    AQE splits a hot key only when both join inputs come directly from a shuffle. After a plain `groupBy(keys)`,
    the join would reuse the aggregate's partitioning and prevent the split. Also grouping by a hash of the keys
    gives the same result but makes the join reshuffle the much smaller aggregated output.
    """
    grouped = df.groupBy(*keys, F.xxhash64(*keys).alias("_spread")).agg(
        F.lit(True).alias("_found"), *aggregates
    )
    return grouped.drop("_spread", "_found")


def skew_safe_group_key(*join_keys: str) -> Column:
    """Wrap join keys in a struct, for grouping the join output by those keys and additional columns.

    Grouping by the raw keys would reuse the join's partitioning, keeping a hot key in one task for both operations.
    The struct forces a separate shuffle of partial aggregates, so AQE can still split the join.
    """
    return F.struct(*join_keys)


def restrict_to(df: DataFrame, allowed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `allowed`, which may contain duplicate keys."""
    return df.join(per_key(allowed, keys), list(keys), "left_semi").select(*df.columns)


def anti_join(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `excluded`. Null keys never match, so those rows are kept."""
    return df.join(per_key(excluded, keys), list(keys), "left_anti").select(*df.columns)


def fan_out(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left outer join whose right side may be heavily skewed.

    Spark cannot split the nullable side of an outer join, but it can split either side of an inner join.
    """
    return union_by_name([left.join(right, list(keys)), anti_join(left, right, keys)])


def zero_fill(spine: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `facts` onto `spine` and fill missing measures with 0. `facts` must have one row per key."""
    measures = {name: null_as_zero(name) for name in facts.columns if name not in keys}
    return spine.join(facts, list(keys), "left").withColumns(measures)


def filter_latest_snapshot(
    snapshots: DataFrame, date_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the latest snapshot date, either overall or per `group_keys`.

    Entities missing from that snapshot are omitted; there is no fallback to older snapshots.
    """
    latest_dates = snapshots.groupBy(*group_keys).agg(F.max(date_col).alias(date_col))
    return snapshots.join(latest_dates, [*group_keys, date_col], "left_semi")
