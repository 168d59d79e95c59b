"""Top-k rankings and row numbering.

A ranking lists the top `k` entries of each group at ranks 1 to k, "Other" at rank k + 1 and "Total" at
rank k + 2. The meaning of "Other" depends on the function:

- `top_k_with_totals`: the sum of the entries outside the top k, so the rows add up to the total;
- `top_k_distinct_with_totals`: a separate distinct count, so the rows may not add up to the total;
- `all_entries_with_totals`: the sum of the entries outside the top k, which are also listed individually.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.numbers import null_as_zero, sum_columns
from noticemart.operators.reshape import union_by_name
from noticemart.session import materialize

OTHER_LABEL = "Other"
TOTAL = "Total"

# Number of shards per group in the first ranking pass.
RANKING_SHARDS = 64


def top_k(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with their rank in `place`. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def top_k_with_totals(
    entries: DataFrame,
    group_keys: Sequence[str],
    label_cols: Sequence[str],
    measures: Sequence[str],
    k: int,
    exclude_from_ranking: Column | None = None,
) -> DataFrame:
    """Build a top-k ranking of additive measures with "Other" and "Total" rows.

    Expects one row per group and label combination. Entries are ranked by the first measure, descending, with ties
    broken by label. "Other" is included even when it is 0. On the two summary rows, the first label column is
    "Other" or "Total" and the remaining label columns are null.

    Each group is first ranked within shards, and entries outside a shard's top k are aggregated into one row. The
    final pass therefore sees at most `RANKING_SHARDS * (k + 1)` rows per group, and the input is scanned once.
    """

    def assign_ranks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            F.desc("_can_rank"), F.desc(measures[0]), *label_cols
        )
        numbered = df.withColumn("place", F.row_number().over(window))
        return numbered.withColumn(
            "place",
            F.when(F.col("_can_rank"), F.least("place", F.lit(k + 1))).otherwise(k + 1),
        )

    def sum_by_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        ranked_labels = [
            F.when(F.col("place") <= k, F.col(name)).alias(name) for name in label_cols
        ]
        return df.groupBy(*keys, "place", *ranked_labels).agg(*sum_columns(*measures))

    sharded = entries.withColumns(
        {
            "_shard": F.pmod(F.xxhash64(*label_cols), F.lit(RANKING_SHARDS)),
            "_can_rank": (
                F.lit(True)
                if exclude_from_ranking is None
                else ~null_as_false(exclude_from_ranking)
            ),
        }
    )
    shard_keys = [*group_keys, "_shard"]
    candidates = sum_by_rank(assign_ranks(sharded, shard_keys), shard_keys).withColumn(
        "_can_rank", F.col("place") <= k
    )
    # Each row counts towards its own rank and Total. A third copy with null measures ensures Other always exists.
    output_ranks = F.posexplode(F.array("place", F.lit(k + 2), F.lit(k + 1))).alias(
        "_copy", "place"
    )
    exploded = assign_ranks(candidates, group_keys).select(
        *group_keys, *label_cols, *measures, output_ranks
    )
    contributions = exploded.withColumns(
        {name: F.when(F.col("_copy") < 2, F.col(name)) for name in measures}
    )
    column_types = dict(entries.dtypes)
    return sum_by_rank(contributions, group_keys).withColumns(
        {
            label_cols[0]: _label_by_rank(label_cols[0], k),
            **{name: F.col(name).cast(column_types[name]) for name in measures},
        }
    )


def reconcile_totals(
    ranking: DataFrame,
    external_totals: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    k: int,
) -> DataFrame:
    """Replace a ranking's totals with `external_totals` (one row per group). Unmatched groups are unchanged.

    The difference is applied to "Other", which can therefore become negative.
    """
    packed_totals = external_totals.select(
        *group_keys, F.struct(*measures).alias("_given")
    )
    rank = F.col("place")
    column_types = dict(ranking.dtypes)

    def reconcile_measure(name: str) -> Column:
        top_k_sum = null_as_zero(
            F.sum(F.when(rank <= k, F.col(name))).over(Window.partitionBy(*group_keys))
        ).cast(column_types[name])
        external_total = F.col("_given")[name].cast(column_types[name])
        summary = F.when(rank == k + 1, external_total - top_k_sum).when(
            rank == k + 2, external_total
        )
        return F.coalesce(summary.cast(column_types[name]), name)

    joined = ranking.join(packed_totals, list(group_keys), "left")
    return joined.withColumns(
        {name: reconcile_measure(name) for name in measures}
    ).select(*ranking.columns)


def top_k_distinct_with_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    label_col: str,
    value_col: str,
    count_col: str,
    measures: Sequence[str],
    k: int,
) -> DataFrame:
    """Build a top-k ranking of labels by their distinct count of `value_col`, stored in `count_col`.

    "Other" and "Total" have their own distinct counts and show 0 for the additive `measures`.
    "Other" is omitted when every label is in the top k.
    """
    by_label = df.groupBy(*group_keys, label_col).agg(
        F.count_distinct(value_col).alias(count_col), *sum_columns(*measures)
    )
    ranked = materialize(top_k(by_label, group_keys, [F.desc(count_col), label_col], k))
    by_value = (
        df.join(
            ranked.select(*group_keys, label_col, "place"),
            [*group_keys, label_col],
            "left",
        )
        .groupBy(*group_keys, value_col)
        .agg(F.bool_or(F.col("place").isNull()).alias("_unranked"))
    )
    summary_ranks = F.when(F.col("_unranked"), F.lit([k + 1, k + 2])).otherwise(
        F.lit([k + 2])
    )
    summary = (
        by_value.withColumn("place", F.explode(summary_ranks))
        .groupBy(*group_keys, "place")
        .agg(
            F.count(value_col).alias(count_col),
            *(F.lit(0).alias(name) for name in measures),
        )
    )
    return union_by_name([ranked, summary]).select(
        *group_keys,
        "place",
        _label_by_rank(label_col, k).alias(label_col),
        count_col,
        *measures,
    )


def all_entries_with_totals(
    entries: DataFrame,
    group_keys: Sequence[str],
    label_col: str,
    measures: Sequence[str],
    k: int,
) -> DataFrame:
    """Return all entries plus, per group, an "Other" row summing those outside the top `k` and a "Total" row."""
    entries = materialize(entries.select(*group_keys, label_col, *measures))
    summary = top_k_with_totals(entries, group_keys, [label_col], measures, k).where(
        F.col("place") > k
    )
    return entries.unionByName(summary.drop("place"))


def with_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a per-group `row_number` without sorting a whole group in one task. `order_by` must not produce ties.

    A range-partitioned sort spreads each group over as many partitions as needed. The window runs only over the
    per-partition row counts, to compute each partition's starting offset.
    """
    position_cols = {
        "_group": F.struct(*group_keys),
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*group_keys, *order_by).withColumns(position_cols)
    )
    partition_stats = sorted_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - F.col("_rows")
    offsets = partition_stats.select(
        "_group", "_slice", (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    joined = sorted_df.join(offsets, ["_group", "_slice"])
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def _label_by_rank(label_col: str, k: int) -> Column:
    return (
        F.when(F.col("place") == k + 1, OTHER_LABEL)
        .when(F.col("place") == k + 2, TOTAL)
        .otherwise(F.col(label_col))
    )
