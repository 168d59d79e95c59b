"""Incremental maintenance of keyed tables: upserts, updates, watermarks and overrides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticemart.operators.joins import broadcast_if_small
from noticemart.operators.windows import latest_per_key
from noticemart.session import materialize


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `df` with a lazy check that raises on evaluation if any key is duplicated or null.

    The check shares its shuffle and sort with a downstream join on the keys, and fails on the first violation.
    """
    keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
    numbered = df.withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    )
    error_message = F.concat(
        F.lit(f"key ({', '.join(keys)}) is repeated or null: "),
        F.struct(*keys).cast("string"),
    )
    is_valid_key = F.when(keys_not_null & (F.col("_copy") == 1), True).otherwise(
        F.raise_error(error_message)
    )
    return numbered.where(is_valid_key).drop("_copy")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Insert source rows with new keys and, for matching keys, update only the columns present in `source`.

    This lets multiple feeds populate the same row. Source nulls overwrite target values. Source-only columns are
    added, and values that neither side supplies come from `defaults`. Source keys must be unique.
    """
    column_types = {
        field.name: field.dataType for field in (*source.schema, *target.schema)
    }
    existing = _pack_non_key_columns(target, keys, "_old")
    incoming = _pack_non_key_columns(assert_unique_keys(source, keys), keys, "_new")
    joined = existing.join(incoming, list(keys), "full")

    def merge_column(name: str) -> Column:
        value = F.lit((defaults or {}).get(name)).cast(column_types[name])
        for struct_col, df in (("_old", target), ("_new", source)):
            if name in df.columns:
                value = F.when(
                    F.col(struct_col).isNotNull(), F.col(struct_col)[name]
                ).otherwise(value)
        return value.alias(name)

    output_cols = dict.fromkeys([*target.columns, *source.columns])
    return joined.select(
        *(name if name in keys else merge_column(name) for name in output_cols)
    )


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching target rows with the source's values, including nulls. No rows are inserted."""
    joined = target.join(
        broadcast_if_small(
            _pack_non_key_columns(assert_unique_keys(source, keys), keys, "_new")
        ),
        list(keys),
        "left",
    )
    incoming = F.col("_new")
    updates = {
        name: F.when(incoming.isNotNull(), incoming[name]).otherwise(F.col(name))
        for name in source.columns
        if name not in keys
    }
    return joined.withColumns(updates).select(*target.columns)


def filter_after_watermarks(
    source: DataFrame, watermarks: DataFrame, key_col: str, inclusive: bool = False
) -> DataFrame:
    """Return the source rows in which any tracked timestamp is later than its watermark.

    `watermarks` has one row per `key_col` value; its other columns hold the watermarks for the source columns of the
    same name. A missing watermark, including for a null key, is treated as earlier than every timestamp. A null
    timestamp never passes a watermark. With `inclusive`, rows equal to a watermark are also returned.

    The minimum watermarks and the range of keys missing a watermark are pushed down as a scan filter. A join then
    applies the per-key watermarks.
    """
    watermark_types = {
        name: dtype for name, dtype in watermarks.dtypes if name != key_col
    }
    key = F.col(key_col)

    def is_after(name: str, watermark: Column) -> Column:
        return F.col(name) >= watermark if inclusive else F.col(name) > watermark

    key_watermarks = materialize(
        source.select(key_col).distinct().join(watermarks, key_col, "left")
    )
    key_without_watermark = F.when(
        reduce(or_, (F.col(name).isNull() for name in watermark_types)), key
    )
    bounds = [
        F.min(key_without_watermark),
        F.max(key_without_watermark),
        *(F.min(name).cast("string") for name in watermark_types),
    ]
    min_key, max_key, *min_watermarks = key_watermarks.agg(*bounds).first()
    scan_filters = (
        is_after(name, F.lit(value).cast(watermark_types[name]))
        for name, value in zip(watermark_types, min_watermarks, strict=True)
    )
    candidates = source.where(
        reduce(or_, scan_filters, key.isNull() | key.between(min_key, max_key))
    )

    row_watermarks = F.col("_marks")
    joined = candidates.join(
        broadcast_if_small(
            key_watermarks.select(key_col, F.struct(*watermark_types).alias("_marks"))
        ),
        key_col,
        "left",
    )
    row_filters = (
        is_after(name, row_watermarks[name])
        | (row_watermarks[name].isNull() & F.col(name).isNotNull())
        for name in watermark_types
    )
    return joined.where(reduce(or_, row_filters)).select(*source.columns)


def apply_overrides(
    df: DataFrame, rules: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Left join each key's latest rule by `order_by`, dropping the ordering columns. Unmatched rows get nulls."""
    return df.join(latest_per_key(rules, [key], order_by).drop(*order_by), key, "left")


def _pack_non_key_columns(
    df: DataFrame, keys: Sequence[str], struct_col: str
) -> DataFrame:
    """Pack non-key columns into a struct, to distinguish a missing row from null values after an outer join."""
    return df.select(
        *keys,
        F.struct(*(column for column in df.columns if column not in keys)).alias(
            struct_col
        ),
    )
