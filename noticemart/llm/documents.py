"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build the document join key `key`: a struct of `doc_id` and a hash of the text and `extra_columns`.

    Unlike `doc_id` alone, it distinguishes documents with duplicate or null ids, and still matches in joins when the
    id is null. Keys sort by id, nulls first.
    """
    content_hash = F.xxhash64(text_or_empty(), *extra_columns)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `key` and nest all input columns in a `row` struct, avoiding name collisions with operator columns."""
    return docs.select(document_key(*extra_columns), F.struct("*").alias("row"))


def duplicate_tiebreaker() -> Column:
    """Return a deterministic tiebreaker for duplicate keys in `to_keyed_rows`, from non-text columns of any type."""
    return F.to_json(F.col("row").dropFields("text"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open intervals [`start`, `end`) per `key` into a sorted `spans` array."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked_spans = spans.withColumn(
        "opens",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    grouped_spans = marked_spans.select(
        "key", F.max("opens").over(window).alias("start"), "end"
    )
    merged_spans = grouped_spans.groupBy("key", "start").agg(F.max("end").alias("end"))
    return merged_spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]
