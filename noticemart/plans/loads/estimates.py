"""View estimates, delivered as one JSON document per match and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import format_year_month, parse_date
from noticemart.functions.domain import FILE_HOST
from noticemart.functions.numbers import (
    ESTIMATE_TYPE,
    parse_number,
    parse_whole_number,
    total,
)
from noticemart.sources.documents import json_text, with_document

# Numbers may arrive quoted, so each field is read as a variant and cast afterwards.
DOCUMENT_SCHEMA = """struct<
    match_id: variant, title_id: variant, site_id: variant,
    website_type: variant, report_at: variant, estimated_viewcount: variant
>"""


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into typed columns, rounding the estimate half up to eight decimal places.

    A line that is malformed or has a missing or invalid field gets a `reject_reason` and keeps its `raw_line`.
    """
    non_blank = lines.where(F.col("line").rlike(r"\S")).hint("rebalance")
    document = F.col("document")
    fields = {
        **{
            name: parse_whole_number(document[name].cast("string"))
            for name in ("match_id", "title_id", "site_id")
        },
        "channel": F.lower(json_text(document["website_type"])),
        "report_day": parse_date(json_text(document["report_at"])),
        "estimated": parse_number(
            document["estimated_viewcount"].cast("string"), ESTIMATE_TYPE
        ),
    }
    field_errors = (
        F.when(F.col(name).isNull(), f"{name} is missing or unfit") for name in fields
    )
    reason = F.coalesce(F.when(document.isNull(), "not a JSON object"), *field_errors)
    parsed = (
        with_document(non_blank, "line", DOCUMENT_SCHEMA)
        .withColumns(fields)
        .withColumn("reject_reason", reason)
    )
    raw_line = F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias(
        "raw_line"
    )
    return parsed.select(
        "file_path", "file_day", "line_no", *fields, "reject_reason", raw_line
    )


def aggregate_daily_totals(documents: DataFrame) -> DataFrame:
    return documents.groupBy("report_day", "title_id", "site_id", "channel").agg(
        F.count("*").alias("documents"),
        total("estimated").cast(ESTIMATE_TYPE).alias("estimated"),
    )


def aggregate_monthly_file_host_totals(daily_totals: DataFrame) -> DataFrame:
    return (
        daily_totals.where(F.col("channel") == FILE_HOST)
        .groupBy(format_year_month("report_day").alias("ym"), "title_id", "site_id")
        .agg(
            total("documents").alias("documents"),
            total("estimated").cast(ESTIMATE_TYPE).alias("estimated"),
        )
    )
