"""Parse daily ticket statistics files, which have a header line followed by one value per line."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.runs import Mart

TICKETS = Mart("ticket_stats")

VALUE_NAMES = tuple(f"v{position:02d}" for position in range(1, 13))
# These two columns are free-text durations; the others are counts.
TEXT_COLUMNS = ("v04", "v09")
STATUS_OK = "ok"


def parse_ticket_files(files: DataFrame) -> DataFrame:
    """Parse each file into a row of twelve values, which are null if `status` is "empty", "short" or "invalid".

    Blank lines are skipped, and any trailing comment after a comma is stripped.
    """
    non_empty_lines = F.array_remove(F.split(F.replace("body", F.lit("\r")), "\n"), "")
    values = F.transform(
        non_empty_lines, lambda line: F.trim(F.substring_index(line, ",", 1))
    )
    raw_columns = {
        name: F.get("values", position)
        for position, name in enumerate(VALUE_NAMES, start=1)
    }
    has_valid_counts = reduce(
        and_,
        (
            text.rlike(r"\A[0-9]{1,18}\z")
            for name, text in raw_columns.items()
            if name not in TEXT_COLUMNS
        ),
    )
    status = (
        F.when(F.size("values") == 0, "empty")
        .when(F.size("values") <= len(VALUE_NAMES), "short")
        .when(has_valid_counts, STATUS_OK)
        .otherwise("invalid")
    )
    typed_columns = (
        F.when(
            F.col("status") == STATUS_OK,
            text if name in TEXT_COLUMNS else text.try_cast("bigint"),
        ).alias(name)
        for name, text in raw_columns.items()
    )
    validated = files.withColumn("values", values).withColumn("status", status)
    return validated.select(
        "file_path", F.col("file_day").alias("report_day"), "status", *typed_columns
    )
