"""Tab-separated extracts: parsing into typed columns, conversion to JSON, and output formatting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.functions.dates import ZERO_TIMESTAMP, parse_date, parse_time, time_text
from noticemart.functions.numbers import parse_whole_number
from noticemart.functions.text import single_line
from noticemart.operators.reshape import computed_once
from noticemart.sources.inbox import data_lines

NULL_TEXT = "NULL"

# JSON key for extra fields that have no corresponding header column.
EXTRA_FIELDS_KEY = "null"

# Maps each type name in a name:type list to its Spark type and string parser.
_FIELD_TYPES = {
    "integer": ("bigint", parse_whole_number),
    "float": ("double", lambda text: text.try_cast("double")),
    "boolean": (
        "boolean",
        lambda text: F.when(text.isin("true", "false"), text == "true"),
    ),
    "string": ("string", lambda text: text),
    "date": ("date", parse_date),
    "timestamp": ("timestamp_ntz", parse_time),
}


def parse_field_list(field_list: str) -> dict[str, str]:
    """Parse a list such as "id:integer,created_at:timestamp" into a mapping of field names to types."""
    fields = {}
    for entry in field_list.split(","):
        name, _, field_type = entry.strip().partition(":")
        if not name or name in fields or field_type.lower() not in _FIELD_TYPES:
            raise ValueError(
                f"{entry.strip()!r} is not a new name followed by one of :{', :'.join(_FIELD_TYPES)}"
            )
        fields[name] = field_type.lower()
    return fields


def format_field_list(df: DataFrame) -> str:
    """Format the schema of `df` as the name:type list needed to reload its extract."""
    type_names = {
        spark_type: field_type for field_type, (spark_type, _) in _FIELD_TYPES.items()
    } | {"int": "integer"}
    return ",".join(
        f"{name}:{type_names.get(spark_type, 'string')}"
        for name, spark_type in df.dtypes
    )


def parse_extracts(
    lines_df: DataFrame, field_list: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse numbered TSV lines into typed columns. Quotes and backslashes are literal, and nothing is trimmed.

    Returns each data line with its `file_path`, `file_day`, `line_no`, the typed fields and a `reject_reason`, which is
    null for valid lines. Rejected lines keep their `raw_line`.
    """
    field_types = parse_field_list(field_list)
    raw_cols = {name: F.col(f"_text_{name}") for name in field_types}

    def get_nullable_field(position: int, field_type: str) -> Column:
        field = F.get("_fields", position)
        return F.when(
            ~field.isin(
                [NULL_TEXT, ZERO_TIMESTAMP]
                if field_type == "timestamp"
                else [NULL_TEXT]
            ),
            field,
        )

    # Three projections keep the generated code small enough to JIT-compile; one large expression would be interpreted.
    projections = [
        {"_fields": F.split("line", "\t")},
        {
            f"_text_{name}": get_nullable_field(position, field_types[name])
            for position, name in enumerate(field_types)
        },
        {
            name: _FIELD_TYPES[field_type][1](raw_cols[name])
            for name, field_type in field_types.items()
        },
    ]
    typed_df = reduce(computed_once, projections, data_lines(lines_df))
    field_count = F.size("_fields")
    reason = F.when(
        field_count != len(field_types),
        F.concat(field_count, F.lit(f" fields instead of {len(field_types)}")),
    )
    for name, field_type in field_types.items():
        reason = reason.when(
            F.col(name).isNull() & raw_cols[name].isNotNull(),
            f"{name} is no {field_type}",
        )
    for name in required:
        reason = reason.when(F.col(name).isNull(), f"{name} is null")
    raw_line = F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias(
        "raw_line"
    )
    validated_df = computed_once(typed_df, {"reject_reason": reason})
    return validated_df.select(
        "file_path", "file_day", "line_no", *field_types, "reject_reason", raw_line
    )


def split_rejects(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid and rejected rows. Rejected rows include the raw line and reject reason."""
    is_valid = F.col("reject_reason").isNull()
    rejected_df = parsed_df.where(~is_valid).select(
        "file_path", "file_day", "line_no", "raw_line", "reject_reason"
    )
    return parsed_df.where(is_valid).drop("raw_line", "reject_reason"), rejected_df


def extracts_to_json(lines_df: DataFrame) -> DataFrame:
    """Return each data line's `file_path`, `line_no` and `json`, an object mapping header names to raw field values.

    Missing fields become JSON null, and extra fields are listed under `EXTRA_FIELDS_KEY`. A name that collides with
    that key or a later column is suffixed with a tab and its position; this is unique as names cannot contain tabs.
    """
    header = F.col("header")

    def deduplicate_name(name: Column, position: Column) -> Column:
        has_collision = F.array_contains(
            F.slice(header, position + 2, F.size(header)), name
        ) | (name == EXTRA_FIELDS_KEY)
        return F.when(has_collision, F.concat_ws("\t", name, position + 1)).otherwise(
            name
        )

    headers_df = lines_df.where(F.col("line_no") == 1).withColumn(
        "header", F.split("line", "\t")
    )
    joined_df = lines_df.where(F.col("line_no") > 1).join(
        headers_df.select(
            "file_path", F.transform(header, deduplicate_name).alias("names")
        ),
        "file_path",
        "left",
    )
    names = F.coalesce("names", F.lit([""]))
    fields = F.col("fields")
    num_columns = F.size(names)
    values = F.slice(
        F.concat(fields, F.array_repeat(F.lit(None).cast("string"), num_columns)),
        1,
        num_columns,
    )
    extra_fields = F.slice(fields, num_columns + 1, F.size(fields)).cast("variant")
    record_with_extras = F.map_from_arrays(
        F.array_append(names, EXTRA_FIELDS_KEY),
        F.concat(values.cast("array<variant>"), F.array(extra_fields)),
    )
    record = F.map_from_arrays(names, values)
    json = F.when(
        F.size(fields) > num_columns, F.to_json(record_with_extras)
    ).otherwise(F.to_json(record))
    return computed_once(joined_df, {"fields": F.split("line", "\t")}).select(
        "file_path", "line_no", json.alias("json")
    )


def format_extract_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format the given columns as strings for an extract.

    In strings, line breaks and tabs become spaces and apostrophes become double quotes. Null timestamps become
    `ZERO_TIMESTAMP`, and all other nulls become `NULL_TEXT`.
    """

    def format_column(name: str, spark_type: str) -> Column:
        if spark_type == "timestamp_ntz":
            return F.coalesce(time_text(name), F.lit(ZERO_TIMESTAMP))
        if spark_type == "string":
            return F.coalesce(
                F.replace(single_line(name), F.lit("'"), F.lit('"')), F.lit(NULL_TEXT)
            )
        return F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT))

    return df.withColumns(
        {
            name: format_column(name, spark_type)
            for name, spark_type in df.dtypes
            if name in columns
        }
    )
