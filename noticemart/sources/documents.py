"""Parse and read JSON documents with an explicit schema."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from noticemart.functions import ColumnOrName
from noticemart.functions.numbers import parse_number, parse_whole_number
from noticemart.operators.reshape import computed_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_document(df: DataFrame, json_col: ColumnOrName, schema: str) -> DataFrame:
    """Parse `json_col` into a `document` column, which is null unless the entire string is valid JSON.

    Values that do not match their declared type become null.
    """
    parsed_df = _parse_with_envelope(df, json_col, DataType.fromDDL(schema))
    document = F.when(F.col("_envelope.complete"), F.col("_envelope.document"))
    return parsed_df.withColumn("document", document).drop("_envelope")


def with_validated_document(
    df: DataFrame, json_col: ColumnOrName, schema: str
) -> DataFrame:
    """Parse and validate `json_col`, setting `document` on valid rows and `reject_reason` on invalid ones.

    Unlike in `with_document`, a single type mismatch rejects the whole document. The schema may nest structs and arrays
    to any depth. Numbers may be quoted, but string fields accept only JSON strings. Fields and elements may be null or
    missing, and unknown fields are ignored.
    """
    data_type = DataType.fromDDL(schema)
    envelope = F.col("_envelope")
    reason = (
        F.when(envelope.complete.isNull(), "not one complete JSON value")
        .when(
            envelope.unfit.isNotNull() | envelope.document.isNull(),
            "not of the declared structure",
        )
        .when(
            ~_matches_type(envelope.document, data_type),
            "a value is not of its declared type",
        )
    )
    validated_df = computed_once(
        _parse_with_envelope(df, json_col, _with_variant_leaves(data_type)),
        {"reject_reason": reason},
    )
    document = F.when(
        F.col("reject_reason").isNull(), _cast_variant(envelope.document, data_type)
    )
    return validated_df.withColumn("document", document).drop("_envelope")


def json_text(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, or null for any other JSON type."""
    return F.when(F.to_json(value).startswith('"'), value.cast("string"))


def read_json_lines(
    spark: SparkSession, path: str, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Read newline-delimited JSON files of any size, preserving nested and repeated fields.

    Returns two DataFrames: the valid documents, and the `raw_line` of each malformed or schema-violating record.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).where(
        F.trim("value") != ""
    )
    parsed_df = with_validated_document(lines_df, "value", schema)
    is_valid = F.col("reject_reason").isNull()
    return parsed_df.where(is_valid).select("document.*"), parsed_df.where(
        ~is_valid
    ).select(F.col("value").alias("raw_line"))


def _parse_with_envelope(
    df: DataFrame, json_col: ColumnOrName, data_type: DataType
) -> DataFrame:
    """Parse `json_col` into an `_envelope` struct that detects truncated JSON and trailing content.

    `from_json` alone ignores anything after the first value and returns partial results for truncated input, so the
    JSON is wrapped in an envelope whose last field is reached only if the input is complete. The input must also parse
    as the only element of an array, since trailing members would otherwise be read as fields of the envelope.
    """
    envelope = F.concat(F.lit('{"document":'), json_col, F.lit(',"complete":true}'))
    envelope_schema = (
        StructType()
        .add("document", data_type)
        .add("complete", "boolean")
        .add("unfit", "string")
    )
    parsed = F.from_json(
        envelope,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unfit"},
    )
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_col, F.lit("]"))) == 1
    )
    return computed_once(df, {"_envelope": F.when(is_single_value, parsed)})


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_leaves(field.dataType))
                for field in data_type
            ]
        )
    return VariantType()


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _cast_variant(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, IntegralType):
        return parse_whole_number(value.cast("string")).try_cast(data_type)
    if isinstance(data_type, NumericType):
        return parse_number(value.cast("string"), data_type.simpleString())
    return (
        F.to_json(value) if data_type.simpleString() == "boolean" else json_text(value)
    ).try_cast(data_type)


def _matches_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return value.isNull() | F.forall(
            value, lambda element: _matches_type(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (_matches_type(value[field.name], field.dataType) for field in data_type),
        )
    return value.cast("string").isNull() | _cast_variant(value, data_type).isNotNull()
