"""Strict parsing and validation of CSV export lines.

Spark's CSV reader repairs stray quotes, skips empty lines and accepts numbers such as `+5`. Every
line of an export must be accounted for, so lines are validated with regular expressions instead
and each invalid line gets a rejection reason.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltrail.schemas import LONG

# One RFC 4180 field. Possessive quantifiers keep matching linear on lines of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"

_HEADER_LINE = 1


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_QUOTING_PATTERN), F.transform(raw_fields, _unquote)
    )


def _is_integer_or_empty(field: Column) -> Column:
    return (field == "") | (
        field.rlike(_INTEGER_PATTERN) & field.try_cast("long").isNotNull()
    )


def _passes_fast_validation(line: Column, schema: StructType) -> Column:
    """Check for the common valid case: no quotes, and integers too short to overflow."""
    patterns = (
        "(?:-?[0-9]{1,18})?" if column.dataType == LONG else '[^",]*+'
        for column in schema
    )
    return line.rlike(rf"\A{','.join(patterns)}\z")


def _classify_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Drop the header and add each line's `fields` and rejection `reason` (null if valid)."""
    fields = F.col("fields")
    integer_checks = [
        _is_integer_or_empty(F.get(fields, position))
        for position, column in enumerate(schema)
        if column.dataType == LONG
    ]
    reason = (
        F.when(fields.isNull(), "quoting")
        .when(F.size(fields) != len(schema), "field_count")
        .when(~reduce(and_, integer_checks, F.lit(True)), "bad_integer")
    )
    # Explode a one-element array so that each line is split only once. With a plain column, the
    # split would be inlined into every field check of a filter on `reason`.
    return (
        lines_df.filter(F.col("line_no") != _HEADER_LINE)
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
        .withColumn("reason", reason)
    )


def parse_valid_rows(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid lines into `file_name`, `line_no` and typed columns. Empty fields become null."""
    typed_columns = [
        F.nullif(F.get("fields", position), F.lit(""))
        .try_cast(column.dataType)
        .alias(column.name)
        for position, column in enumerate(schema)
    ]
    valid_df = _classify_lines(lines_df, schema).filter(F.col("reason").isNull())
    return valid_df.select("file_name", "line_no", *typed_columns)


def get_rejected_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return invalid lines with their first error: `quoting`, `field_count` or `bad_integer`."""
    candidates_df = lines_df.filter(~_passes_fast_validation(F.col("line"), schema))
    rejected_df = _classify_lines(candidates_df, schema).filter(
        F.col("reason").isNotNull()
    )
    return rejected_df.select("file_name", "line_no", "line", "reason")
