"""Expressions for splitting delimited text into fields and parsing them strictly.

Spark's CSV reader cannot distinguish a missing field from an empty one, does not report which field failed,
and accepts formats such as ``1e3`` or ``2024-2-3``. These expressions avoid those limitations and remain
eligible for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# Required format for each type. The cast validates numeric ranges and calendar dates.
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    FloatType(): _DECIMAL_PATTERN,
    DoubleType(): _DECIMAL_PATTERN,
    BooleanType(): "(?i:true|false)",
    DateType(): _DATE_PATTERN,
    TimestampType(): f"{_DATE_PATTERN} {_TIME_PATTERN}",
}

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def is_blank(text: Column | str) -> Column:
    """Return true if the text is empty or contains only spaces."""
    return F.trim(text) == ""


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields without trimming them.

    A field enclosed in double quotes may contain the separator; the enclosing quotes are removed. Two consecutive
    quotes are unescaped to one. All other quotes and all backslashes are treated literally.
    """
    separator_pattern = "".join(
        char if char.isalnum() else f"\\{char}" for char in separator
    )
    field_pattern = f'(?s)(?:"({_QUOTED_CONTENT_PATTERN})"|(.*?)){separator_pattern}'
    # Lines never contain a newline, so it is a safe placeholder for unquoted separators.
    unquoted = F.regexp_replace(
        F.concat(line, F.lit(separator)), field_pattern, "\n$1$2"
    )
    unescaped = F.replace(F.substr(unquoted, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, separator_pattern)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or malformed. Timestamps are parsed as UTC."""
    if data_type == StringType():
        return F.nullif(text, F.lit(""))
    cast_input = F.concat(text, F.lit("Z")) if data_type == TimestampType() else text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), cast_input.try_cast(data_type)
    )
