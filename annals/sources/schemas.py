"""Parse schemas declared as comma-separated ``name:type`` pairs, such as ``id:long,name:string``."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from annals.functions.versions import END_DATE, START_DATE

# Type names supported in a feed schema (case-insensitive).
COLUMN_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "float": FloatType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


class SchemaError(ValueError):
    """Base class for schema errors that prevent loading. ``status`` is a short error code."""

    status: str


class SchemaNotFound(SchemaError):
    status = "no_schema"


class UnsupportedType(SchemaError):
    status = "unsupported_type"


class ReservedName(SchemaError):
    status = "reserved_name"


def declared_schema(text: str) -> StructType:
    """Parse a ``name:type,...`` string into a schema with all columns nullable."""
    pairs = (entry.rpartition(":") for entry in text.split(","))
    return build_schema(
        (name.strip(), type_name.strip()) for name, _, type_name in pairs
    )


def build_schema(fields: Iterable[tuple[str, str]]) -> StructType:
    """Build a schema from ``(name, type_name)`` pairs, with all columns nullable."""
    schema = StructType()
    for name, type_name in fields:
        data_type = COLUMN_TYPES.get(str(type_name).lower())
        if not name or data_type is None:
            raise UnsupportedType(
                f"cannot load a column {name!r} of type {type_name!r}"
            )
        schema.add(name, data_type)
    return schema


def check_reserved_names(schema: StructType, reserved_names: Collection[str]) -> None:
    """Raise :class:`ReservedName` if a column name is reserved by the target table (case-insensitive)."""
    for name in schema.names:
        if name.lower() in reserved_names:
            raise ReservedName(f"the table needs the column name {name!r} for itself")


def history_feed_schema(schema: StructType) -> StructType:
    """Check a feed schema for reserved names and lowercase its column names to match the history table."""
    check_reserved_names(schema, (START_DATE, END_DATE))
    return StructType(
        [StructField(field.name.lower(), field.dataType) for field in schema]
    )
