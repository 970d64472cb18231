"""Expressions for parsing the Avro record schema in a schema registry response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_record_fields(response: Column) -> Column:
    """Parse the record fields in a response's ``schemaText`` as ``array<struct<name, type>>``.

    Each type is normalized to a single lowercase name. Returns null if the response is null, is
    invalid JSON, or does not contain a serialized record schema with at least one field.
    """
    schema_text = _member(response, "schemaText", "variant")
    record_json = F.when(
        F.schema_of_variant(schema_text) == "STRING", schema_text.cast("string")
    )
    fields = _member(record_json, "fields", "array<struct<name: string, type: string>>")
    normalized_fields = F.transform(
        fields,
        lambda field: field.withField("type", _normalize_type_name(field["type"])),
    )
    return F.when(F.size(fields) > 0, normalized_fields)


def _member(json_text: Column, name: str, data_type: str) -> Column:
    # Wrap the JSON in an array so the parser also detects trailing text after the object.
    document = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit("]")))
    return F.try_variant_get(document, f"$[0].{name}", data_type)


def _normalize_type_name(avro_type: Column) -> Column:
    # The number of opening brackets is an upper bound on the nesting depth.
    max_depth = F.regexp_count(avro_type, F.lit(r"[\[{]"))
    type_name = F.lower(
        F.aggregate(
            F.array_repeat(F.lit(0), max_depth),
            avro_type,
            lambda acc, _: _unwrap_type(acc),
        )
    )
    return F.regexp_replace(type_name, r"\Atimestamp-millis\z", "timestamp")


def _unwrap_type(avro_type: Column) -> Column:
    """Unwrap a union to its first non-null branch, or an object to its ``logicalType``, falling back to ``type``."""
    branches = F.filter(
        F.from_json(avro_type, "array<string>"),
        lambda branch: F.lower(branch) != "null",
    )
    attributes = F.from_json(avro_type, "logicalType string, type string")
    return (
        F.when(avro_type.startswith("["), F.get(branches, 0))
        .when(
            avro_type.startswith("{"),
            F.coalesce(attributes["logicalType"], attributes["type"]),
        )
        .otherwise(avro_type)
    )
