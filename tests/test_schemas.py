"""Tests for declared schemas and the schema registry. The malformed registry responses are synthetic."""

from __future__ import annotations

import pytest

from annals.operators.frames import create_local_df
from annals.queries.files import history_schema_derive
from annals.sources.registry import SchemaRegistry
from annals.sources.schemas import (
    ReservedName,
    SchemaNotFound,
    UnsupportedType,
    declared_schema,
    history_feed_schema,
)
from tests.awkward_lake import registry_response


def make_schema_registry(spark, *responses):
    versions = [
        ("feed", version_no, response) for version_no, response in enumerate(responses)
    ]
    return SchemaRegistry(
        create_local_df(
            spark, versions, "schema_name string, version_no int, response string"
        )
    )


def test_declared_schema_parses_all_supported_types_case_insensitively():
    schema = declared_schema(
        "a:String, b:INT,longitude:long,d:boolean,e:double,f:float,g:date,h:timestamp"
    )
    assert schema.simpleString() == (
        "struct<a:string,b:int,longitude:bigint,d:boolean,e:double,f:float,g:date,h:timestamp>"
    )


@pytest.mark.parametrize("text", ["price:decimal", "id", "id:long,", ":long"])
def test_declared_schema_rejects_unsupported_or_malformed_specs(text):
    with pytest.raises(UnsupportedType):
        declared_schema(text)


def test_history_feed_schema_lowercases_columns_and_rejects_reserved_names():
    assert history_feed_schema(
        declared_schema("Site_ID:long,start_date:date")
    ).names == ["site_id", "start_date"]
    with pytest.raises(ReservedName, match="End_Date__"):
        history_feed_schema(declared_schema("id:long,End_Date__:string"))


def test_unions_and_logical_types_resolve_to_spark_types(spark):
    timestamp_millis = {"type": "long", "logicalType": "timestamp-millis"}
    fields = {
        "A": ["NULL", "int"],
        "b": ["null", timestamp_millis],
        "c": {"type": {"type": ["null", "Double"]}},
    }
    latest_schema = make_schema_registry(
        spark, registry_response({"old": "int"}), registry_response(fields)
    ).latest("feed")
    assert latest_schema.simpleString() == "struct<A:int,b:timestamp,c:double>"


@pytest.mark.parametrize(
    "broken",
    [None, '{"schemaText": "{\\"fields', '{"code": 404}', registry_response({})],
)
def test_registry_does_not_fall_back_to_older_version(spark, broken):
    with pytest.raises(SchemaNotFound):
        make_schema_registry(spark, registry_response({"id": "int"}), broken).latest(
            "feed"
        )


def test_registry_errors_identify_unsupported_field_or_missing_schema(spark):
    registry = make_schema_registry(
        spark, registry_response({"tags": {"type": "array", "items": "string"}})
    )
    with pytest.raises(UnsupportedType, match="'tags' of type 'array'"):
        registry.latest("feed")
    with pytest.raises(SchemaNotFound, match="'other'"):
        registry.latest("other")


def test_derived_schemas_parse_as_declared_schemas(spark, data_root):
    derived_schemas = (
        history_schema_derive(spark, str(data_root / "sf0.001"))
        .filter("status = 'ok'")
        .collect()
    )
    assert derived_schemas
    for spec in [
        spec
        for row in derived_schemas
        for spec in (row.source_schema, row.history_schema)
    ]:
        assert [field.nullable for field in declared_schema(spec)] == [True] * len(
            spec.split(",")
        )
