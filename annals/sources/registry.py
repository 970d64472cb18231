"""Schema registry backed by a table of registry responses: ``schema_name``, ``version_no``, ``response``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.avro import parse_record_fields
from annals.functions.versions import END_DATE, START_DATE
from annals.operators.feeds import get_latest_per_key
from annals.sources.schemas import (
    COLUMN_TYPES,
    ReservedName,
    SchemaNotFound,
    UnsupportedType,
    build_schema,
)


class SchemaRegistry:
    """Resolves schemas for loads and reports on all registered schemas.

    The latest schema has the highest version number. There is no fallback if it cannot be parsed: files are
    read by position, so an older version would put values into the wrong columns.
    """

    def __init__(self, responses: DataFrame):
        self._responses = responses.select("schema_name", "version_no", "response")

    def latest(self, schema_name: str) -> StructType:
        """Return the latest version of a schema. Raises :class:`SchemaError` if it is missing or invalid."""
        latest_df = (
            self._responses.filter(F.col("schema_name") == schema_name)
            .orderBy(F.desc("version_no"))
            .limit(1)
        )
        row = _with_fields(latest_df).first()
        if row is None or row.fields is None:
            raise SchemaNotFound(f"the registry has no readable schema {schema_name!r}")
        return build_schema(row.fields)

    def columns(self) -> DataFrame:
        """List the fields of each schema's latest version. ``column_type`` is the SQL type, or null if unsupported.

        An unparseable schema produces a single row with ``position`` 0.
        """
        fields = self._latest_versions().select(
            "schema_name", "version_no", F.posexplode_outer("fields")
        )
        return fields.select(
            "schema_name",
            "version_no",
            F.zeroifnull(F.col("pos") + 1).alias("position"),
            F.col("col.name").alias("field_name"),
            F.col("col.type").alias("field_type"),
            _column_type(F.col("col.type")).alias("column_type"),
        )

    def declarations(self, flag_column: str) -> DataFrame:
        """Return the validation ``status`` of each schema's latest version and, if it is ``ok``, the schema
        strings for the source feed and its history table."""
        fields = F.col("fields")
        status = (
            F.when(fields.isNull(), SchemaNotFound.status)
            .when(
                F.exists(fields, lambda field: _column_type(field["type"]).isNull()),
                UnsupportedType.status,
            )
            .when(
                F.exists(
                    fields,
                    lambda field: F.lower(field["name"]).isin(START_DATE, END_DATE),
                ),
                ReservedName.status,
            )
            .otherwise("ok")
        )
        data_fields = F.filter(
            fields, lambda field: F.lower(field["name"]) != flag_column.lower()
        )
        history_schema = F.lower(
            F.concat_ws(
                ",",
                _format_fields(data_fields),
                F.lit(f"{START_DATE}:string,{END_DATE}:string"),
            )
        )
        is_valid = F.col("status") == "ok"
        return (
            self._latest_versions()
            .withColumn("status", status)
            .select(
                "schema_name",
                "status",
                F.when(is_valid, F.concat_ws(",", _format_fields(fields))).alias(
                    "source_schema"
                ),
                F.when(is_valid, history_schema).alias("history_schema"),
            )
        )

    def version_changes(self) -> DataFrame:
        """List the fields ``added``, ``removed``, ``retyped`` or ``moved`` since the previous parseable version."""
        version_window = Window.partitionBy("schema_name").orderBy("version_no")
        fields_df = (
            _with_fields(self._responses)
            .dropna(subset="fields")
            .withColumn("previous", F.lag("fields").over(version_window))
            .dropna(subset="previous")
            .unpivot(
                ["schema_name", "version_no"],
                ["previous", "fields"],
                "side",
                "side_fields",
            )
            .select("schema_name", "version_no", "side", F.posexplode("side_fields"))
        )
        type_and_position = F.struct(
            F.col("col.type"), (F.col("pos") + 1).alias("position")
        )
        comparison_df = fields_df.groupBy(
            "schema_name", "version_no", F.col("col.name").alias("field_name")
        ).agg(
            F.max(F.when(F.col("side") == "previous", type_and_position)).alias("old"),
            F.max(F.when(F.col("side") == "fields", type_and_position)).alias("new"),
        )
        old, new = F.col("old"), F.col("new")
        change_type = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(old["type"] != new["type"], "retyped")
            .otherwise("moved")
        )
        return comparison_df.filter(~old.eqNullSafe(new)).select(
            "schema_name",
            "version_no",
            "field_name",
            change_type.alias("change"),
            *[
                F.col(side)[attr].alias(f"{side}_{attr}")
                for attr in ("type", "position")
                for side in ("old", "new")
            ],
        )

    def _latest_versions(self) -> DataFrame:
        return _with_fields(
            get_latest_per_key(self._responses, ["schema_name"], ["version_no"])
        )


def _with_fields(responses: DataFrame) -> DataFrame:
    return responses.select(
        "schema_name",
        "version_no",
        parse_record_fields(F.col("response")).alias("fields"),
    )


def _column_type(type_name: Column) -> Column:
    sql_names = [data_type.simpleString() for data_type in COLUMN_TYPES.values()]
    return F.map_from_arrays(F.lit(list(COLUMN_TYPES)), F.lit(sql_names))[type_name]


def _format_fields(fields: Column) -> Column:
    return F.transform(
        fields, lambda field: F.concat_ws(":", field["name"], field["type"])
    )
