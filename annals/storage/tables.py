"""External catalog tables whose writes resolve columns by name."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from annals.functions.quoting import quote_name, quote_table, quote_text
from annals.storage.definitions import (
    TableDefinition,
    TableMismatch,
    bookkeeping,
    get_column_types,
    partition_of,
    partition_path,
    list_partition_paths,
    read_folder,
)
from annals.storage.formats import PARQUET, FileFormat
from annals.storage.locations import Location

# Lossless type conversions, as (source type, target type) pairs.
_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a table directory if it contains a slash, otherwise as a catalog table."""
    return (
        read_folder(Location(spark, source))
        if "/" in source
        else spark.table(quote_table(source))
    )


class Table:
    """A table in the session catalog, stored at ``location`` with one directory per partition.

    The definition is persisted alongside the data, so a session with an empty catalog can register the same table.
    If no location is given, the catalog chooses one. ``file_format`` only applies on creation; an existing table
    keeps its format. A partition is identified by its values, as strings, in ``partition_by`` order.
    """

    keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | Location | None = None,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.name = name
        self.location = (
            None if location is None else Location(spark, location).qualified()
        )
        self.partition_by = list(partition_by)
        self.definition: TableDefinition | None = None
        self._new_format = file_format
        self._sql_name = quote_table(name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._sql_name)

    def create_if_missing(self, schema: Iterable[StructField] = ()) -> bool:
        """Register the table in the catalog if needed, and return whether it was missing.

        ``schema`` is only used for a new table, or for existing files that do not include column names.
        """
        if self.definition:
            return False
        saved_def = self.location and TableDefinition.recorded(self.location)
        if was_missing := not self.exists():
            definition = self._checked(saved_def or self._first_definition(schema))
            self._create(definition)
        else:
            catalog_def = self._listed_definition()
            definition = self._checked(
                replace(saved_def, columns=catalog_def.columns)
                if saved_def
                else catalog_def
            )
        self.definition = definition
        if saved_def:
            self._list_columns(saved_def.columns)
        if self.location and self.definition != saved_def:
            self.definition.record(self.location)
        return was_missing

    def read(self) -> DataFrame:
        return self.spark.table(self._sql_name)

    def refresh(self) -> None:
        """Invalidate cached file listings to pick up external writes."""
        self.spark.catalog.refreshTable(self._sql_name)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, creating the table from their schema if it is missing."""
        self.insert(self.clustered(rows), overwrite=False)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        The table is created if it is missing. ``rows`` must not be read from this table.
        """
        self.insert(self.clustered(rows), overwrite=True)

    def insert(self, rows: DataFrame, overwrite: bool) -> None:
        """Append or overwrite without a shuffle, for rows that are already clustered by partition."""
        self.create_if_missing(rows.schema)
        options = _option_list(
            {
                "partitionOverwriteMode": "dynamic",
                **self.definition.file_format.write_options,
            }
        )
        insert_clause = f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {self._sql_name} WITH ({options})"
        statement = (
            insert_clause.replace("{", "{{").replace("}", "}}")
            + " SELECT * FROM {rows}"
        )
        rows.sparkSession.sql(statement, rows=self.in_table_order(rows))
        # Streaming micro-batches run in a separate session, so this session needs a refresh.
        if rows.sparkSession is not self.spark:
            self.refresh()

    def replace(
        self, rows: DataFrame, stale_partitions: Sequence[Sequence[str]]
    ) -> None:
        """Overwrite using :meth:`insert`, then drop any ``stale_partitions`` that received no rows."""
        observation = Observation()
        self.insert(
            rows.observe(observation, self.partitions_met().alias("filled")),
            overwrite=True,
        )
        to_drop = sorted(
            {*map(tuple, stale_partitions)} - {*map(tuple, observation.get["filled"])}
        )
        # Dropping a partition leaves its files behind, so its rows would reappear if the table were re-registered.
        if self.location:
            self._empty_partitions(
                [
                    self.location / partition_path(self.partition_by, values)
                    for values in to_drop
                ]
            )
        self._unlist_partitions(to_drop)

    def in_table_order(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the table schema. Reject extra columns, except internal ones, to avoid losing data."""
        if extra_cols := [
            name
            for name in self.definition.lacking(get_column_types(rows.schema))
            if not name.endswith("__")
        ]:
            raise TableMismatch(f"table {self.name} has no column {extra_cols[0]!r}")
        return rows.to(self.spark.table(self._sql_name).schema)

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the partitions registered in the catalog, sorted."""
        return sorted(
            partition_of(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        )

    def partition_values(self) -> list[str]:
        """Return the sorted partition values of a table with a single partition column."""
        return [value for (value,) in self.partitions()]

    def in_partitions(self, values: Sequence[str]) -> Column:
        """Build a partition-pruning predicate that matches the given :meth:`partition_values`."""
        (partition_col,) = self.partition_by
        return F.col(partition_col).isin(list(values))

    def among(self, partitions: Iterable[Sequence[str]]) -> Column:
        """Build a partition-pruning predicate that matches the given :meth:`partitions`."""
        in_list = ", ".join(
            f"({', '.join(map(quote_text, values))})" for values in partitions
        )
        if not in_list or not self.partition_by:
            return F.lit(bool(in_list))
        return F.expr(f"({', '.join(self._partition_texts())}) IN ({in_list})")

    def partitions_met(self) -> Column:
        """Build an aggregate expression that collects the distinct partitions of its input rows."""
        return F.expr(
            f"collect_set(CAST(array({', '.join(self._partition_texts())}) AS array<string>))"
        )

    def add_partitions(
        self, partitions: Iterable[tuple[str, ...]], location: Location | None = None
    ) -> None:
        # Skip existing partitions: the in-memory catalog resets their location even with IF NOT EXISTS.
        unregistered = (requested := set(partitions)) and requested.difference(
            self.partitions()
        )
        location_clause = f" LOCATION {quote_text(location)}" if location else ""
        if specs := " ".join(
            self._spec(values) + location_clause for values in sorted(unregistered)
        ):
            self.spark.sql(f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {specs}")

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add any missing columns, matched by name. New columns read as null from existing Parquet files.

        Raises :class:`TableMismatch` if an existing column's type is incompatible, or a text table lacks a column.
        """
        source_types = get_column_types(fields)
        target_types = {
            name.lower(): dtype for name, dtype in self.definition.columns.items()
        }
        for name, dtype in source_types.items():
            if (target_type := target_types.get(name.lower(), dtype)) != dtype and (
                dtype,
                target_type,
            ) not in _WIDENINGS:
                raise TableMismatch(
                    f"table {self.name} stores {name!r} as {target_type}, which cannot hold {dtype}"
                )
        if new_cols := self.definition.lacking(source_types):
            if self.definition.file_format.is_text:
                raise TableMismatch(
                    f"table {self.name} is text, read by position, and cannot gain {min(new_cols)!r}"
                )
            if self.location:
                self.definition.with_columns(new_cols).record(self.location)
            self._list_columns(new_cols)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Large partitions are still split across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _first_definition(self, schema: Iterable[StructField]) -> TableDefinition:
        definition = TableDefinition(
            get_column_types(schema), self._new_format, self.partition_by
        )
        definition = (
            definition.fitted_to(self.location) if self.location else definition
        )
        if not definition.columns:
            raise TableMismatch(f"there is no table at {self.location}")
        return definition

    def _listed_definition(self) -> TableDefinition:
        """Read the definition from the catalog, rejecting a table with the same name at a different location."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._sql_name} AS JSON").first()[
                0
            ]
        )
        if self.location and not self.location.contains(
            Location(self.spark, metadata["location"])
        ):
            raise TableMismatch(
                f"table {self.name} lies at {metadata['location']}, not at {self.location}"
            )
        columns = get_column_types(self.spark.table(self._sql_name).schema)
        return TableDefinition(
            columns,
            parse_catalog_format(metadata),
            metadata.get("partition_columns", []),
        )

    def _checked(self, definition: TableDefinition) -> TableDefinition:
        """Validate partition columns and keys against this instance, and return the definition with its keys set."""
        if (partition_by := list(definition.partition_by)) != self.partition_by:
            raise TableMismatch(
                f"table {self.name} is partitioned by {partition_by}, not by {self.partition_by}"
            )
        keys = list(definition.keys or map(str.lower, self.keys))
        if self.keys and {*keys} != {*map(str.lower, self.keys)}:
            raise TableMismatch(
                f"table {self.name} is keyed by {keys}, not by {list(self.keys)}"
            )
        return replace(definition, keys=keys)

    def _create(self, definition: TableDefinition) -> None:
        clauses = [
            f"({_column_list(definition.columns)}) USING {definition.file_format.source}"
        ]
        if options := definition.file_format.options:
            clauses.append(f"OPTIONS ({_option_list(options)})")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, self.partition_by))})"
            )
        if self.location:
            clauses.append(f"LOCATION {quote_text(self.location.make_folder())}")
        if database := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table(database)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} {' '.join(clauses)}"
        )
        if self.partition_by and self.location:
            self.add_partitions(
                map(
                    partition_of, list_partition_paths(self.location, self.partition_by)
                )
            )

    def _list_columns(self, columns: Mapping[str, str]) -> None:
        """Add any missing columns to the catalog schema and the cached definition."""
        if new_cols := self.definition.lacking(columns):
            catalog_def = replace(
                self.definition,
                columns=get_column_types(self.spark.table(self._sql_name).schema),
            )
            if unregistered := catalog_def.lacking(new_cols):
                self.spark.sql(
                    f"ALTER TABLE {self._sql_name} ADD COLUMNS ({_column_list(unregistered)})"
                )
            self.definition = self.definition.with_columns(new_cols)

    def _unlist_partitions(self, partitions: Sequence[Sequence[str]]) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} DROP IF EXISTS {', '.join(map(self._spec, partitions))}"
            )

    def _empty_partitions(self, folders: Sequence[Location]) -> None:
        """Truncate the partition directories in a single job by overwriting a temporary table that points to them."""
        if not folders:
            return
        temp_table = quote_table(f"{self.name}__outdated_{uuid.uuid4().hex}")
        root = quote_text((bookkeeping(self.location) / "outdated").make_folder())
        specs = (
            f"PARTITION (n = {index}) LOCATION {quote_text(folder)}"
            for index, folder in enumerate(folders)
        )
        self.spark.sql(
            f"CREATE TABLE {temp_table} (unused int, n int) USING parquet PARTITIONED BY (n) LOCATION {root}"
        )
        try:
            self.spark.sql(f"ALTER TABLE {temp_table} ADD {' '.join(specs)}")
            self.spark.sql(
                f"INSERT OVERWRITE {temp_table} WITH (partitionOverwriteMode = 'static') SELECT 0, 0 LIMIT 0"
            )
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _partition_texts(self) -> list[str]:
        """Return SQL expressions that format each partition value as in its directory name.

        Nulls and empty strings both map to the Hive default partition.
        """
        return [
            f"nvl(nullif(string({quote_name(name)}), ''), '{_NULL_PARTITION}')"
            for name in self.partition_by
        ]

    def _spec(self, values: Sequence[object]) -> str:
        pairs = zip(self.partition_by, values, strict=True)
        return f"PARTITION ({', '.join(f'{quote_name(name)} = {quote_text(value)}' for name, value in pairs)})"


def parse_catalog_format(metadata: Mapping) -> FileFormat:
    """Parse a table's file format from the output of ``DESCRIBE TABLE EXTENDED ... AS JSON``.

    Hive Parquet and ORC tables map to Spark's formats, as the files are the same. Hive text tables keep the
    source ``hive``.
    """
    source = metadata["provider"].lower()
    serde = metadata.get("serde_library", "").lower()
    if source != "hive":
        options = metadata.get("storage_properties", {})
        return FileFormat(
            source,
            {name: value for name, value in options.items() if name.lower() != "path"},
        )
    return FileFormat(next((fmt for fmt in ("parquet", "orc") if fmt in serde), source))


def _column_list(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{quote_name(name)} {dtype}" for name, dtype in columns.items())


def _option_list(options: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_text(name)} = {quote_text(value)}" for name, value in options.items()
    )
