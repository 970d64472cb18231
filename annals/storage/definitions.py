"""Table metadata, stored next to the data so that a table can be read without a catalog.

<location>.runs/definitions/  columns, format, partitioning and keys; the latest record is current
<location>.runs/states/       the active data directories of a transactional table after each run
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from annals.operators.frames import create_empty_df
from annals.storage.formats import PARQUET, FileFormat
from annals.storage.journal import Journal
from annals.storage.locations import Location

SIDE = "side__"

# Characters that Spark and Hive percent-encode in partition directory names.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class TableMismatch(ValueError):
    """Raised before any write when the stored table does not match what the job expects."""


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and storage layout. ``columns`` maps column names to SQL types, in file order."""

    columns: Mapping[str, str]
    file_format: FileFormat
    partition_by: Sequence[str]
    keys: Sequence[str] = ()

    @classmethod
    def recorded(cls, location: Location) -> TableDefinition | None:
        journal = Journal(bookkeeping(location) / "definitions")
        if not (version := journal.last_number()):
            return None
        record = journal.read(version)
        return cls(**{**record, "file_format": FileFormat(**record["file_format"])})

    def record(self, location: Location) -> None:
        journal = Journal(bookkeeping(location) / "definitions")
        try:
            journal.write(journal.last_number() + 1, asdict(self))
        except FileExistsError:
            if self.recorded(location) != self:
                raise

    @cached_property
    def schema(self) -> StructType:
        names = [name for name in self.columns if name not in self.partition_by] + list(
            self.partition_by
        )
        return StructType(
            [StructField(name, DataType.fromDDL(self.columns[name])) for name in names]
        )

    def lacking(self, columns: Mapping[str, str]) -> dict[str, str]:
        """Return the given columns that are missing from the table (case-insensitive)."""
        existing_names = {name.lower() for name in self.columns}
        return {
            name: sql_type
            for name, sql_type in columns.items()
            if name.lower() not in existing_names
        }

    def with_columns(self, columns: Mapping[str, str]) -> TableDefinition:
        return replace(self, columns={**self.columns, **self.lacking(columns)})

    def fitted_to(self, location: Location) -> TableDefinition:
        """Return this definition reconciled with any externally written files at ``location``.

        The schema is inferred from Parquet files. Other formats are not self-describing, so the caller must specify them.
        """
        if not (file := location.first_file()):
            return self
        partition_dirs = str(file).removeprefix(f"{location}/").split("/")[:-1]
        if [directory.partition("=")[0] for directory in partition_dirs] != list(
            self.partition_by
        ):
            raise TableMismatch(
                f"{file} does not belong to a table that is partitioned by {list(self.partition_by)}"
            )
        if not _is_parquet(file):
            if self.file_format == PARQUET:
                raise TableMismatch(
                    f"{file} is not Parquet; name the format of the files at {location}"
                )
            return self
        inferred_columns = get_column_types(
            location.spark.read.parquet(str(location), mergeSchema=True).schema
        )
        partition_columns = {
            name: self.columns.get(name, "string") for name in self.partition_by
        }
        return replace(
            self, columns=inferred_columns | partition_columns, file_format=PARQUET
        )


@dataclass(frozen=True)
class TableState:
    """A table snapshot after run ``number``, with commit ID ``receipt``. ``run_date`` is the date of the last changes.

    ``places`` maps each replaced partition's path to its active side and the number of the run that replaced it.
    The side is ``None`` for a dropped partition. An unpartitioned table is a single partition with an empty path.
    Subsequent runs alternate between the two directories named by ``sides`` (double buffering).
    """

    number: int = 0
    places: Mapping[str, tuple[str | None, int]] = field(default_factory=dict)
    receipt: str | None = None
    run_date: str | None = None
    sides: Sequence[str] = ("a", "b")

    def latest(self, location: Location) -> TableState:
        """Return the latest committed state, or ``self`` if there is no newer one."""
        journal = Journal(bookkeeping(location) / "states")
        version = journal.last_number(self.number)
        return self if version == self.number else TableState(**journal.read(version))

    def record(self, location: Location) -> None:
        Journal(bookkeeping(location) / "states").write(self.number, asdict(self))

    def paths_on(self, side: str) -> list[str]:
        return [
            path
            for path, (active_side, _) in self.places.items()
            if active_side == side
        ]


def read_folder(location: Location, state: TableState | None = None) -> DataFrame:
    """Read the table at ``location`` as of ``state`` (the latest by default), bypassing the catalog.

    A directory without a stored table definition is read as Parquet.
    """
    spark, location = location.spark, location.qualified()
    if not (definition := TableDefinition.recorded(location)):
        return spark.read.parquet(str(location))
    state, schema, file_format = (
        state or TableState().latest(location),
        definition.schema,
        definition.file_format,
    )
    paths_by_side = {
        side: state.paths_on(side)
        for side in {side for side, _ in state.places.values()}
    }
    paths_by_side[None] = [
        path
        for path in list_partition_paths(location, definition.partition_by)
        if path not in state.places
    ]
    dfs = [create_empty_df(spark, schema)]
    for side in filter(paths_by_side.get, paths_by_side):
        base_dir = (
            side_folder(location, side, definition.partition_by) if side else location
        )
        data_dirs = [str(base_dir / path) for path in paths_by_side[side]]
        dfs.append(
            spark.read.load(
                data_dirs,
                file_format.source,
                schema,
                basePath=str(base_dir),
                **file_format.options,
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def bookkeeping(location: Location) -> Location:
    return Location(location.spark, f"{location}.runs")


def get_column_types(fields: Iterable[StructField]) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in fields}


def side_folder(location: Location, side: str, partition_by: Sequence[str]) -> Location:
    # Omit "=" for unpartitioned tables, or partition discovery would treat the directory as a partition.
    return location / (f"{SIDE}={side}" if partition_by else f"{SIDE}{side}")


def partition_path(partition_by: Sequence[str], values: Sequence[str]) -> str:
    """Build a Hive-style partition path, relative to the table root or a side directory."""
    return "/".join(
        f"{_escape(name)}={_escape(value)}"
        for name, value in zip(partition_by, values, strict=True)
    )


def partition_of(path: str) -> tuple[str, ...]:
    return tuple(unquote(segment.partition("=")[2]) for segment in path.split("/"))


def list_partition_paths(base_dir: Location, partition_by: Sequence[str]) -> list[str]:
    """List the relative paths of the partitions under ``base_dir``."""
    paths = [""]
    for column in partition_by:
        children = (
            (path, name) for path in paths for name in (base_dir / path).names()
        )
        paths = [
            f"{path}/{name}".lstrip("/")
            for path, name in children
            if name.startswith(f"{column}=")
        ]
    return paths


def _escape(text: str) -> str:
    return _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _is_parquet(file: Location) -> bool:
    return file.read_bytes(4) == b"PAR1"
