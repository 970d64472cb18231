"""Raw delimited files, stored unmodified in ``yyyy/MM/dd`` folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.dates import DateLike, iso_day
from annals.operators.lines import RECORD, LineParser
from annals.sources.dated_folders import FOLDER
from annals.sources.delimited import FILE_NAME, read_lines
from annals.storage.definitions import TableDefinition, TableMismatch, get_column_types
from annals.storage.formats import FileFormat
from annals.storage.locations import Location
from annals.storage.tables import Table


def has_dated_files(root: Location) -> bool:
    return any(re.fullmatch(r"\d{4}", name) for name in root.names())


class DatedFiles(Table):
    """A table spanning all date folders. SQL reads the files as CSV, and other tools can still read them directly."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str | Location,
        separator: str,
        header: bool,
    ):
        options = {
            "sep": separator,
            "header": str(header).lower(),
            "escape": '"',
            "recursiveFileLookup": "true",
        }
        super().__init__(spark, name, root, file_format=FileFormat("csv", options))
        self._separator, self._header = separator, header

    def create_for(self, schema: StructType) -> None:
        """Register the table. Columns are read by position, so new files must match the existing schema and format."""
        self.create_if_missing(schema)
        existing_schema = self.definition.schema.simpleString()
        incoming_schema = schema.simpleString()
        if existing_schema.lower() != incoming_schema.lower():
            raise TableMismatch(
                f"the files of {self.name} hold {existing_schema}, not {incoming_schema}"
            )
        if self.definition.file_format != self._new_format:
            raise TableMismatch(
                f"the files of {self.name} are {self.definition.file_format}, not {self._new_format}"
            )

    def read(self) -> DataFrame:
        """Read all records with their date ``folder`` and ``file_name``, using the same strict parsing as a load."""
        lines = read_lines(self.location, self._header, depth=4)
        return (
            LineParser(self.definition.schema, self._separator)
            .parse(lines)
            .select(
                F.substring_index(FILE_NAME, "/", 3).alias(FOLDER),
                F.substring_index(FILE_NAME, "/", -1).alias(FILE_NAME),
                f"{RECORD}.*",
            )
        )

    def take_files(
        self, source_dir: Location, day: DateLike, backup_dir: Location
    ) -> None:
        """Move files into the folder for ``day``. Existing files with the same names are moved to ``backup_dir``.

        Files are renamed, not copied, so ``source_dir`` must be on the same file system. An interrupted call
        is completed by the next one.
        """
        target_dir = self.location / iso_day(day).replace("-", "/")
        file_names = source_dir.names()
        target_dir.move_entries(
            sorted(set(target_dir.names()).intersection(file_names)), backup_dir
        )
        source_dir.move_entries(file_names, target_dir)
        self.refresh()

    def _first_definition(self, schema: StructType) -> TableDefinition:
        if self.location.names() and not has_dated_files(self.location):
            raise TableMismatch(
                f"{self.location} holds something other than yyyy/MM/dd folders"
            )
        return TableDefinition(get_column_types(schema), self._new_format, [])
