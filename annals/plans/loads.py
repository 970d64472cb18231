"""Jobs that load a landing folder into a table: SCD Type 2 history, full refresh or daily incremental."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from annals.functions.dates import DateLike
from annals.operators.feeds import IS_DELETED, CdcFlags
from annals.operators.frames import create_local_df
from annals.operators.lines import RECORD, LineParser, validate_records
from annals.session import run_concurrently
from annals.sources.dated_files import DatedFiles, has_dated_files
from annals.sources.dated_folders import FOLDER
from annals.sources.delimited import FILE_NAME, read_lines
from annals.sources.landing import Batch, LandingFolder
from annals.sources.schemas import (
    SchemaError,
    history_feed_schema,
    check_reserved_names,
)
from annals.storage.formats import PARQUET, FileFormat
from annals.storage.history import HistoryTable
from annals.storage.locations import Location
from annals.storage.publishing import TransactionalTable
from annals.storage.tables import Table

LOADED = "loaded"
LOAD_DATE = "load_date"

# Sentinel format: an incremental load stores the raw files unchanged, in plain yyyy/MM/dd folders.
RAW_FORMAT = FileFormat("delivered")

_REJECTS_SCHEMA = "file_name string, line string, reason string, bad_columns string, run_date date, batch string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadJob:
    """The fourteen arguments of a load, in command-line order.

    ``process`` is ``d`` for a history load, ``f`` for a full refresh or ``i`` for an incremental load. The primary
    key, which may be a comma-separated list of columns, and the CDC flags apply only to history loads.
    """

    flag_exists: bool
    header_exists: bool
    primary_key: str
    schema_name: str
    source_location: str
    target_db: str
    target_table: str
    destination: str
    process: str
    value_separator: str = "|"
    flag_column: str = CdcFlags.column
    insert_flag: str = CdcFlags.insert
    update_flag: str = CdcFlags.update
    delete_flag: str = CdcFlags.delete

    @property
    def target(self) -> str:
        return f"{self.target_db}.{self.target_table}"


@dataclass(frozen=True)
class LoadResult:
    """``outcome`` is ``loaded`` or the reason the load was skipped. ``records`` is the number of lines ingested."""

    outcome: str
    records: int | None = None
    table: Table | None = None


def run_load(
    spark: SparkSession,
    job: LoadJob,
    resolve_schema: Callable[[str], StructType],
    run_date: DateLike,
    file_format: FileFormat = PARQUET,
) -> LoadResult:
    """Load the pending files from the job's source and mark them as processed.

    ``resolve_schema`` looks up the job's schema by name, and is usually :meth:`SchemaRegistry.latest`. A missing
    target table is created in ``file_format``; an existing one is evolved to add any new columns. A schema change
    that would lose stored data raises :class:`TableMismatch` before any file is touched.

    A job with no usable schema, no source folder or an unknown process is skipped without writing anything.
    Rerun an interrupted job to complete it.
    """
    try:
        schema = resolve_schema(job.schema_name)
        if not Location(spark, job.source_location).exists():
            return _skip_load(job, "no_source", f"{job.source_location} does not exist")
        if job.process not in LOAD_TYPES:
            return _skip_load(
                job,
                "unknown_process",
                f"{job.process!r} is none of {', '.join(LOAD_TYPES)}",
            )
        load = prepare_load(spark, job, schema, file_format)
    except SchemaError as error:
        return _skip_load(job, error.status, str(error))
    return LoadResult(LOADED, load.run(run_date), load.table)


def prepare_load(
    spark: SparkSession,
    job: LoadJob,
    schema: StructType,
    file_format: FileFormat = PARQUET,
) -> Load:
    """Create the load for a job. An incremental load keeps using raw dated folders if the destination has them."""
    if job.process == "i" and (
        file_format == RAW_FORMAT or has_dated_files(Location(spark, job.destination))
    ):
        return DatedFileLoad(spark, job, schema)
    if file_format == RAW_FORMAT:
        raise ValueError("only an incremental load can keep files as delivered")
    return LOAD_TYPES[job.process](spark, job, schema, file_format)


def _skip_load(job: LoadJob, outcome: str, reason: str) -> LoadResult:
    log.warning("nothing loaded into %s: %s", job.target, reason)
    return LoadResult(outcome)


class Load(ABC):
    """A job whose schema is resolved and whose table exists. It can be run any number of times."""

    table: Table

    def __init__(self, spark: SparkSession, job: LoadJob, schema: StructType):
        self._job = job
        self._landing = LandingFolder(Location(spark, job.source_location))
        self._parser = LineParser(schema, job.value_separator)

    def run(self, run_date: DateLike) -> int:
        """Load the pending files, mark them as processed, and return their record count."""
        return sum(self._landing.consume(run_date, self.take))

    @abstractmethod
    def take(self, batch: Batch) -> int:
        """Load a batch idempotently and return its record count."""

    def _parsed(self, batch: Batch) -> DataFrame:
        return self._parser.parse(read_lines(batch.folder, self._job.header_exists))

    def _records(
        self, batch: Batch, observation: Observation, *metadata_columns: Column | str
    ) -> DataFrame:
        """Return a batch's records, counted by ``observation``. Table columns no longer in the schema are null."""
        records = (
            self._parsed(batch)
            .select(f"{RECORD}.*", *metadata_columns)
            .observe(observation, F.count("*").alias("records"))
        )
        return records.to(self.table.definition.schema)


class HistoryLoad(Load):
    """Applies valid records to an SCD Type 2 history and writes invalid lines to the adjacent ``rejects`` table."""

    def __init__(
        self,
        spark: SparkSession,
        job: LoadJob,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        schema, keys = history_feed_schema(schema), [
            key.strip().lower() for key in job.primary_key.split(",")
        ]
        super().__init__(spark, job, schema)
        self._flags = CdcFlags(
            job.flag_column.lower(), job.insert_flag, job.update_flag, job.delete_flag
        )
        required_columns = [*keys, self._flags.column] if job.flag_exists else keys
        if missing_columns := [
            name for name in required_columns if name not in schema.names
        ]:
            raise ValueError(
                f"schema {job.schema_name!r} has no column {missing_columns[0]!r}"
            )
        self.table = HistoryTable(spark, job.target, job.destination, keys, file_format)
        self.table.create_for(
            StructType([field for field in schema if field.name != self._flags.column])
        )
        self.rejects = Table(
            spark,
            f"{job.target}__rejects",
            f"{self.table.location}.rejects",
            ["run_date", "batch"],
        )
        self.rejects.create_if_missing(StructType.fromDDL(_REJECTS_SCHEMA))

    def run(self, run_date: DateLike) -> int:
        self.table.check_run_date(run_date)
        return super().run(run_date)

    def take(self, batch: Batch) -> int:
        validation = validate_records(self._parsed(batch), self.table.keys)
        partition_columns = {
            "run_date": F.lit(batch.run_date).cast("date"),
            "batch": F.lit(batch.name),
        }
        is_deleted = self._flags.is_delete() if self._job.flag_exists else F.lit(False)
        changes = validation.accepted.withColumn(IS_DELETED, is_deleted).drop(
            self._flags.column
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.apply(
                changes, batch.run_date, batch.name, size=validation.accepted_bytes
            ),
            lambda: self.rejects.insert(
                validation.rejected.withColumns(partition_columns), overwrite=True
            ),
        )
        return validation.line_count


class FullRefresh(Load):
    """Overwrites the table atomically. No record is rejected; unparseable values become null."""

    def __init__(
        self,
        spark: SparkSession,
        job: LoadJob,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, job, schema)
        self.table = TransactionalTable(
            spark, job.target, job.destination, file_format=file_format
        )
        self.table.create_if_missing(schema)
        self.table.add_columns(schema)

    def take(self, batch: Batch) -> int:
        self.table.overwrite(self._records(batch, observation := Observation()))
        return observation.get["records"]


class DatedLoad(Load):
    """Appends records to the run date's year/month/day partition, parsing as permissively as a full refresh.

    New files are appended. A partition is rewritten only when a file name is redelivered on the same day, replacing
    the earlier file's rows. This also removes any rows appended by an interrupted attempt.
    """

    _DAY_COLUMNS = ("load_year", "load_month", "load_day")

    def __init__(
        self,
        spark: SparkSession,
        job: LoadJob,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, job, schema)
        self.table = TransactionalTable(
            spark, job.target, job.destination, self._DAY_COLUMNS, file_format
        )
        check_reserved_names(schema, [LOAD_DATE, FILE_NAME, *self._DAY_COLUMNS])
        metadata_fields = [
            StructField(name, StringType()) for name in (FILE_NAME, *self._DAY_COLUMNS)
        ]
        self.table.create_if_missing(
            StructType([*schema, StructField(LOAD_DATE, DateType()), *metadata_fields])
        )
        self.table.add_columns(schema)

    def take(self, batch: Batch) -> int:
        table = self.table
        partition = tuple(batch.run_date.split("-"))
        partition_columns = [
            F.lit(value).alias(name)
            for name, value in zip(self._DAY_COLUMNS, partition, strict=True)
        ]
        load_date = F.lit(batch.run_date).cast("date").alias(LOAD_DATE)
        records = self._records(
            batch,
            observation := Observation(),
            load_date,
            FILE_NAME,
            *partition_columns,
        )
        with table.writer() as writer:
            if partition not in table.partitions():
                writer.replace(records)
                return observation.get["records"]
            existing_df = table.read().filter(table.among([partition]))
            file_names = self._file_names(batch)
            if existing_df.join(file_names, FILE_NAME, "left_semi").isEmpty():
                writer.extend(records)
            else:
                writer.replace(
                    records.unionByName(
                        existing_df.join(file_names, FILE_NAME, "left_anti")
                    ),
                    [partition],
                )
        return observation.get["records"]

    def _file_names(self, batch: Batch) -> DataFrame:
        """List file names from the folder, not the records, since an empty redelivered file also replaces old rows."""
        return create_local_df(
            self.table.spark, zip(batch.folder.names()), f"{FILE_NAME} string"
        )


class DatedFileLoad(Load):
    """Adds the raw files to the run date's folder, replacing any files there with the same name.

    The processed batch lists its files in ``_files`` and keeps the replaced files in ``_replaced``.
    """

    def __init__(self, spark: SparkSession, job: LoadJob, schema: StructType):
        super().__init__(spark, job, schema)
        check_reserved_names(schema, [FOLDER, FILE_NAME])
        self.table = DatedFiles(
            spark, job.target, job.destination, job.value_separator, job.header_exists
        )
        self.table.create_for(schema)

    def take(self, batch: Batch) -> int:
        if not (manifest := batch.folder / "_files").exists():
            manifest.write_new("\n".join(batch.folder.names()))
        record_count = read_lines(batch.folder, self._job.header_exists).count()
        self.table.take_files(batch.folder, batch.run_date, batch.folder / "_replaced")
        return record_count


# Maps a job's ``process`` value to its load class.
LOAD_TYPES = {"d": HistoryLoad, "f": FullRefresh, "i": DatedLoad}
