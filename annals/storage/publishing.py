"""Atomically rewrite a table from its own data in a single write, so that readers only see committed runs.

Each partition is double-buffered across two directories, called *sides*. A run overwrites the inactive side, then
commits by writing the new table state to one small file. A crash before the commit changes nothing, and a crash after
it loses nothing. The catalog is then switched to all the new directories in one operation. The other side retains
the previous data for in-flight readers until the next run. Stored alongside the definitions and states are::

    <location>.runs/leases/     write leases
    <location>.runs/published/  commit markers for runs that have a commit ID (``receipt``)
"""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from annals.functions.quoting import quote_text
from annals.session import default_setting
from annals.storage.definitions import (
    SIDE,
    TableDefinition,
    TableState,
    TableMismatch,
    bookkeeping,
    partition_of,
    partition_path,
    list_partition_paths,
    side_folder,
)
from annals.storage.formats import PARQUET, FileFormat
from annals.storage.leases import Lease
from annals.storage.locations import Location
from annals.storage.tables import Table

_COMMIT_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
_SPARK_STAGING = ".spark-staging-"
# Concurrent file writers let a task skip sorting all open rows just to separate them from the few it closes.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Prevents a thread that read a stale state from reverting the catalog to it.
_catalog_lock = threading.RLock()


class TransactionalTable(Table):
    """A table that is updated in atomic commits. Read it through the catalog or with :func:`read_folder`."""

    # Partitions that stay registered even when a run leaves them empty.
    permanent_partitions: Sequence[tuple[str, ...]] = ()
    lease_type = Lease

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | Location,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, name, location, partition_by, file_format)
        self.bookkeeping = bookkeeping(self.location)
        self.state = TableState()
        # Only writers need to update a shared metastore, but an in-memory catalog misses other sessions' commits.
        self._has_own_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )

    def create_if_missing(self, schema: Iterable[StructField] = ()) -> bool:
        created = super().create_if_missing(schema)
        if created:
            self.add_partitions(self.permanent_partitions)
            self.catch_up()
        return created

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Its files are retained through the next run."""
        self.create_if_missing()
        if self._has_own_catalog:
            self.catch_up()
        return super().read()

    def insert(self, rows: DataFrame, overwrite: bool) -> None:
        """Append or overwrite in a single commit. Appending rewrites the affected partitions."""
        self.create_if_missing(rows.schema)
        with self.writer() as writer:
            rows, existing_df = self.in_table_order(rows), self.read()
            if not overwrite and (
                self.location.first_file() or existing_df.inputFiles()
            ):
                rows = rows.union(
                    existing_df.filter(
                        self.among(rows.agg(self.partitions_met()).first()[0])
                    )
                )
            writer.replace(rows)

    @contextmanager
    def writer(self) -> Iterator[Writer]:
        """Block until the write lease is acquired, recover from any interrupted run, and yield a writer."""
        self.create_if_missing()
        if self.definition.file_format.source == "hive":
            raise TableMismatch(
                f"table {self.name} is Hive text, which cannot hold every value; take it over first"
            )
        with self.lease_type(self.bookkeeping / "leases") as lease:
            self._list_columns(TableDefinition.recorded(self.location).columns)
            self.finish_run()
            if lease.took_over:
                self._shut_out_previous_writer(lease)
            yield Writer(self, lease)

    def recover(self) -> None:
        """Complete a run that was interrupted after its commit, using only its persisted state."""
        with self.writer():
            pass

    def finish_run(self) -> None:
        """Run the idempotent post-commit steps: sync the catalog and write the commit marker."""
        self.catch_up()
        if self.state.receipt:
            self._receipt(self.state.receipt).claim()

    def catch_up(self) -> None:
        """Sync the catalog with the latest committed state."""
        with _catalog_lock:
            state = self.state.latest(self.location)
            if state is not self.state:
                self._list_columns(TableDefinition.recorded(self.location).columns)
                self._point_at(
                    {
                        path: side
                        for path, (side, version) in state.places.items()
                        if version > self.state.number
                    }
                )
                self.state = state

    def has_published(self, receipt: str) -> bool:
        return (
            self._receipt(receipt).exists()
            or self.state.latest(self.location).receipt == receipt
        )

    def abandoned_staging(self) -> list[str]:
        """List Spark staging directories orphaned by runs killed mid-write. The caller must hold the lease."""
        return [
            str(self.location / name)
            for name in self.location.names(True)
            if name.startswith(_SPARK_STAGING)
        ]

    def vacuum(self) -> None:
        """Empty partition directories that contain superseded or uncommitted data. The caller must hold the lease."""
        superseded_paths = self.state.places.keys() & list_partition_paths(
            self.location, self.partition_by
        )
        stale_dirs = [self.location / path for path in superseded_paths if path]
        for side in (
            name.removeprefix(SIDE).lstrip("=")
            for name in self.location.names()
            if name.startswith(SIDE)
        ):
            unused_paths = set(
                list_partition_paths(self.side(side), self.partition_by)
            ) - set(self.state.paths_on(side))
            stale_dirs += [self.side(side) / path for path in unused_paths]
        self._empty_partitions(stale_dirs)

    def side(self, side: str) -> Location:
        return side_folder(self.location, side, self.partition_by)

    def _shut_out_previous_writer(self, lease: Lease) -> None:
        """Fence the previous writer, which may only have stalled: use up its state number and switch to new sides."""
        new_sides = (f"a{lease.number}", f"b{lease.number}")
        Writer(self, lease).publish(
            replace(self.state, number=self.state.number + 1, sides=new_sides)
        )
        self.vacuum()

    def _receipt(self, name: str) -> Location:
        if not _COMMIT_ID_PATTERN.fullmatch(name):
            raise ValueError(
                f"run names consist of letters, digits, '-' and '_', unlike {name!r}"
            )
        return self.bookkeeping / "published" / name

    def _point_at(self, side_by_path: Mapping[str, str | None]) -> None:
        if not side_by_path:
            return
        if not self.partition_by:
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} SET LOCATION {quote_text(self.side(side_by_path['']))}"
            )
            return
        # Partitions are empty when added to or dropped from the catalog, so readers only see the location update.
        empty_dir = self.bookkeeping / "empty"
        locations = {
            partition_of(path): self.side(side) / path if side else empty_dir
            for path, side in side_by_path.items()
        }
        self.add_partitions(locations, empty_dir.make_folder())
        self._relocate(locations)
        dropped_partitions = [
            values for values, location in locations.items() if location is empty_dir
        ]
        self._unlist_partitions(
            [
                values
                for values in dropped_partitions
                if values not in self.permanent_partitions
            ]
        )

    def _relocate(self, locations: Mapping[tuple[str, ...], Location]) -> None:
        """Update multiple partition locations in one catalog operation. SQL can only update one at a time."""
        jvm = self.spark._jvm
        session_state = self.spark._jsparkSession.sessionState()
        catalog = session_state.catalog()
        table_id = session_state.sqlParser().parseTableIdentifier(self._sql_name)
        to_map = jvm.PythonUtils.toScalaMap
        some = jvm.scala.Some
        hadoop_path = jvm.org.apache.hadoop.fs.Path
        specs = [
            to_map(dict(zip(self.partition_by, values, strict=True)))
            for values in locations
        ]
        template = catalog.getPartition(table_id, specs[0])
        storage = template.storage()
        format_args = (
            storage.inputFormat(),
            storage.outputFormat(),
            storage.serde(),
            storage.compressed(),
            storage.properties(),
        )
        metadata_args = (
            to_map({}),
            template.createTime(),
            template.lastAccessTime(),
            jvm.scala.Option.empty(),
        )
        updated_partitions = [
            template.copy(
                spec,
                storage.copy(some(hadoop_path(str(location)).toUri()), *format_args),
                *metadata_args,
            )
            for spec, location in zip(specs, locations.values(), strict=True)
        ]
        catalog.alterPartitions(table_id, jvm.PythonUtils.toSeq(updated_partitions))
        self.refresh()


class Writer:
    """Commits runs while a table's lease is held. Obtain one from :meth:`TransactionalTable.writer`."""

    def __init__(self, table: TransactionalTable, lease: Lease):
        self._table = table
        self._lease = lease

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[Sequence[str]] = (),
        receipt: str | None = None,
    ) -> None:
        """Overwrite every partition present in ``rows``, and drop any of ``partitions`` that receive no rows.

        An unpartitioned table is fully replaced. ``receipt`` is the commit ID for :meth:`TransactionalTable.has_published`.
        """
        self.publish(self.stage(rows, partitions, receipt))

    def stage(
        self,
        rows: DataFrame,
        partitions: Sequence[Sequence[str]] = (),
        receipt: str | None = None,
    ) -> TableState:
        """Write ``rows`` to the inactive side and return the state to commit. First phase of :meth:`replace`."""
        table, state = self._table, self._table.state
        side_a, side_b = state.sides
        paths_on_a = set(state.paths_on(side_a))
        rows = table.in_table_order(rows)
        file_format = table.definition.file_format
        self._lease.confirm()
        if table.partition_by:
            observation = Observation()
            inactive_side = F.when(
                table.among(map(partition_of, paths_on_a)), side_b
            ).otherwise(side_a)
            writer = file_format.writer(
                rows.observe(
                    observation, table.partitions_met().alias("written")
                ).withColumn(SIDE, inactive_side)
            )
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                SIDE, *table.partition_by
            )
            with default_setting(rows.sparkSession, _OPEN_FILES_SETTING, "4"):
                writer.save(str(table.location), mode="overwrite")
            written_paths = [
                partition_path(table.partition_by, values)
                for values in observation.get["written"]
            ]
        else:
            file_format.writer(rows).save(
                str(table.side(side_b if paths_on_a else side_a)), mode="overwrite"
            )
            written_paths = [""]
        side_by_path = dict.fromkeys(
            partition_path(table.partition_by, values) for values in partitions
        )
        side_by_path |= {
            path: side_b if path in paths_on_a else side_a for path in written_paths
        }
        partition_updates = {
            path: (side, state.number + 1) for path, side in side_by_path.items()
        }
        return TableState(
            state.number + 1,
            {**state.places, **partition_updates},
            receipt,
            state.run_date,
        )

    def publish(self, state: TableState) -> None:
        """Commit ``state`` and sync the catalog. Second phase of :meth:`replace`."""
        self._lease.confirm()
        state.record(self._table.location)
        self._table.finish_run()

    def extend(self, rows: DataFrame) -> None:
        """Append files to existing partitions without a commit. Not atomic: a crash may leave a partial write."""
        self._lease.confirm()
        Table.insert(self._table, rows, overwrite=False)
