"""Target tables for change data: an SCD Type 2 history table and a current-state table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from annals.functions.dates import DateLike, iso_day
from annals.functions.versions import END_DATE, OPEN_END_DATE, START_DATE, is_open
from annals.operators import scd2
from annals.operators.feeds import ARRIVAL_SEQ, IS_DELETED, RUN_DATE, get_record_schema
from annals.operators.frames import collect_distinct_dates
from annals.operators.lookups import SizedLookup
from annals.operators.skew import HotKeys, find_hot_keys
from annals.storage.definitions import TableMismatch
from annals.storage.formats import PARQUET, FileFormat
from annals.storage.locations import Location
from annals.storage.publishing import TransactionalTable

log = logging.getLogger(__name__)


class HistoryTable(TransactionalTable):
    """An SCD Type 2 history table, partitioned by ``end_date__``.

    A run reads and rewrites only the open partition and the partition for its run date. Older closed
    partitions, which make up most of the table, are neither read nor written.
    """

    permanent_partitions = ((OPEN_END_DATE,),)

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | Location,
        keys: Sequence[str],
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, name, location, [END_DATE], file_format)
        self.keys = list(keys)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        location: str | Location,
        keys: Sequence[str],
    ) -> HistoryTable:
        """Open an existing history table, registering it from storage if it is missing from the catalog."""
        table = cls(spark, name, location, keys)
        table.create_if_missing()
        return table

    def create_for(self, record_schema: StructType) -> None:
        """Create the table for the given key and value columns, or evolve the existing schema to include them.

        A schema that omits an existing column is rejected, since every new version would lose that column's value.
        """
        schema = StructType(
            [
                *record_schema,
                StructField(START_DATE, StringType()),
                StructField(END_DATE, StringType()),
            ]
        )
        self.create_if_missing(schema)
        incoming_columns = {name.lower() for name in schema.names}
        if missing_columns := [
            name
            for name in self.definition.columns
            if name.lower() not in incoming_columns
        ]:
            raise TableMismatch(
                f"table {self.name} has a column {missing_columns[0]!r} that these records lack"
            )
        self.add_columns(record_schema)

    def check_run_date(self, run_date: DateLike) -> None:
        """Reject a date earlier than the last run date, which would close versions before their start date."""
        last_run_date = self.state.latest(self.location).run_date
        if last_run_date and iso_day(run_date) < last_run_date:
            raise TableMismatch(
                f"table {self.name} has a run of {last_run_date}; roll it back before a run of {run_date}"
            )

    def apply(
        self,
        changes_df: DataFrame,
        run_date: DateLike,
        batch: str | None = None,
        overwrite_columns: Sequence[str] = (),
        size: int | None = None,
    ) -> dict[str, int]:
        """Apply one run's changes and return the number of versions per outcome.

        Creates the table if needed and adds any new columns from ``changes_df``. A ``batch`` ID makes the call
        idempotent, no matter how often or how late it is retried. If known, pass the ``size`` of the changes,
        as for :class:`SizedLookup`, so that a small change set can be applied without shuffling the table.
        """
        is_small = (
            size is not None and SizedLookup(changes_df, self.keys, size).is_small
        )

        def compute_outcomes(history_df: DataFrame) -> DataFrame:
            hot_keys = None if is_small else self._hot_keys
            return scd2.compute_run_outcomes(
                history_df,
                changes_df,
                self.keys,
                run_date,
                overwrite_columns,
                hot_keys,
                is_small,
            )

        return self._run(changes_df, [iso_day(run_date)], batch, compute_outcomes)

    def replay(
        self, daily_changes_df: DataFrame, batch: str | None = None
    ) -> dict[str, int]:
        """Like :meth:`apply`, but apply multiple days of changes in a single rewrite."""
        return self._run(
            daily_changes_df,
            collect_distinct_dates(daily_changes_df, RUN_DATE),
            batch,
            lambda history_df: scd2.compute_replay_outcomes(
                history_df, daily_changes_df, self.keys, hot=self._hot_keys
            ),
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Colocate each closed partition's rows, and salt the much larger open partition across all tasks."""
        salt = F.when(is_open(), F.xxhash64(F.spark_partition_id(), "*"))
        return (
            df.withColumn("spread__", salt)
            .hint("rebalance", END_DATE, "spread__")
            .drop("spread__")
        )

    @cached_property
    def _hot_keys(self) -> HotKeys:
        """Hot keys among the open rows. Safe to cache because a run opens at most one row per key."""
        return find_hot_keys(self.read().filter(is_open()), self.keys)

    def _run(
        self,
        changes_df: DataFrame,
        run_dates: Sequence[str],
        batch: str | None,
        compute_outcomes: Callable[[DataFrame], DataFrame],
    ) -> dict[str, int]:
        self.create_for(record_schema := get_record_schema(changes_df))
        with self.writer() as writer:
            # Recheck the schema under the lease, since the previous writer may have added a column.
            self.create_for(record_schema)
            if not run_dates or (batch and self.has_published(batch)):
                return {}
            self.check_run_date(run_dates[0])
            history_df = self.read()
            observation = Observation()
            count_exprs = [
                F.count_if(F.col(scd2.OUTCOME) == outcome).alias(outcome)
                for outcome in scd2.OUTCOMES
            ]
            outcomes_df = (
                compute_outcomes(history_df)
                .observe(observation, *count_exprs)
                .drop(scd2.OUTCOME)
            )
            # Include rows that earlier runs closed on the same dates, since those partitions are overwritten.
            output_df = outcomes_df.unionByName(
                history_df.filter(self.in_partitions(run_dates))
            )
            writer.publish(
                replace(
                    writer.stage(output_df, [[OPEN_END_DATE]], batch),
                    run_date=run_dates[-1],
                )
            )
        log.info("%s on %s: %s", self.name, ", ".join(run_dates), observation.get)
        return observation.get


class CurrentTable(TransactionalTable):
    """A current-state table with one row per key. ``arrival_column`` holds its latest record's sequence number."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | Location,
        keys: Sequence[str],
        arrival_column: str,
    ):
        super().__init__(spark, name, location)
        self.keys = list(keys)
        self.arrival_column = arrival_column

    def merge(self, changes_df: DataFrame) -> None:
        """Apply upserts and deletes in a single commit. The merge is idempotent."""
        upserts_df = (
            changes_df.filter(~F.col(IS_DELETED))
            .drop(IS_DELETED)
            .withColumnRenamed(ARRIVAL_SEQ, self.arrival_column)
        )
        self.create_if_missing(upserts_df.schema)
        self.add_columns(upserts_df.schema)
        with self.writer() as writer:
            writer.replace(
                self.read()
                .join(changes_df, self.keys, "left_anti")
                .unionByName(upserts_df)
            )
