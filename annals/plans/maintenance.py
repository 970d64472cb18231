"""Table maintenance jobs. Each is safe to interrupt at any point and rerun.

Jobs that drop partitions or erase values also vacuum the superseded partitions to physically delete the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.dates import DateLike, iso_day
from annals.functions.versions import (
    END_DATE,
    OPEN_END_DATE,
    START_DATE,
    any_of,
    has_key,
    is_open,
    get_value_columns,
)
from annals.operators import integrity, scd2, timeline
from annals.operators.feeds import get_latest_per_key
from annals.operators.frames import collect_distinct_dates, create_empty_df
from annals.operators.lookups import SizedLookup
from annals.storage.history import HistoryTable
from annals.storage.publishing import TransactionalTable
from annals.storage.scratch import checkpoint
from annals.storage.tables import Table

AFTER_RUN = "after_run"


def repair(history: HistoryTable, quarantine: Table) -> None:
    """Quarantine the rows that a repair removes, then publish the repaired history.

    ``quarantine`` is partitioned by ``after_run``, the number of runs applied to the history so far. A retry
    therefore overwrites its own partition, while a later repair adds a new one.
    """
    with history.writer() as writer:
        history_df = history.read()
        removed_df = integrity.get_rows_removed_by_repair(history_df, history.keys)
        quarantine.insert(
            removed_df.withColumn(AFTER_RUN, F.lit(history.state.number)),
            overwrite=True,
        )
        repaired_df = integrity.repair_history(history_df, history.keys)
        writer.replace(history.clustered(repaired_df), history.partitions())


def roll_back(history: HistoryTable, day: DateLike) -> None:
    """Undo every run after ``day``: remove the versions they opened, and reopen those they closed.

    Runs from ``day`` on are accepted again. Commit IDs are retained, so reprocessing a feed needs a new batch name.
    """
    day = iso_day(day)
    with history.writer() as writer:
        history_df = history.read()
        opened_later = F.col(START_DATE) > day
        # An older partition is only affected if it contains a version that ends before it starts.
        inverted_end_dates = collect_distinct_dates(
            history_df.filter((F.col(END_DATE) <= day) & opened_later), END_DATE
        )
        affected_partitions = [
            *inverted_end_dates,
            *[end_date for end_date in history.partition_values() if end_date > day],
        ]
        restored_df = history_df.filter(
            history.in_partitions(affected_partitions) & ~opened_later
        ).withColumn(
            END_DATE,
            F.when(F.col(END_DATE) > day, OPEN_END_DATE).otherwise(F.col(END_DATE)),
        )
        staged = writer.stage(restored_df, list(zip(affected_partitions)))
        writer.publish(
            replace(staged, run_date=staged.run_date and min(staged.run_date, day))
        )
        history.vacuum()


def archive_before(
    history: HistoryTable, archive: TransactionalTable, cutoff: DateLike
) -> None:
    """Move the partitions that end before ``cutoff`` to ``archive``, dropping them only after they are archived."""
    archive.create_if_missing(history.read().schema)
    with history.writer() as history_writer, archive.writer() as archive_writer:
        archive.add_columns(history.read().schema)
        if expired_partitions := [
            end_date
            for end_date in history.partition_values()
            if end_date < iso_day(cutoff)
        ]:
            expired_df = (
                history.read()
                .filter(history.in_partitions(expired_partitions))
                .to(archive.read().schema)
            )
            if archived_partitions := sorted(
                set(expired_partitions) & set(archive.partition_values())
            ):
                # Keep existing archive rows without duplicating those written by an interrupted attempt.
                archived_df = archive.read().filter(
                    archive.in_partitions(archived_partitions)
                )
                expired_df = expired_df.unionByName(
                    archived_df.exceptAll(
                        expired_df.filter(history.in_partitions(archived_partitions))
                    )
                )
            archive_writer.replace(expired_df)
            history_writer.replace(
                create_empty_df(history.spark, history.read().schema),
                list(zip(expired_partitions)),
            )
        history.vacuum()


def erase_values(history: HistoryTable, keys_to_erase: DataFrame) -> None:
    """Set the value columns to null in all versions of the given keys, preserving the keys and dates.

    Only partitions that still contain such a value are rewritten, and no copy of their old files remains.
    """
    keys = history.keys
    should_erase = F.isnotnull("erased__")
    with history.writer() as writer:
        history_df = history.read()
        value_columns = get_value_columns(history_df, keys)
        erasure_lookup = SizedLookup.of(
            keys_to_erase.select(*keys).distinct().withColumn("erased__", F.lit(True)),
            keys,
        )
        populated_df = history_df.filter(
            any_of(map(F.isnotnull, value_columns))
        ).select(*keys, END_DATE)
        if affected_partitions := collect_distinct_dates(
            erasure_lookup.join(populated_df).filter(should_erase), END_DATE
        ):
            flagged_df = erasure_lookup.join(
                history_df.filter(history.in_partitions(affected_partitions))
            )
            erased_df = flagged_df.withColumns(
                {name: F.when(~should_erase, F.col(name)) for name in value_columns}
            )
            writer.replace(history.clustered(erased_df))
        history.vacuum()
        if abandoned_folders := history.abandoned_staging():
            raise RuntimeError(
                f"the working folders of killed runs may hold erased values: {abandoned_folders}"
            )


def add_placeholders(history: HistoryTable, facts: DataFrame, day: Column) -> DataFrame:
    """Insert and return an open, null-valued version for each key in ``facts`` that is missing from the history."""
    with history.writer() as writer:
        history_df = history.read()
        placeholders = checkpoint(
            scd2.build_placeholder_versions(history_df, facts, history.keys, day)
        )
        if not placeholders.isEmpty():
            writer.replace(history_df.filter(is_open()).unionByName(placeholders))
    return placeholders


def write_month_end_snapshots(
    history: DataFrame,
    keys: Sequence[str],
    first_day: DateLike,
    last_day: DateLike,
    snapshot_table: Table,
) -> None:
    """Overwrite the month-end snapshots in the given date range, in a table partitioned by ``month_end``."""
    snapshots = timeline.build_month_end_snapshots(history, keys, first_day, last_day)
    snapshot_table.create_if_missing(snapshots.schema)
    partitions_to_replace = [
        (month_end,)
        for month_end in snapshot_table.partition_values()
        if iso_day(first_day) <= month_end <= iso_day(last_day)
    ]
    snapshot_table.replace(snapshot_table.clustered(snapshots), partitions_to_replace)


def compact(
    table: TransactionalTable, keys: Sequence[str], sequence_column: str
) -> None:
    """Keep only the latest record for each key, in its original partition. Records with a null key only have
    their duplicates removed."""
    with table.writer() as writer:
        # Group null-key records by their sequence number, which also avoids skewing them into a single task.
        records = table.read().withColumn(
            "keyless__", F.when(~has_key(keys), F.col(sequence_column))
        )
        latest_df = get_latest_per_key(records, [*keys, "keyless__"], [sequence_column])
        writer.replace(table.clustered(latest_df), table.partitions())
        table.vacuum()
