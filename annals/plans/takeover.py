"""Migration of a legacy plain-text history table into a table that subsequent loads can update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from annals.functions.versions import END_DATE, START_DATE
from annals.sources.text_tables import TextTable
from annals.storage.definitions import TableMismatch, read_folder
from annals.storage.history import HistoryTable

_MIGRATION_COMMIT_ID = "takeover"


def migrate_text_table(ddl: str, history: HistoryTable) -> None:
    """Copy every row of the text table defined by a ``CREATE TABLE`` statement into an empty ``history``.

    The copy is published only if each partition's row count matches its line count in the legacy table. The legacy
    files are never modified. Rerunning a completed migration is a no-op, regardless of any later loads.
    """
    legacy_table = TextTable.from_definition(ddl)
    if (
        legacy_table.partition_by.names != [END_DATE]
        or START_DATE not in legacy_table.columns.names
    ):
        raise TableMismatch(
            f"a history has a column {START_DATE} and is partitioned by {END_DATE}"
        )
    history.create_for(
        StructType(
            [field for field in legacy_table.columns if field.name != START_DATE]
        )
    )
    with history.writer() as writer:
        if history.has_published(_MIGRATION_COMMIT_ID):
            return
        if not history.read().isEmpty():
            raise TableMismatch(f"table {history.name} already holds rows")
        staged = writer.stage(
            legacy_table.read(history.spark), receipt=_MIGRATION_COMMIT_ID
        )
        source_counts = _count_rows_by_partition(legacy_table.lines(history.spark))
        staged_counts = _count_rows_by_partition(read_folder(history.location, staged))
        if mismatched_partitions := sorted(
            {end_date for end_date, _ in source_counts ^ staged_counts}
        ):
            raise RuntimeError(
                f"the copy differs from {legacy_table.location} in the rows of {mismatched_partitions}"
            )
        writer.publish(staged)


def _count_rows_by_partition(df: DataFrame) -> set[tuple[str, int]]:
    return set(map(tuple, df.groupBy(END_DATE).count().collect()))
