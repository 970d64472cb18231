"""Column-level lineage tracking for table writes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from annals.functions.quoting import quote_name
from annals.operators.frames import create_local_df
from annals.storage.tables import Table

_SCHEMA = (
    "run string, target_table string, write_mode string, rows_written bigint, "
    "target_column string, source_table string, source_column string"
)

# Matches a scan node in EXPLAIN FORMATTED output, capturing its table (if any), columns and files.
_SCAN = re.compile(
    r"^\(\d+\) Scan \w+ ?(?:spark_catalog\.)?(?P<table>\S*)\n"
    r"Output(?: \[\d+\])?: \[(?P<columns>.*)\]\n"
    r"(?:Batched: .*\nLocation: \w+ \[(?P<files>.*)\])?",
    re.MULTILINE,
)
_COLUMN = re.compile(r"(.+?)#\d+L?(?:, |$)")


class LineageLog:
    """Appends one row to ``table`` for each dependency of a target column on a source column."""

    def __init__(self, table: Table, run: str):
        self.table = table
        self._run = run

    def record(
        self, written_df: DataFrame, target_table: str, mode: str, row_count: int
    ) -> None:
        entries = [
            (self._run, target_table, mode, row_count, column, *source)
            for column in written_df.columns
            for source in get_source_columns(written_df.select(quote_name(column)))
            or [(None, None)]
        ]
        self.table.append(create_local_df(written_df.sparkSession, entries, _SCHEMA))


def get_source_columns(df: DataFrame) -> list[tuple[str, str | None]]:
    """Return the (table or files, column) pairs that ``df`` reads, including columns used to filter or group.

    Relies on the optimizer's column pruning: this only lists the output columns of the plan's scan nodes.
    """
    plan = df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]
    source_columns = {
        (scan["table"] or scan["files"] or "", column)
        for scan in _SCAN.finditer(plan)
        for column in _COLUMN.findall(scan["columns"]) or [None]
    }
    return sorted(source_columns, key=str)
