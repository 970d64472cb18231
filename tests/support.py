"""Helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import inspect
import math
import reprlib
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from annals.functions.versions import OPEN_END_DATE
from annals.operators.frames import create_local_df
from annals.queries import (
    changes,
    changes_sql,
    files,
    files_sql,
    history,
    history_sql,
    loads,
    loads_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from annals.storage.locations import Location
from annals.storage.tables import Table

OPEN = OPEN_END_DATE

_SQL_MODULES = {
    changes: changes_sql,
    files: files_sql,
    history: history_sql,
    loads: loads_sql,
    reports: reports_sql,
    streams: streams_sql,
    upkeep: upkeep_sql,
}

# Maps query name to (query function, reference SQL) for every query that has reference SQL.
QUERIES_WITH_SQL = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in _SQL_MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
}

# Floating-point sums depend on the order of addition. All other values must match exactly.
_SUMMED_COLUMNS = {"amount_total"}


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop(*_args: object, **_kwargs: object) -> None:
    """Raise ``Stop``. Patch a function with this to simulate the job being killed at that call."""
    raise Stop


def make_history_df(spark: SparkSession, *versions: tuple) -> DataFrame:
    """Build a history DataFrame from ``(id, city, start, end)`` tuples."""
    return create_local_df(
        spark,
        versions,
        "id bigint, city string, start_date__ string, end_date__ string",
    )


def make_changes_df(
    spark: SparkSession, upserts: dict[int, str | None], deletes: Sequence[int] = ()
) -> DataFrame:
    """Build one batch of history changes from upserts (id to new city) and the ids to delete."""
    rows = [
        *[(key, city, False) for key, city in upserts.items()],
        *[(key, None, True) for key in deletes],
    ]
    return create_local_df(spark, rows, "id bigint, city string, deleted__ boolean")


def local_path(location: Location) -> Path:
    return Path(str(location).removeprefix("file:"))


def list_data_files(location: Location) -> set[str]:
    """Return the relative paths of all part files under a directory. Each write produces new file names."""
    root = local_path(location)
    return {str(file.relative_to(root)) for file in root.rglob("part-*")}


def drop_catalog_entry(table: Table) -> None:
    """Drop the table's catalog entry to simulate starting a new process."""
    table.spark.sql(f"DROP TABLE {table.name}")


def write_text_files(directory: Location, files: dict[str, str]) -> None:
    """Write text files to a directory from a mapping of relative path to content."""
    for name, text in files.items():
        path = local_path(directory / name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def collect_rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {frame}", frame=df
    ).first()[0]


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Run the query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that column names, column order, types and rows match the DuckDB result, ignoring row order."""
    actual = _cast_timestamps_to_utc(df.toArrow())
    expected = _cast_timestamps_to_utc(run_sql(statement, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _normalise_rows(actual)
    expected_rows = _normalise_rows(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"surplus: {_summarise_rows(extra)}; missing: {_summarise_rows(missing)}"


def _summarise_rows(rows: Counter) -> str:
    return f"{rows.total()} rows, such as {reprlib.Repr(maxlist=3, maxtuple=12, maxother=60).repr(list(rows))}"


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _normalise_rows(table: pa.Table) -> Counter:
    def normalise_value(name: str, value: object) -> object:
        if not isinstance(value, float):
            return value
        return (
            "NaN"
            if math.isnan(value)
            else round(value, 3) if name in _SUMMED_COLUMNS else value
        )

    columns = [
        [normalise_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return Counter(zip(*columns, strict=True))
