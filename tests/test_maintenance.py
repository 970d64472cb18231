"""Tests for maintenance jobs: effects on data files, recovery from interruption and idempotency."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from annals.operators.frames import create_local_df
from annals.operators.integrity import audit_history
from annals.plans import maintenance
from annals.plans.takeover import migrate_text_table
from annals.plans.withdrawal import DeliveryLog
from annals.sources.text_tables import TextTable
from annals.storage.definitions import TableMismatch, read_folder
from annals.storage.history import HistoryTable
from annals.storage.publishing import TransactionalTable, Writer
from annals.storage.tables import Table
from tests.support import (
    OPEN,
    Stop,
    make_changes_df,
    list_data_files,
    day,
    make_history_df,
    write_text_files,
    local_path,
    collect_rows,
    stop,
)

JAN = "2024-01-01"
FEB = "2024-02-01"
MAR = "2024-03-01"
APR = "2024-04-01"
VERSIONS = [
    *[(1, "Oslo", JAN, FEB)] * 2,
    (1, "Rome", FEB, OPEN),
    (2, "Bern", JAN, MAR),
    (3, "Riga", JAN, OPEN),
]


@pytest.fixture
def history(spark, workspace) -> HistoryTable:
    table = HistoryTable(*workspace.place("history"), ["id"])
    table.append(make_history_df(spark, *VERSIONS))
    return table


def read_parquet_column_values(location, column: str) -> Counter:
    """Count a column's values across all Parquet files under ``location``, bypassing the catalog."""
    tables = [
        pq.ParquetFile(file).read()
        for file in local_path(location).rglob("part-*.parquet")
    ]
    return Counter(
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    )


def test_repair_accounts_for_every_row_and_leaves_only_gaps(workspace, awkward_lake):
    history = workspace.stored_history(awkward_lake)
    quarantine = Table(*workspace.place("removed"), ["after_run"])
    original_count = history.read().count()
    maintenance.repair(history, quarantine)
    repaired_rows = collect_rows(history.read())
    quarantined_rows = collect_rows(quarantine.read())
    assert (
        repaired_rows.total() + quarantine.read().agg(F.sum("copies")).first()[0]
        == original_count
    )
    assert {row.issue for row in audit_history(history.read(), ["id"]).collect()} == {
        "gap"
    }

    maintenance.repair(history, quarantine)
    assert (collect_rows(history.read()), collect_rows(quarantine.read())) == (
        repaired_rows,
        quarantined_rows,
    )


def test_rollback_reverts_later_runs_and_drops_their_partitions(spark, history):
    history.apply(make_changes_df(spark, {1: "Kyiv", 4: "Kyiv"}, deletes=[3]), APR)
    for _ in range(2):
        maintenance.roll_back(history, MAR)
        assert collect_rows(history.read()) == Counter(VERSIONS)
    assert history.partition_values() == [FEB, MAR, OPEN]
    assert read_parquet_column_values(history.location, "city") == Counter(
        city for _, city, _, _ in VERSIONS
    )


def test_archiving_recovers_from_interruption_between_copy_and_drop(
    workspace, history, monkeypatch
):
    archive = TransactionalTable(*workspace.place("archive"), ["end_date__"])
    original_replace = Writer.replace
    retained_files = {
        name for name in list_data_files(history.location) if FEB not in name
    }
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Writer, "replace", lambda *args: stop(original_replace(*args)))
        maintenance.archive_before(history, archive, MAR)
    assert collect_rows(history.read()) == Counter(VERSIONS)

    for _ in range(2):
        maintenance.archive_before(history, archive, MAR)
        assert (collect_rows(archive.read()), collect_rows(history.read())) == (
            Counter(VERSIONS[:2]),
            Counter(VERSIONS[2:]),
        )
    assert retained_files <= list_data_files(history.location)
    assert "Oslo" not in read_parquet_column_values(history.location, "city")


def test_archiving_propagates_new_history_columns(spark, workspace, history):
    archive = TransactionalTable(*workspace.place("archive"), ["end_date__"])
    maintenance.archive_before(history, archive, MAR)
    history.apply(
        make_changes_df(spark, {3: "Riga"}).withColumn("tier", F.lit("gold")), MAR
    )
    history.apply(
        make_changes_df(spark, {3: "Riga"}).withColumn("tier", F.lit("tin")), APR
    )
    maintenance.archive_before(history, archive, "2024-05-01")
    assert collect_rows(
        read_folder(archive.location).filter("id = 3").select("tier")
    ) == {(None,): 1, ("gold",): 1}


def test_erasure_removes_values_from_all_files(spark, workspace, history):
    history.apply(make_changes_df(spark, {3: "Riga"}), APR)
    unaffected_files = list_data_files(history.side("a") / f"end_date__={MAR}")
    requests_df = create_local_df(spark, [(1,), (1,), (None,), (99,)], "id bigint")
    maintenance.erase_values(history, requests_df)
    assert read_parquet_column_values(workspace.folder, "city") == {
        None: 3,
        "Bern": 1,
        "Riga": 1,
    }
    assert (
        list_data_files(history.side("a") / f"end_date__={MAR}")
        == unaffected_files
        != set()
    )

    files_after_erasure = list_data_files(history.location)
    maintenance.erase_values(history, requests_df)
    assert list_data_files(history.location) == files_after_erasure


def test_erasure_raises_on_staging_files_left_by_crashed_run(spark, history):
    history.read().write.parquet(str(history.location / ".spark-staging-crashed"))
    with pytest.raises(RuntimeError, match="crashed"):
        maintenance.erase_values(history, create_local_df(spark, [(1,)], "id bigint"))


def test_add_placeholders_is_idempotent(spark, history):
    facts_df = create_local_df(
        spark,
        [(2, day(APR)), (9, day(MAR)), (9, day(FEB)), (None, day(JAN))],
        "id bigint, on date",
    )
    assert collect_rows(
        maintenance.add_placeholders(history, facts_df, F.col("on"))
    ) == {(9, None, FEB, OPEN): 1}
    assert maintenance.add_placeholders(history, facts_df, F.col("on")).isEmpty()
    assert collect_rows(history.read()) == Counter([*VERSIONS, (9, None, FEB, OPEN)])


def test_month_end_snapshots_overwrite_only_requested_months(spark, workspace):
    snapshots = Table(*workspace.place("snapshots"), ["month_end"])
    maintenance.write_month_end_snapshots(
        make_history_df(spark, (1, "Oslo", JAN, OPEN)), ["id"], JAN, APR, snapshots
    )
    maintenance.write_month_end_snapshots(
        make_history_df(spark, (1, "Rome", JAN, MAR)), ["id"], FEB, APR, snapshots
    )
    assert collect_rows(snapshots.read()) == Counter(
        [(1, "Oslo", day("2024-01-31")), (1, "Rome", day("2024-02-29"))]
    )


def test_compaction_recovers_from_interruption_and_drops_empty_partitions(
    spark, workspace, monkeypatch
):
    records = [
        (1, 1, day(JAN)),
        (2, 1, day(FEB)),
        (3, None, day(FEB)),
        (3, None, day(FEB)),
        (4, None, day(FEB)),
    ]
    table = TransactionalTable(*workspace.place("records"), ["load_date"])
    table.append(
        create_local_df(spark, records, "seq bigint, id bigint, load_date date")
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_unlist_partitions", stop)
        maintenance.compact(table, ["id"], "seq")
    maintenance.compact(table, ["id"], "seq")
    assert table.partition_values() == [FEB]
    assert read_parquet_column_values(workspace.folder, "seq") == Counter([2, 3, 4])


def test_withdraw_rebuilds_history_without_the_delivery(spark, history):
    day1 = "2024-04-01"
    day2 = "2024-04-02"
    day3 = "2024-04-03"
    records = [
        (1, "Kyiv", False, day(day1)),
        (3, None, True, day(day1)),
        (1, "Kyiv", False, day(day2)),
    ]
    feed_df = create_local_df(
        spark, records, "id bigint, city string, deleted__ boolean, run_date__ date"
    )
    DeliveryLog(history).load(feed_df)
    closed_files = {
        name for name in list_data_files(history.location) if FEB in name or MAR in name
    }

    for _ in range(2):
        assert set(collect_rows(DeliveryLog(history).withdraw(day1))) == {
            *[
                (1, "Rome", FEB, day1, 1, 0),
                (1, "Kyiv", day1, OPEN, 1, 0),
                (3, "Riga", JAN, day1, 1, 0),
            ],
            *[
                (1, "Rome", FEB, day2, 0, 1),
                (1, "Kyiv", day2, OPEN, 0, 1),
                (3, "Riga", JAN, OPEN, 0, 1),
            ],
        }
    next_delivery_df = make_changes_df(spark, {4: "Bern"}).withColumn(
        "run_date__", F.lit(day(day3))
    )
    DeliveryLog(history).load(feed_df.union(next_delivery_df))
    changed_rows = [
        (1, "Rome", FEB, day2),
        (1, "Kyiv", day2, OPEN),
        (4, "Bern", day3, OPEN),
    ]
    assert collect_rows(history.read()) == Counter(
        [*VERSIONS[:2], *VERSIONS[3:], *changed_rows]
    )
    assert closed_files == {
        name for name in list_data_files(history.location) if FEB in name or MAR in name
    }

    maintenance.erase_values(history, create_local_df(spark, [(1,)], "id bigint"))
    with pytest.raises(TableMismatch, match="more than its logged deliveries"):
        DeliveryLog(history).withdraw(day2)


def make_legacy_table_ddl(location) -> str:
    return f"""create external table `old`.h (`id` bigint comment 'a (key)', city string, start_date__ string)
        partitioned by (end_date__ string) row format delimited fields terminated by '\\t'
        stored as textfile location '{location}'"""


def test_text_table_is_migrated_once_and_accepts_new_loads(spark, workspace):
    legacy_dir = workspace.folder / "old"
    history = HistoryTable(*workspace.place("history"), ["id"])
    files = {
        f"end_date__={FEB}/0": f'1\t"Oslo \t{JAN}\n\\N\t\t{JAN}\n',
        f"end_date__={OPEN}/0": f"1\t\\N\t{FEB}\n",
    }
    write_text_files(legacy_dir, files)
    migrate_text_table(make_legacy_table_ddl(legacy_dir), history)
    history.apply(make_changes_df(spark, {}, deletes=[1]), MAR)
    migrate_text_table(make_legacy_table_ddl(legacy_dir), history)
    assert collect_rows(history.read()) == Counter(
        [(1, '"Oslo ', JAN, FEB), (None, "", JAN, FEB), (1, None, FEB, MAR)]
    )
    assert {name: (legacy_dir / name).read_text() for name in files} == files


@pytest.mark.parametrize("line", [f"one\tOslo\t{JAN}", f"1\tOslo\tEast\t{JAN}"])
def test_migration_with_malformed_row_publishes_nothing(workspace, line):
    history = HistoryTable(*workspace.place("history"), ["id"])
    write_text_files(
        workspace.folder / "old", {f"end_date__={OPEN}/0": f"2\tRome\t{JAN}\n{line}"}
    )
    with pytest.raises(PySparkException, match="cannot hold one|not 3 fields"):
        migrate_text_table(make_legacy_table_ddl(workspace.folder / "old"), history)
    assert history.read().isEmpty()


def test_migration_with_missing_row_publishes_nothing(workspace, monkeypatch):
    history = HistoryTable(*workspace.place("history"), ["id"])
    original_read = TextTable.read
    write_text_files(
        workspace.folder / "old", {f"end_date__={OPEN}/0": f"2\tRome\t{JAN}\n" * 2}
    )
    monkeypatch.setattr(
        TextTable, "read", lambda *args: original_read(*args).distinct()
    )
    with pytest.raises(RuntimeError, match=OPEN):
        migrate_text_table(make_legacy_table_ddl(workspace.folder / "old"), history)
    assert history.read().isEmpty()
