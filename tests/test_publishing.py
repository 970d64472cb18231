"""Tests for table consistency under interrupted, repeated and concurrent runs."""

from __future__ import annotations

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from annals.operators import timeline
from annals.operators.frames import create_local_df
from annals.plans import maintenance
from annals.storage.definitions import TableState, TableMismatch, read_folder
from annals.storage.formats import FileFormat
from annals.storage.history import CurrentTable, HistoryTable
from annals.storage.leases import LEASE_SECONDS_SETTING, Lease, LeaseLost
from annals.storage.publishing import TransactionalTable, Writer
from annals.storage.tables import Table, parse_catalog_format
from tests.support import (
    OPEN,
    Stop,
    make_changes_df,
    list_data_files,
    drop_catalog_entry,
    make_history_df,
    write_text_files,
    collect_rows,
    stop,
)

OLD = "2020-01-10"
CLOSED = "2021-01-01"
RUN = "2024-03-05"
HISTORY_BEFORE = [
    (1, "Bern", OLD, CLOSED),
    (1, "Oslo", CLOSED, OPEN),
    (1, "Oslo", CLOSED, OPEN),
    (2, "Riga", OLD, OPEN),
]
HISTORY_AFTER = [
    HISTORY_BEFORE[0],
    (1, "Oslo", CLOSED, RUN),
    (1, "Oslo", CLOSED, RUN),
    (1, "Rome", RUN, OPEN),
    HISTORY_BEFORE[-1],
]


@pytest.fixture
def history(spark, workspace) -> HistoryTable:
    table = HistoryTable(*workspace.place("history"), ["id"])
    table.append(make_history_df(spark, *HISTORY_BEFORE))
    return table


@pytest.fixture
def move(spark):
    """Return the change that transforms ``HISTORY_BEFORE`` into ``HISTORY_AFTER``."""
    return make_changes_df(spark, {1: "Rome"})


def reopen_table(history: HistoryTable) -> HistoryTable:
    """Drop the table's catalog entry and reopen it to simulate an application restart."""
    drop_catalog_entry(history)
    return HistoryTable.open(
        history.spark, history.name, history.location, history.keys
    )


def test_apply_returns_outcome_counts(history, move):
    outcome_counts = {
        outcome: count for outcome, count in history.apply(move, RUN).items() if count
    }
    assert outcome_counts == {"as_is": 1, "superseded": 2, "new_version": 1}
    assert collect_rows(history.read()) == Counter(HISTORY_AFTER)


def test_apply_and_current_view_skip_closed_partitions(history, move):
    closed_dir = history.side("a") / f"end_date__={CLOSED}"
    write_text_files(
        closed_dir,
        dict.fromkeys(
            list_data_files(closed_dir), "deliberately corrupted for the test"
        ),
    )
    files_before = list_data_files(closed_dir)
    history.refresh()
    history.apply(move, RUN)
    assert set(collect_rows(timeline.get_current_view(history.read()))) == {
        (1, "Rome", RUN),
        (2, "Riga", OLD),
    }
    assert list_data_files(closed_dir) == files_before != set()


def test_open_partition_is_registered_even_when_empty(spark, workspace, history):
    new_table = HistoryTable(*workspace.place("new"), ["id"])
    new_table.apply(make_changes_df(spark, {}, deletes=[1]), RUN)
    assert new_table.partition_values() == [OPEN]
    history.apply(make_changes_df(spark, {}, deletes=[1, 2]), RUN)
    assert history.partition_values() == [CLOSED, RUN, OPEN]
    assert timeline.get_current_view(reopen_table(history).read()).isEmpty()


def test_same_day_runs_preserve_previously_closed_versions(spark, history):
    for city in ["Rome", "Kyiv", "Rome", "Kyiv"]:
        history.apply(make_changes_df(spark, {2: city}), RUN)
    assert collect_rows(history.read().filter("id = 2")) == {
        (2, "Riga", OLD, RUN): 1,
        (2, "Rome", RUN, RUN): 2,
        (2, "Kyiv", RUN, RUN): 1,
        (2, "Kyiv", RUN, OPEN): 1,
    }


def test_replayed_batch_is_skipped_even_after_later_batches(spark, history, move):
    history.apply(move, RUN, batch="first")
    history.apply(make_changes_df(spark, {1: "Kyiv"}), RUN, batch="second")
    rows_before_replay = collect_rows(history.read())
    assert reopen_table(history).apply(move, RUN, batch="first") == {}
    assert collect_rows(history.read()) == rows_before_replay


@pytest.mark.parametrize(
    ("owner", "step", "in_catalog", "stored"),
    [
        (Writer, "publish", HISTORY_BEFORE, HISTORY_BEFORE),
        (TableState, "record", HISTORY_BEFORE, HISTORY_BEFORE),
        (Table, "add_partitions", HISTORY_BEFORE, HISTORY_AFTER),
        (TransactionalTable, "_relocate", HISTORY_BEFORE, HISTORY_AFTER),
        (Table, "refresh", HISTORY_AFTER, HISTORY_AFTER),
        (Table, "_unlist_partitions", HISTORY_AFTER, HISTORY_AFTER),
    ],
)
def test_readers_see_consistent_snapshot_after_interruption_at_any_step(
    spark, history, move, monkeypatch, owner, step, in_catalog, stored
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(owner, step, stop)
        history.apply(move, RUN, batch="feed")
    assert collect_rows(spark.table(history.name)) == Counter(in_catalog)
    assert (
        collect_rows(read_folder(history.location))
        == collect_rows(history.read())
        == Counter(stored)
    )

    reopened_table = reopen_table(history)
    assert collect_rows(reopened_table.read()) == Counter(stored)
    reopened_table.apply(move, RUN, batch="feed")
    assert collect_rows(reopened_table.read()) == Counter(HISTORY_AFTER)
    assert not reopened_table.abandoned_staging() and not list_data_files(
        reopened_table.bookkeeping
    )


def test_recovers_partially_published_run_without_source_feed(
    spark, history, move, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(TransactionalTable, "_relocate", stop)
        history.apply(move, RUN, batch="feed")
    assert collect_rows(timeline.get_current_view(spark.table(history.name))) == {
        (1, "Oslo", CLOSED): 2,
        (2, "Riga", OLD): 1,
    }

    HistoryTable(spark, history.name, history.location, ["id"]).recover()
    assert collect_rows(spark.table(history.name)) == Counter(HISTORY_AFTER)
    assert history.has_published("feed")


def test_staged_files_are_published_in_place(history, move, monkeypatch):
    files_before = list_data_files(history.location)
    staged_files = set()
    original_publish = Writer.publish
    monkeypatch.setattr(
        Writer,
        "publish",
        lambda *args: staged_files.update(list_data_files(history.location))
        or original_publish(*args),
    )
    history.apply(move, RUN)
    rows = (
        history.read()
        .filter(f"end_date__ != '{CLOSED}'")
        .select("_metadata.file_path")
        .collect()
    )
    assert {
        row.file_path.partition("/history/")[2] for row in rows
    } == staged_files - files_before
    assert list_data_files(history.location) == staged_files


def test_out_of_order_run_is_rejected_until_later_run_is_rolled_back(history, move):
    history.apply(move, RUN)
    with pytest.raises(TableMismatch, match=f"has a run of {RUN}"):
        reopen_table(history).apply(move, "2024-03-01")
    maintenance.roll_back(history, "2024-02-29")
    history.apply(move, "2024-03-01")
    assert history.partition_values() == [CLOSED, "2024-03-01", OPEN]


def test_staging_failure_cleans_up_and_leaves_table_unchanged(history):
    failing_df = history.read().withColumn(
        "city", F.when(F.col("id") == 2, F.raise_error("no")).otherwise("x")
    )
    with history.writer() as writer, pytest.raises(PySparkException):
        writer.replace(failing_df)
    assert collect_rows(history.read()) == Counter(HISTORY_BEFORE)
    assert history.abandoned_staging() == []


def test_rejects_path_traversal_in_batch_name(history, move):
    with pytest.raises(ValueError, match="run names"):
        history.apply(move, RUN, batch="../../other")


def test_concurrent_runs_do_not_lose_updates(spark, history):
    def insert(key: int) -> None:
        HistoryTable(spark, history.name, history.location, ["id"]).apply(
            make_changes_df(spark, {key: "Kyiv"}), RUN
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(insert, range(10, 14)))
    assert collect_rows(history.read()) == Counter(
        [*HISTORY_BEFORE, *[(key, "Kyiv", RUN, OPEN) for key in range(10, 14)]]
    )


def test_reader_keeps_its_snapshot_after_concurrent_write(history, move):
    snapshot_df = read_folder(history.location)
    history.apply(move, RUN)
    assert collect_rows(snapshot_df) == Counter(HISTORY_BEFORE)


def test_rewrite_preserves_column_added_by_another_process(spark, workspace, history):
    other_table = HistoryTable(
        spark, f"{workspace.database}.other_catalog", history.location, ["id"]
    )
    other_table.apply(
        make_changes_df(spark, {2: "Riga"}).withColumn("tier", F.lit("gold")), RUN
    )
    maintenance.roll_back(history, RUN)
    assert collect_rows(history.read().dropna(subset="tier").select("id", "tier")) == {
        (2, "gold"): 1
    }


def test_append_preserves_existing_rows(spark, history):
    history.append(
        make_history_df(spark, *HISTORY_AFTER).select(
            "city", "end_date__", "start_date__", "id"
        )
    )
    assert collect_rows(reopen_table(history).read()) == Counter(
        HISTORY_BEFORE + HISTORY_AFTER
    )


def test_adds_new_column_without_rewriting_closed_partitions(spark, history):
    closed_files = list_data_files(history.side("a") / f"end_date__={CLOSED}")
    records = [("gold", "Riga", 2, False), (None, "Oslo", 1, False)]
    history.apply(
        create_local_df(
            spark, records, "tier string, city string, id bigint, deleted__ boolean"
        ),
        RUN,
    )
    assert collect_rows(
        reopen_table(history).read().select("id", "tier", "end_date__")
    ) == {
        (1, None, CLOSED): 1,
        (1, None, OPEN): 2,
        (2, None, RUN): 1,
        (2, "gold", OPEN): 1,
    }
    assert list_data_files(history.side("a") / f"end_date__={CLOSED}") == closed_files


def test_apply_preserves_other_partitions_of_externally_created_table(
    spark, workspace, move
):
    _, name, location = workspace.place("foreign")
    make_history_df(spark, *HISTORY_BEFORE).write.partitionBy("end_date__").saveAsTable(
        name, "orc", path=str(location)
    )
    HistoryTable.open(spark, name, location, ["id"]).apply(move, RUN)
    assert collect_rows(spark.table(name)) == Counter(HISTORY_AFTER)


def test_rejects_mismatched_location_partitioning_keys_or_schema(
    spark, workspace, history, move
):
    with pytest.raises(ValueError, match="lies at"):
        HistoryTable(spark, history.name, workspace.folder / "elsewhere", ["id"]).apply(
            move, RUN
        )
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, history.name, history.location).overwrite(make_history_df(spark))
    with pytest.raises(ValueError, match="is keyed by"):
        HistoryTable(spark, history.name, history.location, ["city"]).apply(move, RUN)
    with pytest.raises(ValueError, match="has no column 'tier'"):
        history.append(make_history_df(spark).withColumn("tier", F.lit("gold")))


@pytest.mark.parametrize(
    ("serde", "source"),
    [("lazy.LazySimpleSerDe", "hive"), ("serde.ParquetHiveSerDe", "parquet")],
)
def test_hive_serde_maps_to_native_spark_format_only_when_supported(serde, source):
    assert parse_catalog_format(
        {"provider": "hive", "serde_library": serde}
    ) == FileFormat(source)


def test_current_table_merge_is_idempotent(spark, workspace):
    table = CurrentTable(*workspace.place("current"), ["id"], "last_seq")
    table.merge(
        make_changes_df(spark, {1: "Oslo", 2: "Rome", 3: "Bern"}).withColumn(
            "arrival__", F.lit(1)
        )
    )
    for _ in range(2):
        table.merge(
            make_changes_df(spark, {2: None, 4: "Kyiv"}, deletes=[3]).withColumn(
                "arrival__", F.lit(2)
            )
        )
        assert collect_rows(table.read()) == Counter(
            [(1, "Oslo", 1), (2, None, 2), (4, "Kyiv", 2)]
        )


@pytest.mark.parametrize(
    ("owner", "step"), [(Writer, "publish"), (TransactionalTable, "_point_at")]
)
def test_interrupted_merge_leaves_current_table_consistent(
    spark, workspace, monkeypatch, owner, step
):
    table = CurrentTable(*workspace.place("current"), ["id"], "last_seq")
    table.merge(
        make_changes_df(spark, {1: "Oslo", 2: "Rome"}).withColumn("arrival__", F.lit(1))
    )
    changes_df = make_changes_df(spark, {3: "Kyiv"}, deletes=[2]).withColumn(
        "arrival__", F.lit(2)
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(owner, step, stop)
        table.merge(changes_df)
    assert collect_rows(spark.table(table.name)) == Counter(
        [(1, "Oslo", 1), (2, "Rome", 1)]
    )

    drop_catalog_entry(table)
    CurrentTable(*workspace.place("current"), ["id"], "last_seq").merge(changes_df)
    assert collect_rows(spark.table(table.name)) == Counter(
        [(1, "Oslo", 1), (3, "Kyiv", 2)]
    )


def test_lease_enforces_mutual_exclusion(workspace):
    events = []

    def hold_lease(_: int) -> None:
        with Lease(workspace.folder) as lease:
            events.append(lease.number)
            time.sleep(0.02)
            events.append(lease.number)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(hold_lease, range(12)))
    assert events == sorted([*range(1, 13)] * 2)


def test_lease_renews_while_held_and_expires_when_abandoned(workspace, configure):
    configure(LEASE_SECONDS_SETTING, 1.5)
    (workspace.folder / "0000000001").claim()

    def acquire_lease() -> int:
        with Lease(workspace.folder) as lease:
            return lease.number

    with ThreadPoolExecutor() as pool:
        with Lease(workspace.folder) as active_lease:
            future = pool.submit(acquire_lease)
            time.sleep(3)
            active_lease.confirm()
        assert future.result() == 3


def test_expired_lease_is_taken_over_without_waiting(workspace):
    (lease_file := workspace.folder / "0000000001").claim()
    lease_file.set_modified_ms(lease_file.modified_ms() - 301_000)
    start_time = time.monotonic()
    with Lease(workspace.folder) as lease:
        assert lease.took_over and time.monotonic() - start_time < 30


def test_stale_writer_cannot_overwrite_newer_run(spark, history, move, monkeypatch):
    stale_table = HistoryTable(spark, history.name, history.location, ["id"])
    with stale_table.writer() as writer, pytest.raises(FileExistsError):
        (history.bookkeeping / "leases" / "0000000002").set_modified_ms(0)
        history.apply(move, RUN)
        monkeypatch.setattr(Lease, "confirm", lambda lease: None)
        writer.replace(make_history_df(spark, (9, "Nowhere", RUN, OPEN)))
    assert collect_rows(reopen_table(history).read()) == Counter(HISTORY_AFTER)


def test_writer_publishes_nothing_after_losing_lease(spark, history):
    with history.writer() as writer, pytest.raises(LeaseLost):
        (history.bookkeeping / "leases" / "0000000003").claim()
        writer.replace(make_history_df(spark), [[OPEN]])
    assert collect_rows(history.read()) == Counter(HISTORY_BEFORE)
