"""Tests that streaming jobs are idempotent when a micro-batch is replayed after a failure."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from annals.operators.feeds import FeedLayout, CdcFlags
from annals.operators.frames import create_local_df
from annals.sources.landing import LandingFolder
from annals.storage.history import HistoryTable
from annals.storage.publishing import TransactionalTable
from annals.storage.tables import Table
from annals.streaming import jobs
from annals.streaming.runner import BATCH, ROCKSDB_STATE_STORE, run_available_now
from tests.support import (
    OPEN,
    day,
    make_history_df,
    write_text_files,
    local_path,
    collect_rows,
    stop,
)

MONDAY = "2024-03-04"
TUESDAY = "2024-03-05"
WEDNESDAY = "2024-03-06"
FEED_SCHEMA = "seq bigint, id bigint, city string, flag string, clock int, sent_on date"
LAYOUT = FeedLayout(["id"], ["city"], "seq", CdcFlags())
FIRST_BATCH = [
    (1, 1, "Oslo", "i", 10, day(MONDAY)),
    (2, 1, "Rome", "u", 30, day(TUESDAY)),
    (3, 2, "Riga", "d", 30, day(TUESDAY)),
]
SECOND_BATCH = [
    (4, 2, "Bern", "u", 20, day(WEDNESDAY)),
    (5, None, "Bern", "u", None, day(WEDNESDAY)),
]


@pytest.fixture(autouse=True)
def first_batch_fails_after_writing(monkeypatch):
    """Fail each test's stream once, after its first micro-batch is written but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    call_counter = itertools.count()

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if next(call_counter) == 0:
                stop()

        return original_foreach_batch(writer, write_and_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.fixture
def run_stream(spark, workspace):
    """Return a job runner that fails on ``FIRST_BATCH``, then restarts to replay it and process a second batch."""

    def run(job, second_batch=SECOND_BATCH) -> None:
        source_path = str(workspace.landing)
        checkpoint_dir = workspace.folder / "progress"
        create_local_df(spark, FIRST_BATCH, FEED_SCHEMA).write.parquet(source_path)
        stream = job(spark.readStream.schema(FEED_SCHEMA).parquet(source_path))
        with pytest.raises(StreamingQueryException, match="Stop"):
            run_available_now(stream, checkpoint_dir)
        create_local_df(spark, second_batch, FEED_SCHEMA).write.parquet(
            source_path, mode="append"
        )
        run_available_now(stream, checkpoint_dir)

    return run


def test_replayed_multi_day_batch_adds_no_extra_versions(workspace, run_stream):
    history_table = HistoryTable(*workspace.place("history"), ["id"])
    run_stream(
        lambda feed_df: jobs.maintain_history(feed_df, LAYOUT, "sent_on", history_table)
    )
    expected = [
        (1, "Oslo", MONDAY, TUESDAY),
        (1, "Rome", TUESDAY, OPEN),
        (2, "Bern", WEDNESDAY, OPEN),
    ]
    assert collect_rows(history_table.read()) == Counter(expected)


def test_load_by_day_deduplicates_within_and_across_batches(workspace, run_stream):
    target = Table(*workspace.place("records"), ["sent_on"])
    run_stream(
        lambda df: jobs.load_by_day(df, "seq", target),
        second_batch=[*FIRST_BATCH[1:], *SECOND_BATCH, *SECOND_BATCH],
    )
    assert collect_rows(target.read()) == Counter([*FIRST_BATCH, *SECOND_BATCH])


def test_late_record_does_not_restore_deleted_key(workspace, run_stream):
    state_table = TransactionalTable(*workspace.place("states"))
    run_stream(
        lambda feed_df: jobs.track_latest_state(feed_df, LAYOUT, "clock", state_table)
    )
    assert collect_rows(state_table.read()) == Counter(
        [(1, 2, 30, False, "Rome"), (2, 3, 30, True, None)]
    )
    assert ROCKSDB_STATE_STORE in (workspace.folder / "progress/offsets/0").read_text()


def test_replayed_batch_is_not_double_counted(workspace, run_stream):
    report = Table(*workspace.place("report"))
    run_stream(lambda df: jobs.maintain_group_count(df, ["flag"], "id", report))
    assert collect_rows(report.read()) == Counter([("i", 1), ("u", 2), ("d", 1)])


def test_each_record_is_enriched_once(spark, workspace, run_stream):
    history_df = make_history_df(
        spark,
        (1, "Riga", MONDAY, OPEN),
        (1, "Kyiv", TUESDAY, OPEN),
        (2, "Riga", MONDAY, TUESDAY),
    )
    target = Table(*workspace.place("enriched"), [BATCH])
    run_stream(
        lambda df: jobs.enrich_with_current(
            df.select("seq", "id"), history_df, ["id"], target
        )
    )
    expected = [
        (1, True, "Kyiv"),
        (2, True, "Kyiv"),
        (3, False, None),
        (4, False, None),
        (5, False, None),
    ]
    assert collect_rows(target.read().select("seq", "matched", "city")) == Counter(
        expected
    )


def test_files_are_ingested_exactly_once_regardless_of_name_or_mtime(workspace):
    target = Table(*workspace.place("lines"), [BATCH])
    landing = LandingFolder(workspace.landing)

    def ingest_files(checkpoint_name: str = "progress") -> None:
        jobs.ingest_landed_files(
            landing, True, target, workspace.folder / checkpoint_name, MONDAY
        )

    write_text_files(workspace.landing, {"a": "header\none\none"})
    with pytest.raises(StreamingQueryException, match="Stop"):
        ingest_files()
    write_text_files(workspace.landing, {"a": "header\ntwo", "b/part": "header\none"})
    os.utime(local_path(workspace.landing / "b/part"), (1e9, 1e9))
    expected = {("a", "one", 0): 2, ("a", "two", 1): 1, ("b", "one", 1): 1}
    for _ in range(2):
        ingest_files()
        assert collect_rows(target.read()) == expected
    assert workspace.landing.names() == ["processed"] and landing.claimed.names() == []

    write_text_files(workspace.landing, {"a": "header\nthree"})
    with pytest.raises(StreamingQueryException, match="belongs to stream"):
        ingest_files("other progress")
    ingest_files()
    assert collect_rows(target.read()) == expected | {("a", "three", 2): 1}
