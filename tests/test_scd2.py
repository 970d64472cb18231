"""Tests for the individual SCD Type 2 merge rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from annals.operators import previews, scd2
from annals.operators.feeds import FeedLayout, CdcFlags
from annals.operators.frames import create_local_df, collect_distinct_dates
from annals.queries.lake import MEMBER_FEED, MEMBER_KEY, read_table
from annals.storage.scratch import checkpoint
from tests.support import OPEN, make_changes_df, make_history_df, collect_rows

OLD, RUN = "2020-01-10", "2024-03-05"
LAYOUT = FeedLayout(["id"], ["city"], "seq", CdcFlags())

# Maps each rule to (existing versions, feed records in arrival order, expected versions).
SCD2_CASES = {
    "a new key opens a version": ([], [(1, "Oslo", "u")], [(1, "Oslo", RUN, OPEN)]),
    "a key that the feed lacks stays open": (
        [(1, "Oslo", OLD, OPEN)],
        [],
        [(1, "Oslo", OLD, OPEN)],
    ),
    "equal values keep their start": (
        [(1, None, OLD, OPEN)],
        [(1, None, "u")],
        [(1, None, OLD, OPEN)],
    ),
    "a null flag is no delete": (
        [(1, "Oslo", OLD, OPEN)],
        [(1, "Oslo", None)],
        [(1, "Oslo", OLD, OPEN)],
    ),
    "empty text is not null": (
        [(1, None, OLD, OPEN)],
        [(1, "", "i")],
        [(1, None, OLD, RUN), (1, "", RUN, OPEN)],
    ),
    "only the exact flag deletes": (
        [(1, "Oslo", OLD, OPEN)],
        [(1, "oslo", "D")],
        [(1, "Oslo", OLD, RUN), (1, "oslo", RUN, OPEN)],
    ),
    "a delete wins whatever it carries": (
        [(1, "Oslo", OLD, OPEN)],
        [(1, "Rome", "d")],
        [(1, "Oslo", OLD, RUN)],
    ),
    "a delete of an unknown key does nothing": ([], [(1, "Oslo", "d")], []),
    "the last record of a key counts": (
        [],
        [(1, "Oslo", "d"), (1, "Rome", "u")],
        [(1, "Rome", RUN, OPEN)],
    ),
    "null keys never match": (
        [(None, "Oslo", OLD, OPEN)],
        [(None, "Rome", "u")],
        [(None, "Oslo", OLD, OPEN)],
    ),
    "a closed key starts anew": (
        [(1, "Oslo", OLD, "2021-01-01")],
        [(1, "Oslo", "u")],
        [(1, "Oslo", OLD, "2021-01-01"), (1, "Oslo", RUN, OPEN)],
    ),
    "copies are all closed, and succeeded once": (
        [(1, "Oslo", OLD, OPEN)] * 2,
        [(1, "Rome", "u")],
        [(1, "Oslo", OLD, RUN), (1, "Oslo", OLD, RUN), (1, "Rome", RUN, OPEN)],
    ),
    "of several open rows the equal one stays": (
        [(1, "Oslo", OLD, OPEN), (1, "Rome", OLD, OPEN)],
        [(1, "Rome", "u")],
        [(1, "Oslo", OLD, RUN), (1, "Rome", OLD, OPEN)],
    ),
}


@pytest.mark.parametrize("rule", SCD2_CASES)
def test_apply_changes_follows_scd2_rule(spark, rule):
    existing_versions, records, expected = SCD2_CASES[rule]
    sequenced_records = [(seq, *record) for seq, record in enumerate(records)]
    feed_df = create_local_df(
        spark, sequenced_records, "seq bigint, id bigint, city string, flag string"
    )
    history_df = scd2.apply_changes(
        make_history_df(spark, *existing_versions), LAYOUT.changes(feed_df), ["id"], RUN
    )
    assert collect_rows(history_df) == Counter(expected)


def test_preview_is_consistent_with_change_set(spark):
    history_df = make_history_df(
        spark, *[(key, "Oslo", OLD, OPEN) for key in (1, 2, 3, 4)]
    )
    changes_df = make_changes_df(
        spark, {2: "Oslo", 3: "Rome", 5: "Bern"}, deletes=[4, 6]
    )
    actions = dict(
        previews.classify_changes(history_df, changes_df, ["id"])
        .select("id", "action")
        .collect()
    )
    assert actions == {
        1: "as_is",
        2: "unchanged",
        3: "update",
        4: "delete",
        5: "insert",
        6: "delete_unknown",
    }
    assert set(
        collect_rows(scd2.compute_change_set(history_df, changes_df, ["id"], RUN))
    ) == {
        ("superseded", 3, "Oslo", OLD, RUN),
        ("new_version", 3, "Rome", RUN, OPEN),
        ("deleted", 4, "Oslo", OLD, RUN),
        ("inserted", 5, "Bern", RUN, OPEN),
    }


def test_type1_column_update_does_not_create_version(spark):
    history_df = make_history_df(
        spark, (1, "Bern", "2019-01-01", OLD), (1, "Oslo", OLD, OPEN)
    )
    result_df = scd2.apply_changes(
        history_df, make_changes_df(spark, {1: None}), ["id"], RUN, overwritten=["city"]
    )
    assert set(collect_rows(result_df)) == {
        (1, "Bern", "2019-01-01", OLD),
        (1, None, OLD, OPEN),
    }


def test_apply_changes_supports_key_only_history(spark):
    history_df = make_history_df(
        spark, (1, None, OLD, OPEN), (2, None, OLD, OPEN)
    ).drop("city")
    changes_df = make_changes_df(spark, {1: None, 3: None}, deletes=[2]).drop("city")
    result_df = scd2.apply_changes(history_df, changes_df, ["id"], RUN)
    assert set(collect_rows(result_df)) == {
        (1, OLD, OPEN),
        (2, OLD, RUN),
        (3, RUN, OPEN),
    }


def test_similarly_named_feed_column_does_not_collide_with_validity_columns(spark):
    history_df = make_history_df(spark, (1, "a", OLD, OPEN)).withColumnRenamed(
        "city", "start_date"
    )
    changes_df = make_changes_df(spark, {1: "b"}).withColumnRenamed(
        "city", "start_date"
    )
    assert set(
        collect_rows(scd2.apply_changes(history_df, changes_df, ["id"], RUN))
    ) == {(1, "a", OLD, RUN), (1, "b", RUN, OPEN)}


@pytest.mark.parametrize("run_date", ["2023-02-29", "tomorrow", "2024-03-05' OR '1"])
def test_apply_changes_rejects_invalid_run_date(spark, run_date):
    with pytest.raises(ValueError):
        scd2.apply_changes(
            make_history_df(spark), make_changes_df(spark, {}), ["id"], run_date
        )


def test_apply_changes_is_idempotent(spark, awkward_lake):
    changes_df = MEMBER_FEED.changes(read_table(spark, awkward_lake, "member_feed"))
    first_run_df = checkpoint(
        scd2.apply_changes(
            read_table(spark, awkward_lake, "member_history"),
            changes_df,
            MEMBER_KEY,
            RUN,
        )
    )
    assert collect_rows(
        scd2.apply_changes(first_run_df, changes_df, MEMBER_KEY, RUN)
    ) == collect_rows(first_run_df)


def test_replay_changes_matches_sequential_daily_runs(spark, awkward_lake):
    history_df = read_table(spark, awkward_lake, "member_history")
    feed_df = read_table(spark, awkward_lake, "member_feed")
    replayed_df = scd2.replay_changes(
        history_df, MEMBER_FEED.daily_changes(feed_df, "feed_date"), MEMBER_KEY
    )
    for feed_date in collect_distinct_dates(feed_df, "feed_date"):
        changes_df = MEMBER_FEED.changes(
            feed_df.filter(F.col("feed_date") == feed_date)
        )
        history_df = checkpoint(
            scd2.apply_changes(history_df, changes_df, MEMBER_KEY, feed_date)
        )
    assert collect_rows(replayed_df) == collect_rows(history_df)
