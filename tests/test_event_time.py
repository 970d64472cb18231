"""Tests for bitemporal history against a day-by-day replay of the change feed."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from annals.operators.event_time import build_bitemporal_history
from annals.operators.feeds import FeedLayout, CdcFlags
from annals.operators.frames import create_local_df
from annals.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import day, collect_rows

LAYOUT = FeedLayout(["id"], ["city"], arrival="seq", flags=CdcFlags())
FEED_SCHEMA = (
    "seq bigint, id bigint, city string, changed_at bigint, feed_date date, flag string"
)


def collect_bitemporal_history(spark, records: list[tuple]) -> Counter:
    return collect_rows(
        build_bitemporal_history(
            create_local_df(spark, records, FEED_SCHEMA),
            LAYOUT,
            "changed_at",
            "feed_date",
        )
    )


def make_edge_case_feed(num_batches: int) -> list[tuple]:
    """Generate a feed with late-arriving records, tied event times, deletes, nulls and duplicates.

    Key 1 is a hot key with about a third of the records.
    """
    rng = random.Random(num_batches)
    keys = [None, *range(2, 30), *[1] * 15]
    feed_dates = [day("2024-01-01") + dt.timedelta(3 * i) for i in range(num_batches)]
    choices = (
        keys,
        ["Oslo", "Rome", "", None],
        [None, *range(60)],
        feed_dates,
        ["i", "u", "d", "D", None],
    )
    records = [(seq, *map(rng.choice, choices)) for seq in range(400)]
    return records + rng.choices(records, k=200)


def reference_bitemporal_history(records: list[tuple]) -> Counter:
    valid_records = {
        record for record in records if record[1] is not None and record[3] is not None
    }
    feed_dates = sorted({record[4] for record in valid_records})
    expected = Counter()
    for seq, key, city, event_time, feed_date, flag in valid_records:
        later_events = [
            (ts, arrival)
            for other_seq, other_key, _, ts, arrival, _ in valid_records
            if other_key == key and (ts, other_seq) > (event_time, seq)
        ]
        known_from_by_end = {}
        for as_of in feed_dates[feed_dates.index(feed_date) :]:
            known_from_by_end.setdefault(
                min(
                    (ts for ts, arrival in later_events if arrival <= as_of),
                    default=None,
                ),
                as_of,
            )
        for (end_time, known_from), known_to in zip(
            known_from_by_end.items(),
            [*known_from_by_end.values(), None][1:],
            strict=True,
        ):
            if flag != "d" and end_time != event_time:
                expected[
                    seq, key, city, event_time, end_time, known_from, known_to
                ] += 1
    return expected


@pytest.mark.parametrize("least_hot_rows", [10, 5_000], ids=["hot key", "no hot key"])
@pytest.mark.parametrize("deliveries", [1, 2, 5, 8, 21])
def test_bitemporal_history_matches_daily_replay(
    spark, configure, deliveries, least_hot_rows
):
    configure(HOT_KEY_ROWS_SETTING, least_hot_rows)
    records = make_edge_case_feed(deliveries)
    assert collect_bitemporal_history(spark, records) == reference_bitemporal_history(
        records
    )


def test_records_with_null_feed_date_form_separate_timeline(spark):
    feed_date = day("2024-01-01")
    records = [
        (1, 7, "Oslo", 10, None, "i"),
        (2, 7, "Rome", 20, feed_date, "u"),
        (3, 7, None, 30, None, "u"),
    ]
    assert collect_bitemporal_history(spark, records * 2) == {
        (1, 7, "Oslo", 10, 30, None, None): 1,
        (2, 7, "Rome", 20, None, feed_date, None): 1,
        (3, 7, None, 30, None, None, None): 1,
    }


def test_empty_feed_returns_empty_history(spark):
    assert not collect_bitemporal_history(spark, [])
