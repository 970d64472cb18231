"""Tests for dimension surrogate key assignment against a sort-based Python reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from annals.operators.dimensions import assign_surrogate_keys
from annals.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import OPEN, make_history_df, collect_rows


def make_edge_case_history() -> list[tuple]:
    """Generate history rows with duplicates, nulls and multiple open versions per key.

    Keys 7 and 20 are hot keys, and key 20 has no open version.
    """
    rng = random.Random(0)
    keys = [None, *range(-5, 40), *[7, 20] * 25]
    dates = [f"2024-01-0{day_of_month}" for day_of_month in range(1, 7)]
    choices = keys, ["Oslo", "oslo", "Århus", "", None], dates, [*dates, OPEN, OPEN]
    versions = [tuple(map(rng.choice, choices)) for _ in range(500)]
    versions = [
        version for version in versions if (version[0], version[3]) != (20, OPEN)
    ]
    return versions + rng.choices(versions, k=200)


def numbered(versions: list[tuple]) -> Counter:
    valid_versions, expected = {
        version for version in versions if version[0] is not None
    }, []
    sorted_versions = sorted(
        valid_versions, key=lambda row: (row[0], *row[2:], row[1] is not None, row[1])
    )
    for _, group in groupby(sorted_versions, key=lambda row: row[0]):
        key_versions = list(group)
        current = [version for version in key_versions if version[3] == OPEN][-1:]
        expected += [
            (*version, version_no, version in current)
            for version_no, version in enumerate(key_versions, 1)
        ]
    return Counter(
        (surrogate_key, *row) for surrogate_key, row in enumerate(expected, 1)
    )


@pytest.mark.parametrize("least_hot_rows", [10, 5_000], ids=["hot keys", "no hot key"])
@pytest.mark.parametrize("merge_partitions", [False, True])
def test_surrogate_keys_follow_global_sort_order(
    spark, configure, least_hot_rows, merge_partitions
):
    configure(HOT_KEY_ROWS_SETTING, least_hot_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", merge_partitions)
    versions = make_edge_case_history()
    assert collect_rows(
        assign_surrogate_keys(make_history_df(spark, *versions), ["id"])
    ) == numbered(versions)


@pytest.mark.parametrize(
    "versions", [[], [(None, "Oslo", "2024-01-01", OPEN)]], ids=["no rows", "no keys"]
)
def test_history_without_keys_returns_empty_dimension(spark, versions):
    assert assign_surrogate_keys(make_history_df(spark, *versions), ["id"]).isEmpty()
