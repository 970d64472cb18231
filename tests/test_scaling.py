"""Tests for data skew handling, shuffle counts, predicate pushdown and column pruning."""

from __future__ import annotations

import datetime as dt
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from annals.operators import (
    dimensions,
    event_time,
    identity,
    ordering,
    periods,
    scd2,
    timeline,
)
from annals.operators.feeds import FeedLayout
from annals.operators.frames import create_local_df
from annals.operators.lookups import BROADCAST_BYTES_CONF_KEY, SizedLookup, lookup_join
from annals.operators.ordering import OrderedScan, add_row_numbers
from annals.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, find_hot_keys
from annals.queries import changes, history
from annals.storage.history import HistoryTable
from annals.storage.scratch import checkpoint, scratch_table
from tests.support import (
    OPEN,
    make_changes_df,
    get_final_adaptive_plan,
    make_history_df,
    get_query_plan,
    collect_rows,
)

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def as_on_large_tables(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are -1 and another third are null. ``n`` is the row index."""
    n = F.col("id")
    key = F.when(n % 3 == 0, -1).when(n % 3 == 1, n)
    return spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("id"), n.alias("n")
    )


def get_largest_task_share(df) -> float:
    # Collecting all columns keeps the optimizer from pruning the work that is being measured.
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["id"])
    assert set(collect_rows(skewed.filter(hot_keys.matches()).select("id"))) == {
        (-1,),
        (None,),
    }
    assert not find_hot_keys(skewed, ["n"])


@pytest.mark.parametrize(
    "columns", [["id", "n"], ["id"]], ids=["different rows", "identical rows"]
)
def test_lookup_join_salts_hot_keys_and_matches_unsalted_join(spark, skewed, columns):
    df = skewed.select(*columns)
    lookup_df = spark.range(-1, 100).selectExpr("int(id) AS id", "id * 2 AS twice")
    unsalted_df = df.join(lookup_df, "id", "left")
    salted_df = lookup_join(df, lookup_df, ["id"])
    assert get_largest_task_share(salted_df) < 0.2 < get_largest_task_share(unsalted_df)
    assert collect_rows(salted_df) == collect_rows(unsalted_df)


def test_salting_balances_single_partition_duplicates_independently_of_row_order(spark):
    rows = [(1, "copy")] * 10_000 + [(1, str(i)) for i in range(1_000)]
    partition_assignments = []
    for input_rows in (rows, rows[::-1]):
        joined_df = lookup_join(
            create_local_df(spark, input_rows, "id bigint, text string").coalesce(1),
            spark.range(9),
            ["id"],
        )
        assert get_largest_task_share(joined_df) < 0.2
        partition_assignments.append(
            collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
        )
    assert partition_assignments[0] == partition_assignments[1]


@pytest.mark.parametrize(("text_length", "broadcast"), [(10, True), (10_000, False)])
def test_sized_lookup_broadcasts_only_within_size_threshold(
    spark, skewed, configure, text_length, broadcast
):
    configure(BROADCAST_BYTES_CONF_KEY, 5_000)
    lookup_df = spark.range(-1, 0).withColumn("text", F.repeat(F.lit("x"), text_length))
    joined_df = SizedLookup.of(lookup_df, ["id"]).join(skewed).select(F.length("text"))
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == broadcast
    assert get_largest_task_share(joined_df) < 0.2
    assert collect_rows(joined_df) == {
        (text_length,): ROW_COUNT / 3,
        (None,): ROW_COUNT * 2 / 3,
    }


def test_apply_changes_balances_skewed_open_rows(spark, skewed):
    history_df = skewed.selectExpr(
        "id",
        "string(n) AS city",
        "'2020-01-01' AS start_date__",
        f"'{OPEN}' AS end_date__",
    )
    result_df = scd2.apply_changes(
        history_df, make_changes_df(spark, {-1: "Oslo"}), ["id"], "2024-03-05"
    )
    assert get_largest_task_share(result_df) < 0.2
    assert result_df.filter(f"id = -1 AND end_date__ = '{OPEN}'").count() == 1


def test_history_clustering_balances_duplicate_open_rows(workspace, skewed):
    duplicates_df = skewed.selectExpr(
        "id", "'2020-01-01' AS start_date__", f"'{OPEN}' AS end_date__"
    )
    assert (
        get_largest_task_share(
            HistoryTable(*workspace.place("history"), ["id"]).clustered(duplicates_df)
        )
        < 0.2
    )


def test_point_in_time_join_balances_hot_key_with_single_fact_date(spark, skewed):
    history_df = make_history_df(
        spark,
        (-1, "Oslo", "2020-01-01", OPEN),
        (-1, "Rome", "2021-01-01", "2022-01-01"),
    )
    joined_df = timeline.point_in_time_join(
        skewed.withColumn("day", F.expr("date'2023-01-01'")), history_df, ["id"], "day"
    )
    assert get_largest_task_share(joined_df) < 0.2
    assert collect_rows(joined_df.select("version__.city")) == {
        ("Oslo",): ROW_COUNT / 3,
        (None,): ROW_COUNT * 2 / 3,
    }


def test_salting_sorts_only_hot_key_rows(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10MB")
    plan = get_final_adaptive_plan(lookup_join(skewed, spark.range(9), ["id"]))
    _, sort_subplan = plan.split("Sort [")
    assert re.search(r"Filter (?!NOT)", sort_subplan.partition("Range (")[0])


def test_to_change_feed_scales_to_50k_nested_versions_of_one_key(spark):
    nested_versions_df = spark.range(50_000).selectExpr(
        "1L AS id",
        "string(id) AS city",
        "string(date_add(date'1800-01-01', int(id))) AS start_date__",
        "string(date_sub(date'2200-01-01', int(id))) AS end_date__",
    )
    start_time = time.monotonic()
    feed = (
        timeline.to_change_feed(nested_versions_df, ["id"])
        .toArrow()
        .sort_by("change_date")
    )
    assert time.monotonic() - start_time < 120
    assert list(map(int, feed["city"].to_pylist())) == [
        *range(50_000),
        *range(49_998, -1, -1),
        0,
    ]


def make_random_periods(seed: int, keys: list[int | None]) -> list[tuple]:
    rng = random.Random(seed)
    base_date = dt.date(2023, 12, 1)
    offset_ranges = [
        (
            start := rng.randrange(150),
            start + rng.choice([-1, 0, 1, 1, 2, 3, 8, 30, 99]),
        )
        for _ in keys
    ]
    date_ranges = [
        [str(base_date + dt.timedelta(offset)) for offset in bounds]
        for bounds in offset_ranges
    ]
    return [
        (key, str(rng.randrange(999)), *period)
        for key, period in zip(keys, date_ranges, strict=True)
    ]


def test_point_in_time_join_selects_valid_version_with_latest_start_date(spark):
    versions = make_random_periods(seed=1, keys=[*range(10)] * 40)
    days = [dt.date(2023, 11, 30) + dt.timedelta(offset) for offset in range(260)]
    facts_df = create_local_df(
        spark, [(key, day) for key in range(10) for day in days], "id bigint, day date"
    )
    for fact in timeline.point_in_time_join(
        facts_df, make_history_df(spark, *versions), ["id"], "day"
    ).collect():
        key_versions = [
            (start, end, city) for key, city, start, end in versions if key == fact.id
        ]
        assert fact.version__ == max(
            (v for v in key_versions if v[0] <= str(fact.day) < v[1]), default=None
        )


def test_interval_join_handles_keys_with_few_and_many_versions(spark):
    rows = [
        *make_random_periods(seed=2, keys=[1, 2, 3, None] * 60),
        (1, "always", "0001-01-01", OPEN),
    ]
    versions = make_random_periods(
        seed=3, keys=[1] * 3 * periods.MAX_VERSIONS_COMPARED + [2] * 9
    )
    expected = []
    for key, city, start, end in rows:
        intersections = [
            (max(start, v_start), min(end, v_end), value)
            for v_key, value, v_start, v_end in set(versions)
            if v_key == key
        ]
        expected += [
            (city, *overlap)
            for overlap in [x for x in intersections if x[0] < x[1]]
            or [(start, end, None)]
        ]
    joined_df = periods.interval_join(
        make_history_df(spark, *rows),
        make_history_df(spark, *versions, *versions),
        ["id"],
    )
    assert collect_rows(
        joined_df.select("city", "start_date__", "end_date__", "version__.city")
    ) == Counter(expected)


@pytest.mark.parametrize("least_hot_rows", [10, 5_000], ids=["hot key", "no hot key"])
@pytest.mark.parametrize("copies", [2, periods.MAX_VERSIONS_COMPARED])
def test_interval_join_deduplicates_versions_and_keeps_duplicate_left_rows(
    spark, configure, least_hot_rows, copies
):
    configure(HOT_KEY_ROWS_SETTING, least_hot_rows)
    rows = [(1, "paid", "2024-02-01", OPEN)] * 30 + [
        (key, "paid", "2024-02-01", OPEN) for key in (2, None)
    ]
    versions = [
        (key, city, "2024-01-01", "2024-03-01")
        for key in (1, None)
        for city in ("Oslo", "", None)
    ] * copies
    joined_df = periods.interval_join(
        make_history_df(spark, *rows), make_history_df(spark, *versions), ["id"]
    )
    assert collect_rows(joined_df.select("id", "end_date__", "version__.city")) == {
        **{(1, "2024-03-01", city): 30 for city in ("Oslo", "", None)},
        **{(key, OPEN, None): 1 for key in (2, None)},
    }


@pytest.mark.parametrize("key", ["id", "n"], ids=["hot key", "no hot key"])
def test_interval_join_shuffles_each_side_once(spark, skewed, key):
    left_df = skewed.selectExpr(
        f"{key} AS id", "'2020-01-01' AS start_date__", f"'{OPEN}' AS end_date__"
    )
    plan = get_query_plan(
        periods.interval_join(
            left_df,
            make_history_df(spark, *make_random_periods(seed=4, keys=[-1, 1] * 9)),
            ["id"],
        )
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


@pytest.mark.parametrize(
    ("starts", "cities"),
    [
        (["2024-02-01"], {"Rome": 1}),
        (["2024-02-01", "2024-01-31"], {"Oslo": 1, "Rome": 2}),
        (["2024-02-01", None], {"Oslo": 1, "Rome": 2}),
        (["2024-02-02"], {None: 1}),
        ([], {}),
    ],
)
def test_interval_join_keeps_versions_ending_after_earliest_left_start_date(
    spark, starts, cities
):
    left_df = make_history_df(spark, *[(1, "paid", start, OPEN) for start in starts])
    versions = [
        (1, "Oslo", "2024-01-01", "2024-02-01"),
        (1, "Rome", "2024-02-01", "2024-02-02"),
    ]
    skewed_key_versions = make_random_periods(
        seed=5, keys=[2] * 3 * periods.MAX_VERSIONS_COMPARED
    )
    joined_df = periods.interval_join(
        left_df, make_history_df(spark, *versions, *skewed_key_versions), ["id"]
    )
    assert (
        Counter(row.city for row in joined_df.select("version__.city").collect())
        == cities
    )


def test_interval_join_pushes_earliest_start_date_down_to_history_scan(
    spark, data_root, configure
):
    configure(HOT_KEY_ROWS_SETTING, 10)
    assert "GreaterThan(end_date__," in get_query_plan(
        history.history_period_join(spark, str(data_root / "sf0.001"))
    )


def test_ordered_scan_splits_hot_key_and_matches_single_window(skewed):
    df = skewed.dropna().withColumn(
        "rare", F.when(F.col("n") % 21_000 == 9_000, F.col("n"))
    )
    scan = OrderedScan(
        ["id"],
        ["n"],
        number="place",
        before={"earlier": "rare"},
        after={"later": "rare", "next": "n"},
    )
    split_df = scan.over(df, find_hot_keys(df, ["id"]))
    single_window_df = scan.over(df, HotKeys([], {}))
    assert (
        get_largest_task_share(split_df)
        < 0.2
        < get_largest_task_share(single_window_df)
    )
    assert collect_rows(split_df) == collect_rows(single_window_df)


def test_bitemporal_history_balances_hot_key(skewed):
    feed_df = skewed.selectExpr(
        "id", "n AS seq", "n AS at", "date_add(date'2024-01-01', int(n / 9000)) AS day"
    )
    bitemporal_df = event_time.build_bitemporal_history(
        feed_df, FeedLayout(["id"], [], arrival="seq"), "at", "day"
    )
    assert get_largest_task_share(bitemporal_df) < 0.2
    assert bitemporal_df.filter("known_to IS NULL").count() == ROW_COUNT * 2 / 3


@pytest.mark.parametrize("partitions", [2, 8])
def test_bitemporal_history_halves_partition_size_for_double_sort(
    spark, configure, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)
    configure("spark.sql.shuffle.partitions", partitions)
    feed_df = spark.range(ROW_COUNT).selectExpr(
        "id", "id AS seq", "id AS at", "date'2024-01-01' AS day"
    )
    bitemporal_df = event_time.build_bitemporal_history(
        feed_df, FeedLayout(["id"], [], arrival="seq"), "at", "day"
    )
    assert get_largest_task_share(bitemporal_df) < 0.6 / partitions


def test_add_row_numbers_avoids_single_partition(skewed):
    numbered_df = add_row_numbers(skewed.repartition(5), ["n"], "place")
    assert get_largest_task_share(numbered_df) < 0.2
    assert numbered_df.filter("place != n + 1").isEmpty()


@pytest.mark.parametrize(
    ("kept", "shuffles"), [("id >= 0", 1), ("true", 2)], ids=["no hot key", "hot key"]
)
def test_assign_surrogate_keys_uses_one_distributed_sort(
    skewed, monkeypatch, kept, shuffles
):
    start_expr, end_expr = (
        f"string(date_add(date'{year}-01-01', int(n)))" for year in (1800, 1801)
    )
    history_df = skewed.selectExpr(
        "id", f"{start_expr} AS start_date__", f"{end_expr} AS end_date__"
    )
    plans = []
    monkeypatch.setattr(
        ordering,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )

    assert (
        get_largest_task_share(
            dimensions.assign_surrogate_keys(history_df.filter(kept), ["id"])
        )
        < 0.2
    )
    operator_counts = Counter(
        re.findall(r"^\(\d+\) (Exchange|Sort)\b", "\n".join(plans), re.MULTILINE)
    )
    assert operator_counts == {"Exchange": shuffles, "Sort": 1}


def test_connected_components_converges_quickly_on_chains_stars_and_cycles(
    spark, configure, monkeypatch, capsys
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)
    configure(HOT_KEY_ROWS_SETTING, 100)
    nodes = random.Random(0).sample(range(-5_000, 5_000), 1_000)
    chain = nodes[:300]
    sorted_chain = sorted(nodes[300:600])
    star = nodes[600:900]
    cycle = nodes[900:]
    edges = [(max(star), node) for node in star]
    for path in (chain, sorted_chain, [*cycle, cycle[0]]):
        edges += zip(path, path[1:], strict=False)
    iterations = []
    monkeypatch.setattr(
        identity,
        "scratch_table",
        lambda *args: iterations.append(args) or scratch_table(*args),
    )

    components_df = identity.connected_components(
        create_local_df(spark, edges, "one bigint, other bigint")
    )
    groups = (chain, sorted_chain, star, cycle)
    assert collect_rows(components_df) == {
        (node, min(group)): 1
        for group in groups
        for node in group
        if node != min(group)
    }
    assert len(iterations) < 20
    # If the size estimate grew with each iteration, query planning would stall on longer chains.
    components_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (changes.scd2_classify_changes, 2),
        (changes.scd2_composite_key, 1),
        (changes.extract_diff_feed, 1),
        (changes.scd2_event_time_rebuild, 1),
        (changes.scd2_bitemporal_history, 1),
        (history.history_as_of, 1),
        (history.history_diff_between_dates, 1),
        (history.history_column_changes, 1),
        (history.history_to_change_feed, 1),
        (history.history_integrity_audit, 1),
        (history.history_merge_equal_versions, 1),
    ],
)
def test_each_input_is_shuffled_once_without_hot_keys(
    spark, data_root, query, shuffles
):
    plan = get_query_plan(query(spark, str(data_root / "sf0.001")))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_small_feed_avoids_sort_merge_join(spark, data_root, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10MB")
    plan = get_query_plan(changes.scd2_flagged_apply(spark, str(data_root / "sf0.001")))
    assert "SortMergeJoin" not in plan
    assert f"EqualTo(end_date__,{OPEN})" in plan


@pytest.mark.parametrize(("broadcast", "scans_of_open_rows"), [("10MB", 2), (-1, 1)])
def test_open_rows_are_shuffled_at_most_once(
    spark, data_root, configure, broadcast, scans_of_open_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    plan = get_final_adaptive_plan(
        changes.scd2_change_set(spark, str(data_root / "sf0.001"))
    )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*end_date__", plan))
        == scans_of_open_rows
    )
    assert ("SortMergeJoin" in plan) == (broadcast == -1)


def test_salted_point_in_time_join_scans_history_once(spark, data_root, configure):
    configure(HOT_KEY_ROWS_SETTING, 10)
    plan = get_final_adaptive_plan(
        history.payments_point_in_time_join(spark, str(data_root / "sf0.001"))
    )
    assert (
        "salt__" in plan
        and len(re.findall(r"FileScan parquet \[[^]]*end_date__", plan)) == 1
    )


def test_scans_use_date_predicate_pushdown_and_column_pruning(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert "GreaterThan(end_date__,2023-10-02)" in get_query_plan(
        history.history_as_of(spark, data_dir)
    )
    plan = get_query_plan(history.payments_without_version(spark, data_dir))
    assert "memo" not in plan and "address" not in plan
