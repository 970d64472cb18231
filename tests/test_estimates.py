"""Tests for approximate queries against brute-force results on synthetic data."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from annals.operators.frames import create_local_df
from annals.operators.sketches import find_heavy_hitters
from annals.queries import reports, upkeep
from tests.awkward_lake import write_table
from tests.support import OPEN, day, collect_rows


def write_payments(data_dir, payments):
    """Write ``(load_date, payment_id, member_id)`` tuples to the payments table, duplicating every tenth.

    Return all tuples written, including the duplicates.
    """
    indexed = list(enumerate(payments))
    indexed += indexed[::10]
    write_table(
        data_dir,
        "payments",
        [
            (seq, load_date, key, 1, payer, *[None] * 7)
            for seq, (load_date, key, payer) in indexed
        ],
    )
    return [payment for _, payment in indexed]


def test_distinct_estimates_are_within_five_percent(spark, tmp_path):
    rng = random.Random(0)
    dates = [day("2024-01-30"), day("2024-01-31"), day("2024-02-01")]
    member_ids = [None, *range(900)]
    random_payments = [
        (rng.choice(dates), rng.randrange(100_000), rng.choice(member_ids))
        for _ in range(60_000)
    ]
    payments = write_payments(
        tmp_path,
        [
            *random_payments,
            (day("2024-03-01"), None, None),
            (day("2024-04-01"), 0, -(2**63)),
        ],
    )
    payments_by_period = defaultdict(list)
    for payment in payments:
        for period in (str(payment[0]), str(payment[0])[:7], "all"):
            payments_by_period[period].append(payment)

    estimates = reports.approx_distinct_keys(spark, str(tmp_path)).collect()
    assert sorted(row.period for row in estimates) == sorted(payments_by_period)
    for row in estimates:
        _, payment_ids, payer_ids = zip(*payments_by_period[row.period], strict=True)
        assert row.row_count == len(payment_ids)
        for estimate, values in [
            (row.payment_ids, payment_ids),
            (row.members, payer_ids),
        ]:
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def assert_reports_heavy_hitters(estimates: dict, keys: list) -> None:
    exact_counts = Counter(key for key in keys if key is not None)
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.002 * total + 1


@pytest.fixture(scope="module")
def payers() -> list[int | None]:
    """Return skewed payer ids.

    Of the 100,000 non-null rows, one payer has about a third, one exactly 1% and one just under 0.5%.
    """
    return [
        *[0] * 33_000,
        *[-1] * 1_000,
        *[-2] * 499,
        *range(1, 65_502),
        *[None] * 50_000,
    ]


def test_approx_hot_keys_finds_frequent_payers(spark, tmp_path, payers):
    payments = write_payments(
        tmp_path, [(day("2024-01-01"), None, payer) for payer in payers]
    )
    estimates = dict(reports.approx_hot_keys(spark, str(tmp_path)).collect())
    assert_reports_heavy_hitters(estimates, [payer for _, _, payer in payments])


@pytest.mark.parametrize("partitions", [1, 300])
def test_finds_heavy_hitters_regardless_of_partitioning(spark, payers, partitions):
    payers_df = create_local_df(
        spark, [(payer,) for payer in payers], "payer bigint"
    ).repartition(partitions)
    assert_reports_heavy_hitters(
        dict(find_heavy_hitters(payers_df, "payer", share=0.01).collect()), payers
    )


def test_lifetime_quantile_rank_error_is_within_one_percent(spark, tmp_path):
    rng = random.Random(0)
    lifetimes = {
        "2024-01": sorted(int(rng.expovariate(1 / 300)) for _ in range(20_000)),
        "2024-02": [0],
    }
    versions = [
        (
            None,
            None,
            None,
            None,
            str(day(f"{month}-15") - dt.timedelta(days)),
            f"{month}-15",
        )
        for month, durations in lifetimes.items()
        for days in durations
    ]
    excluded_versions = [
        (1, None, None, None, "2020-01-01", OPEN),
        (1, None, None, None, "2025-01-01", "2024-03-01"),
    ]
    write_table(
        tmp_path,
        "member_history",
        rng.sample(versions, len(versions)) + excluded_versions,
    )

    monthly_stats = reports.approx_version_lifetimes(spark, str(tmp_path)).collect()
    assert {row.closed_month: row.versions for row in monthly_stats} == {
        "2024-01": 20_000,
        "2024-02": 1,
    }
    for row in monthly_stats:
        durations = lifetimes[row.closed_month]
        for quantile, estimate in [
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ]:
            ranks = range(
                bisect.bisect_left(durations, estimate) + 1,
                bisect.bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(durations)) <= 0.01 * len(durations) + 1
                for rank in ranks
            )


def test_samples_ten_percent_of_members_with_all_their_rows(spark, tmp_path):
    rng = random.Random(0)
    ids = range(-20_000, 20_000, 10)
    history_ids = [None, *ids[100:], *rng.choices(ids, k=3_000)]
    feed_ids = [None, *ids[:100], *rng.choices(ids, k=3_000)]
    records = [
        (seq, day("2024-01-01"), None, key, *[None] * 4)
        for seq, key in enumerate(feed_ids)
    ]
    write_table(
        tmp_path,
        "member_history",
        [(key, None, None, None, "2020-01-01", OPEN) for key in history_ids],
    )
    write_table(tmp_path, "member_feed", records)

    sample = collect_rows(upkeep.history_member_sample(spark, str(tmp_path)))
    sampled_ids = {key for key, _, _ in sample}
    assert sample == Counter(
        (key, history_ids.count(key), feed_ids.count(key))
        for key in sampled_ids - {None}
    )
    for id_range in (ids, ids[:1_000], ids[-400:]):
        assert abs(
            len(sampled_ids & set(id_range)) - 0.1 * len(id_range)
        ) <= 1 + 1.5 * math.sqrt(len(id_range))

    write_table(tmp_path, "member_feed", [])
    assert {
        row.id for row in upkeep.history_member_sample(spark, str(tmp_path)).collect()
    } == sampled_ids & set(history_ids)


def compute_roc_auc(scores_and_labels: list[tuple[float, int]]) -> float:
    """Return the probability that a positive example outscores a negative one, counting ties as half."""
    negatives = sorted(score for score, label in scores_and_labels if not label)
    positives = [score for score, label in scores_and_labels if label]
    doubled_ranks = [
        bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
        for score in positives
    ]
    return fmean(doubled_ranks) / 2 / len(negatives)


def test_survival_model_beats_group_rate_baseline_without_label_leakage(
    spark, tmp_path
):
    rng, passengers = random.Random(0), []
    for passenger_id in range(5_000):
        sex, pclass, age = (
            rng.choice(["female", "male", " Male", None]),
            rng.choice([1, 2, 3]),
            rng.uniform(0, 80),
        )
        odds = math.exp(2.5 * (sex == "female") - 0.8 * pclass - 0.03 * age + 1.5)
        fare = rng.choice([None, -5.0, 10.0, 80.0, 1e300, float("nan")])
        passengers.append(
            (
                passenger_id,
                int(rng.random() < odds / (1 + odds)),
                pclass,
                sex,
                age,
                0,
                fare,
                "S",
            )
        )
    unlabelled = [
        (passenger_id, label, 9, "?", float("inf"), -1, None, "unseen")
        for passenger_id, label in [(-1, None), (-2, 7)]
    ]
    write_table(tmp_path, "passengers", [*passengers, *passengers[:500], *unlabelled])
    predictions = reports.survival_model(spark, str(tmp_path)).collect()
    scores = {row.passenger_id: row.probability for row in predictions}

    assert Counter(row.split for row in predictions) == {
        "train": 4_000,
        "test": 1_000,
        "unlabelled": 2,
    }
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[-1] == scores[-2]
    )
    test_set = passengers[::5]
    train_labels = defaultdict(list)
    for passenger_id, survived, pclass, sex, *_ in passengers:
        if passenger_id % 5:
            train_labels[pclass, sex].append(survived)
    baseline_auc = compute_roc_auc(
        [
            (fmean(train_labels[pclass, sex]), survived)
            for _, survived, pclass, sex, *_ in test_set
        ]
    )
    assert (
        compute_roc_auc(
            [
                (scores[passenger_id], survived)
                for passenger_id, survived, *_ in test_set
            ]
        )
        > baseline_auc
    )
    assert fmean(
        scores[passenger_id] - survived for passenger_id, survived, *_ in test_set
    ) == pytest.approx(0, abs=0.04)

    flipped = [
        (passenger_id, survived if passenger_id % 5 else 1 - survived, *rest)
        for passenger_id, survived, *rest in passengers
    ]
    write_table(tmp_path, "passengers", [*flipped, *unlabelled])
    rescored_df = reports.survival_model(spark, str(tmp_path)).select(
        "passenger_id", "probability"
    )
    assert dict(rescored_df.collect()) == pytest.approx(scores, abs=1e-6)


def test_survival_model_handles_degenerate_training_data(spark, tmp_path):
    write_table(tmp_path, "passengers", [(1, 1, *[None] * 6), (5, 0, *[None] * 6)])
    assert [
        0 < row.probability < 1
        for row in reports.survival_model(spark, str(tmp_path)).collect()
    ] == [True, True]


def test_empty_tables_return_empty_estimates(spark, empty_lake):
    assert collect_rows(reports.approx_distinct_keys(spark, empty_lake)) == {
        ("all", 0, 0, 0): 1
    }
    for query in (
        reports.approx_hot_keys,
        reports.approx_version_lifetimes,
        upkeep.history_member_sample,
    ):
        assert query(spark, empty_lake).isEmpty()
