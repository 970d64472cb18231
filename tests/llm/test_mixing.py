"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding to copy counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from annals.llm import queries
from annals.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

SOURCE_WEIGHTS = {"hot": 1, "mid": 6, "nearly full": 2.9, "full": 5, None: 1}


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped: set = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                3 * sizes[source]
                if source in capped
                else remaining * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(13)
    sources = (
        ["hot"] * 900
        + ["mid"] * 400
        + ["nearly full"] * 150
        + ["full"] * 5
        + [None] * 99
        + ["unlisted"] * 9
    )
    texts = ["w " * int(rng.lognormvariate(3, 1)) for _ in sources]
    return make_documents(
        spark,
        [*texts, "w " * 3000, *EDGE_CASE_TEXTS],
        source=sources + ["hot"] * (1 + len(EDGE_CASE_TEXTS)),
    )


def test_report_meets_targets_for_round_robin_weights(spark, data_root):
    actual = collect_by_id(queries.source_mix(spark, str(data_root / "sf0.01")))
    docs = read_rows(data_root / "sf0.01")
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert row.size == len(split_words(doc["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
            3 * row.size,
        )
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = reference_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    )
    for doc in docs:
        assert actual[doc["doc_id"]][2:4] == (
            sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_shortfall_from_capped_sources_is_redistributed():
    rng = random.Random(14)
    for _ in range(200):
        sizes = {
            name: rng.choice([0, 1, 10, 100, 1000])
            for name in ("b", None, "é", "Z", "😀", "\uffff")
        } | {"a": 500}
        weights = dict(
            zip(
                ["Z", "a", "b", "é", "\uffff", "😀", None],
                [1, 2, 3, 1, 2, 3, 1],
                strict=True,
            )
        )
        assert queries.MIX_CONFIG.targets(sizes) == pytest.approx(
            reference_targets(sizes, weights)
        )


@pytest.mark.parametrize("tilt", [0, 1])
def test_rates_are_exponentially_tilted_and_meet_targets_within_rounding_error(
    uneven, tilt
):
    plan_df = plan_mix(
        with_conflicting_columns(uneven), MixConfig(SOURCE_WEIGHTS, tilt=tilt)
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target = rows[0].target
        multipliers = [
            math.log(row.rate) / row.size**tilt
            for row in rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    assert [
        {row.copies for row in rows_by_source[source]}
        for source in ("full", "unlisted")
    ] == [{3}, {0}]
    assert not uses_python_udf(plan_df)


def test_mix_matches_planned_copies_regardless_of_partitioning(uneven):
    planned_copies = {
        row.doc_id: row.copies
        for row in plan_mix(uneven, MixConfig(SOURCE_WEIGHTS))
        .filter("copies > 0")
        .collect()
    }
    docs = with_conflicting_columns(uneven.repartition(5))
    mixed_df = mix(docs, MixConfig(SOURCE_WEIGHTS))
    assert mixed_df.columns == docs.columns and not uses_python_udf(mixed_df)
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == planned_copies
    )


def test_handles_duplicate_rows_null_ids_blank_texts_and_empty_input(spark):
    docs = make_documents(
        spark, ["a b", "a b", "c d e f"], doc_id=[1, 1, None], source=["x", "x", "y"]
    )
    assert [row.text for row in mix(docs, MixConfig({"x": 1})).collect()] == ["a b"] * 4
    assert [
        row.copies
        for row in plan_mix(
            make_documents(spark, [None, " "]), queries.MIX_CONFIG
        ).collect()
    ] == [0, 0]
    assert mix(make_documents(spark, []), queries.MIX_CONFIG).collect() == []
