"""Tests for near-duplicate embedding grouping, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from annals.llm import queries, queries_sql
from annals.llm.embedding_dedup import SearchConfig, group_similar_vectors
from annals.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_with_cosine_similarity(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def make_single_label_df(spark, vectors: np.ndarray):
    return create_local_df(
        spark,
        [(index, vector, 1) for index, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )


def test_report_matches_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_sql(
        queries.embedding_near_dedup(spark, str(data_dir)),
        queries_sql.EMBEDDING_GROUPS_SQL,
        data_dir,
    )


@pytest.mark.parametrize("cell_size", [2048, 300, 40])
def test_edges_are_counted_once_for_unsplit_tiled_and_partitioned_labels(
    spark, cell_size
):
    rng = np.random.default_rng(9)
    base_vectors = rng.standard_normal((300, 32))
    cluster = np.repeat(rng.standard_normal((1, 32)), 200, axis=0)
    neighbours = make_vectors_with_cosine_similarity(
        rng, base_vectors, rng.uniform(0.92, 0.96, (300, 1))
    )
    vectors = np.r_[
        base_vectors,
        5 * neighbours,
        make_vectors_with_cosine_similarity(rng, cluster, 0.965),
        cluster[:50],
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    actual = collect_by_id(
        group_similar_vectors(
            make_single_label_df(spark, vectors), SearchConfig(cell_size=cell_size)
        ),
        "vec_id",
    )
    assert actual == {
        index: (index, adjacency[index].sum() - 1, root, root == index)
        for index, root in components.items()
    }


def test_meets_configured_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(10)
    vectors = rng.standard_normal((1000, 64))
    df = make_single_label_df(
        spark,
        np.r_[vectors, make_vectors_with_cosine_similarity(rng, vectors, 0.930001)],
    )
    assert (
        0.9
        <= group_similar_vectors(df, SearchConfig(recall=0.9, cell_size=64))
        .filter("NOT kept")
        .count()
        / 1000
        < 1
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    unmatched = [
        (index, vector, 1)
        for index, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    unmatched += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    unmatched += [(23, [1.0] * 3, 1), (None, [1.0, 1.0], 1)]
    matched = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    actual = group_similar_vectors(
        with_conflicting_columns(
            create_local_df(spark, unmatched + matched, EMBEDDING_SCHEMA)
        )
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in unmatched] + [
        (row[0], 2, 30, row[0] == 30) for row in matched
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_vectors(create_local_df(spark, [], EMBEDDING_SCHEMA)).collect()
        == []
    )


def test_cost_per_vector_grows_slowly_with_label_size():
    assert SearchConfig().cuts(2000) == (1, 0)
    assert SearchConfig().cuts(10**9)[0] < 4 * SearchConfig().cuts(10**6)[0] + 10
