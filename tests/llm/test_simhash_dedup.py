"""Tests for SimHash deduplication and BK-tree search against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from annals.llm import queries, simhash_dedup
from annals.llm.bk_tree import build_tree, search_tree
from annals.llm.simhash_dedup import (
    cheapest_blocks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    find_connected_components,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int]]:
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        pair
        for pair in combinations(hashes, 2)
        if (hashes[pair[0]] ^ hashes[pair[1]]).bit_count() <= 2
    ]
    return {
        doc_id: (hashes[doc_id], group_id)
        for doc_id, group_id in find_connected_components(hashes, edges).items()
    }


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = np.unique(
        np.r_[
            rng.integers(0, 1 << 11, 600, np.uint64),
            ~rng.integers(0, 1 << 9, 100, np.uint64),
        ]
    )
    probes = np.r_[indexed[::2], rng.integers(0, 1 << 12, 300, np.uint64)]
    actual = [
        pair
        for batch in search_tree(build_tree(indexed), probes, radius)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(
        map(tuple, np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_simhash_near_dedup_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = collect_by_id(queries.simhash_near_dedup(spark, str(data_dir)))
    expected = reference_duplicate_groups(
        {doc["doc_id"]: doc["text"] for doc in read_rows(data_dir)}
    )
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (f"{fingerprint:016x}", group_id)
        for doc_id, (fingerprint, group_id) in expected.items()
    }


def test_block_count_grows_with_corpus_size_to_limit_key_collisions():
    sizes = [0, 10**6, 10**9, 5 * 10**10, 10**14]
    assert [cheapest_blocks(size, radius=2, tree_size=2048) for size in sizes] == [
        3,
        3,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("blocks", [3, 5])
def test_groups_near_duplicates_across_multiple_trees(spark, monkeypatch, blocks):
    monkeypatch.setattr(simhash_dedup, "cheapest_blocks", lambda *_: blocks)
    rng = random.Random(4)
    base = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "w x y z",
        generate_text(rng, 100_000),
        *(f"{base} {generate_text(rng, 4)}" for _ in range(150)),
    ]
    actual = collect_by_id(
        group_near_duplicates(
            with_conflicting_columns(make_documents(spark, texts)), tree_size=8
        )
    )
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert {
        doc_id: (row.fingerprint % 2**64, row.component_id)
        for doc_id, row in actual.items()
    } == expected
    assert len({group_id for _, group_id in expected.values()}) < len(
        {fingerprint for fingerprint, _ in expected.values()}
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (7, "A B C"),
        (None, "d e"),
        (None, "d e"),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [text for _, text in rows], doc_id=[key for key, _ in rows]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        (5, "a b c"),
        (8, None),
        (None, "d e"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
