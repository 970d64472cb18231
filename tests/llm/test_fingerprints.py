"""Tests for weighted SimHash and block-table search, checked against brute-force Python implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from annals.llm.fingerprints import (
    to_hex,
    block_masks,
    find_near_pairs,
    count_neighbours,
    fingerprint_documents,
)
from annals.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    bit_sums = [0] * 64
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ).items():
        term_hash, weight = xxhash.xxh64_intdigest(term.encode(), 42), int(
            4 * (1 + math.log(count)) * min(len(term), 12)
        )
        bit_sums = [
            total + (weight if term_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(rng: random.Random) -> list[int]:
    centres = [rng.getrandbits(64) for _ in range(4)] + [0]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    ]
    unsigned_values = [rng.choice(centres) ^ mask for mask in flip_masks]
    return [value - (value >> 63 << 64) for value in unsigned_values]


def test_fingerprints_match_reference_weighted_simhash(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "tie tea",
        *(generate_text(rng, length) for length in (5, 50, 500, 100_000)),
    ]
    result_df = fingerprint_documents(
        with_conflicting_columns(make_documents(spark, texts)), carried=["hash", "tag"]
    )
    actual = collect_by_id(
        result_df.withColumn("fingerprint", to_hex(F.col("fingerprint")))
    )
    assert [tuple(actual[index])[1:] for index in range(len(texts))] == [
        ("mine", "mine", f"{reference_fingerprint(text):016x}") for text in texts
    ]
    assert not uses_python_udf(result_df)


def test_deduplicates_rows_and_distinguishes_null_ids_by_text(spark):
    docs = make_documents(
        spark, ["one", "one", "two", "three"], doc_id=[1, 1, None, None]
    )
    assert Counter(row.doc_id for row in fingerprint_documents(docs).collect()) == {
        1: 1,
        None: 2,
    }


@pytest.mark.parametrize(
    ("radius", "blocks", "piece_rows"), [(3, 6, 128), (3, 4, 8), (0, 1, 128)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, radius, blocks, piece_rows):
    values = make_clustered_fingerprints(random.Random(2))
    df = create_local_df(
        spark, [(value,) for value in [*values, None]], "fingerprint long"
    )
    pairs = combinations(sorted(set(values)), 2)
    expected = [
        (left, right, hamming_distance(left, right))
        for left, right in pairs
        if hamming_distance(left, right) <= radius
    ]
    assert (
        sorted(map(tuple, find_near_pairs(df, radius, blocks, piece_rows).collect()))
        == expected
    )


def test_neighbour_counts_include_duplicate_fingerprints(spark):
    values = make_clustered_fingerprints(random.Random(3))
    df = create_local_df(
        spark, enumerate([*values, None]), "doc_id long, fingerprint long"
    )
    actual = collect_by_id(count_neighbours(df.withColumn("copies", F.lit("mine"))))
    expected = [
        sum(hamming_distance(value, other) <= 3 for other in values) - 1
        for value in values
    ]
    assert [actual[index].n_near for index in range(len(actual))] == [*expected, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_neighbours(fingerprint_documents(make_documents(spark, []))).collect()
        == []
    )


def test_rejects_too_few_blocks_for_radius():
    with pytest.raises(ValueError, match="more blocks"):
        block_masks(3, 3)
