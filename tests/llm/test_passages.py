"""Tests for suffix arrays and repeated passage removal, checked against brute-force sliding window counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm import queries
from annals.llm.passages import remove_repeated_passages
from annals.llm.suffix_arrays import (
    build_lcp_array,
    find_cross_run_duplicates,
    build_suffix_array,
)
from annals.operators.lookups import BROADCAST_BYTES_CONF_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"a" * 70]), min_size=1
).map(b"".join)


def reference_passage_removal(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        retained = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], retained)
        )
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 99))
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    suffix_array = build_suffix_array(text := np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == [
        0,
        *(min(lcp, limit) for lcp in lcp_lengths),
    ]


def test_cross_run_duplicates_match_on_all_bytes():
    strings = np.array(
        [b"a\x00", b"b\x01", b"\xff\xff", b"a\x01", b"b\x01", b"\x00\x00", b"\xff\xff"],
        "S2",
    )
    assert np.flatnonzero(
        find_cross_run_duplicates(strings, np.array([0, 3, 5, 7]))
    ).tolist() == [1, 2, 4, 6]


def test_report_matches_sliding_window_reference(spark, data_root):
    docs = read_rows(data_dir := data_root / "sf0.001")
    actual = collect_by_id(queries.suffix_array_dedup(spark, str(data_dir)))
    for doc, (spans, retained) in zip(
        docs, reference_passage_removal([doc["text"] for doc in docs], 200), strict=True
    ):
        size = len(doc["text"].encode())
        assert actual[doc["doc_id"]][1:] == (
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )


@pytest.mark.parametrize(
    ("length", "shard_bytes", "broadcast_bytes"),
    [(200, 1 << 20, 1 << 20), (33, 1500, 0)],
)
def test_removes_exactly_the_repeated_windows(
    spark, configure, length, shard_bytes, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF_KEY, broadcast_bytes)
    rng = random.Random(length)
    common, at_threshold, too_short = generate_text(rng, 60), *(
        rng.randbytes(length).hex()[:size] for size in (length, length - 1)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 9)}é{common}ü{generate_text(rng, 9)}"
            for _ in range(60)
        ),
        *(f"<{at_threshold}>", f"[{at_threshold}]", f"<{too_short}>", f"[{too_short}]"),
        *(
            common[:20],
            common[20 : length + 10],
            "z" * length,
            "y" * (length + 1),
            "ab" * 40_000,
        ),
        *(f"{char}{at_threshold.upper()}{char}" for char in "éê"),
        f"{generate_text(rng, 15_000)} {common} {generate_text(rng, 300)}",
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(
            with_conflicting_columns(make_documents(spark, texts)), length, shard_bytes
        )
    )
    actual = [
        (list(map(tuple, rows_by_id[index].removed)), rows_by_id[index].kept)
        for index in range(len(texts))
    ]
    assert actual == reference_passage_removal(texts, length)
    assert {row.id for row in rows_by_id.values()} == {"mine"}


def test_handles_duplicate_rows_and_null_or_non_unique_ids(spark):
    texts = [generate_text(random.Random(seed), 50) for seed in (1, 1, 2, 3, 4, 4)]
    cleaned_df = remove_repeated_passages(
        make_documents(spark, texts, doc_id=[1, 1, 1, None, None, 0])
    )
    expected = [
        (text, retained)
        for text, (_, retained) in zip(
            texts, reference_passage_removal(texts, 200), strict=True
        )
    ]
    assert sorted((row.text, row.kept) for row in cleaned_df.collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("texts", [[], ["too short to repeat"]])
def test_input_without_repeated_passages_is_unchanged(spark, texts):
    assert [
        row.kept.decode()
        for row in remove_repeated_passages(make_documents(spark, texts)).collect()
    ] == texts
