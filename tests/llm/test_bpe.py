"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from annals.llm import bpe, queries
from annals.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_rows,
    with_conflicting_columns,
)

BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return queries.read_vocabulary()


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_report_has_expected_token_id_and_text_digests(spark, data_root, ranks):
    actual = collect_by_id(queries.bpe_round_trip(spark, str(data_root / "sf0.01")))
    encode = make_reference_encoder(ranks)
    for doc in read_rows(data_root / "sf0.01"):
        ids = np.array(encode(doc["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc["text"].encode())
        ]
        assert actual[doc["doc_id"]][1:] == (len(ids), *digests)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(5)
    fragments = [
        *"ab T'1٣ \n\t\r.é日😀\x00\x1c\x85\xa0\u2028\u200b\u3000\ufeff",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)),
        *(
            char * length
            for char in "a =é"
            for length in (2, 3, 5, 7, 64, 65, 255, 256, 257, 5000)
        ),
        "".join(rng.choices("etaoinsh", k=100_000)),
        " ".join(
            f"a{chr(code_point)}1{chr(code_point)} " for code_point in range(0x0800)
        ),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    actual = collect_by_id(bpe.decode(bpe.encode(docs, ranks), ranks))
    encode = make_reference_encoder(ranks)
    for index, text in enumerate(texts):
        row, ids = actual[index], encode(text or "")
        assert (row.ids, row.n_tokens, row.decoded, row.id) == (
            ids,
            len(ids),
            (text or "").encode(),
            "mine",
        )


def test_ties_merge_leftmost_and_exact_vocabulary_matches_skip_merging(spark):
    vocab = BYTES | {b"aa": 256, b"xyz": 300}
    encoded_df = bpe.encode(
        make_documents(spark, ["aaa", "aaa", "xyz", "xyzx"], doc_id=[None] * 4), vocab
    )
    assert [row.ids for row in encoded_df.collect()] == [
        [256, 97],
        [256, 97],
        [300],
        [120, 121, 122, 120],
    ]


def test_invalid_token_ids_decode_to_null(spark):
    df = create_local_df(
        spark,
        [([97, 98],), ([],), (None,), ([97, None],), ([-1],), ([999],)],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df, BYTES).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), BYTES, packed=True), BYTES
        ).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(make_documents(spark, []), {b"a": 0})
