"""Tests for the Bloom filter language model, checked against exact n-gram counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from annals.llm import queries
from annals.llm.bloom import build_shard, estimate_counts
from annals.llm.ngrams import NgramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = b""


def extract_ngrams(text: str | None, order: int) -> list[tuple[bytes, ...]]:
    """Return the longest n-gram ending at each token, up to length `order`."""
    tokens = [END_TOKEN, *split_words(text), END_TOKEN]
    return [
        tuple(tokens[max(0, end - order + 1) : end + 1])
        for end in range(1, len(tokens))
    ]


def reference_scores(
    train_texts: list[str | None], texts: list[str | None], order: int
) -> list[tuple]:
    counts = Counter(
        ngram[start:]
        for text in train_texts
        for ngram in extract_ngrams(text, order)
        for start in range(len(ngram))
    )
    type_counts = Counter(map(len, counts))
    token_counts = Counter(map(len, counts.elements()))
    total = token_counts[1] + type_counts[1] + 1

    def quantised_count(ngram: tuple) -> float:
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (min(quantised_count(ngram), token_counts[1]) + 1) / total
        weight = bool(counts[ngram[:-1]]) * (
            1 - (type_counts[len(ngram)] + 1) / (token_counts[len(ngram)] + 1)
        )
        return weight * quantised_count(ngram) / max(quantised_count(ngram[:-1]), 1) + (
            1 - weight
        ) * probability(ngram[1:])

    results = []
    for ngrams in (extract_ngrams(text, order) for text in texts):
        unigram_counts = [counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(math.log10((count + 1) / total) for count in unigram_counts)
        results.append(
            (
                len(ngrams),
                sum(map(bool, unigram_counts)),
                base_score,
                sum(math.log10(probability(ngram)) for ngram in ngrams),
            )
        )
    return results


def collect_scores(scored_df) -> np.ndarray:
    return np.array(
        scored_df.orderBy("doc_id")
        .select("n_tokens", "n_known", "base_score", "score")
        .collect()
    )


def test_bloom_filter_has_no_false_negatives_and_rarely_overestimates():
    rng = np.random.default_rng(11)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.r_[rng.zipf(2, 19_999), 2**40]
    shard = build_shard(keys[:20_000], counts, bits_per_event=12)
    present, absent = np.split(
        estimate_counts(
            shard, np.zeros(40_000, int), np.full(40_000, len(shard)), keys
        ),
        2,
    )
    assert (
        (present >= 0.75 * counts).all()
        and np.mean(present > 1.5 * counts) < 0.02
        and np.mean(absent > 0) < 0.02
    )


def test_report_has_exact_base_scores_and_approximate_model_scores(spark, data_root):
    docs = sorted(read_rows(data_root / "sf0.001"), key=lambda doc: doc["doc_id"])
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    train_texts = [
        doc["text"]
        for doc, is_held_out in zip(docs, held_out_mask, strict=True)
        if not is_held_out
    ]
    report_df = queries.language_model_scores(spark, str(data_root / "sf0.001"))
    actual = collect_scores(report_df)
    expected = np.array(reference_scores(train_texts, [doc["text"] for doc in docs], 2))
    assert actual[:, :3] == pytest.approx(expected[:, :3], rel=1e-12)
    assert actual[:, 3].sum() == pytest.approx(expected[:, 3].sum(), rel=0.01)
    train_tokens = sum(len(split_words(text)) + 1 for text in train_texts)
    assert [
        (row.held_out, row.train_tokens)
        for _, row in sorted(collect_by_id(report_df).items())
    ] == [(is_held_out, train_tokens) for is_held_out in held_out_mask]


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scores_match_quantised_reference(spark, order):
    rng = random.Random(12)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 40) for _ in range(50)),
        generate_text(rng, 20_000),
    ]
    texts = [*train_texts, "never seen", *(generate_text(rng, 40) for _ in range(10))]
    model = NgramModel.fit(
        with_conflicting_columns(make_documents(spark, train_texts)),
        order,
        4096,
        shard_bytes=20_000,
    )
    docs = with_conflicting_columns(make_documents(spark, texts))
    actual = collect_scores(model.score(docs))
    assert actual == pytest.approx(
        np.array(reference_scores(train_texts, texts, order)), rel=1e-4
    )
    assert np.array_equal(
        collect_scores(model.score(docs, max_broadcast_bytes=0)), actual
    )


@pytest.mark.parametrize("batch_rows", [1, 3])
def test_shard_lookup_handles_batch_boundaries_and_empty_shards(
    spark, configure, batch_rows
):
    model = NgramModel.fit(make_documents(spark, ["ka lo ka mi"] * 20), shard_bytes=10)
    assert model.table.count() < model.shards
    docs = make_documents(
        spark, ["ka lo ka mi", generate_text(random.Random(13), 300), None]
    )
    expected = collect_scores(model.score(docs))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert np.array_equal(
        collect_scores(model.score(docs, max_broadcast_bytes=0)), expected
    )


def test_natural_word_order_scores_higher_than_shuffled(spark):
    model = NgramModel.fit(
        make_documents(spark, ["the cat sat on the mat", "the dog sat on the rug"] * 3)
    )
    natural, shuffled = collect_scores(
        model.score(
            make_documents(spark, ["the cat sat on the rug", "rug the on sat cat the"])
        )
    )
    assert (
        natural[2] == pytest.approx(shuffled[2])
        and natural[3] > natural[2] > shuffled[3]
    )


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_empty_model_handles_duplicate_rows_null_ids_and_empty_input(spark, limit):
    model = NgramModel.fit(make_documents(spark, []))
    docs = make_documents(spark, ["a b", "a b", None], doc_id=[1, 1, None])
    assert collect_scores(model.score(docs, limit)).tolist() == [
        [1, 0, 0, 0],
        [3, 0, 0, 0],
        [3, 0, 0, 0],
    ]
    assert model.score(make_documents(spark, []), limit).collect() == []
