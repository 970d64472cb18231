"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from annals.llm.identifiers import find_identifiers
from annals.storage.scratch import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_simhash_dedup import reference_duplicate_groups


def collect_stage_outputs(spark, docs) -> list[list]:
    outputs = []
    expected_dtypes = docs.select(*corpus_pipeline.COLUMNS).dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, with_conflicting_columns(docs), ""))
        assert name == "bpe" or docs.dtypes == expected_dtypes
        outputs.append(docs.collect())
    return outputs


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    identified, deduplicated, masked, mixed, tokenised = collect_stage_outputs(
        spark, docs
    )

    assert len(identified) > 0.98 * docs.count()
    groups = reference_duplicate_groups({row.doc_id: row.text for row in identified})
    assert sorted(deduplicated) == sorted(
        row for row in identified if groups[row.doc_id][1] == row.doc_id
    )
    assert len(masked) == len(deduplicated) < len(identified)
    assert (
        set(deduplicated) - set(masked)
        == {row for row in deduplicated if find_identifiers(row.text)}
        != set()
    )
    assert all(
        row.n_chars == len(row.text) and not find_identifiers(row.text)
        for row in masked
    )
    assert set(mixed) < set(masked) and 1 < max(Counter(mixed).values()) <= 3
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.02)
    assert Counter(row.doc_id for row in tokenised) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in tokenised)


@pytest.mark.parametrize("label", ["fi", None])
def test_every_stage_handles_edge_case_rows(spark, label):
    rng = random.Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *[generate_text(rng, 20)] * 2,
    ]
    docs = make_documents(
        spark,
        texts,
        lang=[label] * len(texts),
        doc_id=[*range(len(EDGE_CASE_TEXTS)), None, 99, 99],
    )
    identified, deduplicated, *_, tokenised = collect_stage_outputs(spark, docs)
    assert len(texts) - len(identified) == (5 if label else 0)
    assert Counter(row.doc_id for row in deduplicated)[99] == 1
    assert len(tokenised) == len(deduplicated) and all(
        row.lossless for row in tokenised
    )


def test_every_stage_handles_invalid_utf8(spark):
    # Corrupt the text deliberately: the byte 0xFF never occurs in valid UTF-8.
    corrupted = F.concat("text", F.lit(b"\xff").cast("string"))
    docs = make_documents(
        spark, ["ka lo mi", "su ta ri"], lang=["fi", "et"]
    ).withColumn("text", corrupted)
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, ""))
    assert [row.lossless for row in docs.collect()] == [False, False]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
