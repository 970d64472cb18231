"""Report queries that apply this package's operators to a corpus, returning one row per document or vector.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``embeddings.parquet``
(vec_id, embedding, label). Reports contain digests instead of full texts, so that runs are easy to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm import bpe
from annals.llm.embedding_dedup import SearchConfig, group_similar_vectors
from annals.llm.fingerprints import to_hex
from annals.llm.frames import text_or_empty
from annals.llm.identifiers import IDENTIFIER_KINDS
from annals.llm.language import LanguageIdentifier
from annals.llm.mixing import MixConfig, Weights, plan_mix
from annals.llm.ngrams import NgramModel
from annals.llm.passages import remove_repeated_passages
from annals.llm.sanitisation import sanitise
from annals.llm.simhash_dedup import group_near_duplicates
from annals.queries.lake import read_table
from annals.storage.locations import Location

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_ROW_GROUP_BYTES = 128 << 20


def weigh_in_turn(sources: Sequence[str | None]) -> Weights:
    return dict(zip(sources, cycle((1, 2, 3))))


MIX_CONFIG = MixConfig(weigh_in_turn, share=1.0, max_copies=3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if it is a single small file that would otherwise run in one task."""
    docs = read_table(spark, data_dir, "documents")
    location = Location(spark, f"{data_dir}/documents.parquet")
    if location.is_file() and location.size() <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read the multilingual byte-level BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    identifier = LanguageIdentifier.fit(docs.filter(~F.col("held_out")))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal identifiers (PII) in each document, and the terms that could reveal them."""
    masked_docs = sanitise(read_documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return masked_docs.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_terms"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and report how much was removed from each document."""
    deduped_docs = remove_repeated_passages(read_documents(spark, data_dir), length=200)
    size_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduped_docs.select(
        "doc_id",
        size_bytes.alias("n_bytes"),
        (size_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document to count its tokens and show that the round trip is lossless."""
    return bpe.encode(
        read_documents(spark, data_dir), read_vocabulary(), packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.93, and flag one per group to keep."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), SearchConfig(threshold=0.93)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-likelihood under an n-gram model trained on the corpus with a seventh held out."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_held_out(7))
    model = NgramModel.fit(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.totals.tokens[0]).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    plan = plan_mix(read_documents(spark, data_dir), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within a Hamming distance of 2."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds`` deterministic folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)
