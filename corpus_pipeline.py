"""Pipeline that converts raw documents to token IDs for training.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the document columns:
doc_id, text, lang, source and n_chars. All columns are nullable, duplicate rows are allowed, and empty input
produces empty output. Other columns are dropped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm import bpe, mixing, queries, sanitisation, simhash_dedup
from annals.llm.language import UNDETERMINED, LanguageIdentifier
from annals.session import build_session
from annals.storage.scratch import scratch_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.52


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping documents with no letters or a low-confidence prediction.

    The model is trained on the documents' own labels. If there are no labels, all documents are kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.families:
        return docs.select(*COLUMNS)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identifier.identify(docs)
        .filter(is_confident)
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the lowest ``doc_id`` in each group."""
    return simhash_dedup.drop_near_duplicates(
        docs.select(*COLUMNS), queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, and recompute ``n_chars`` for modified texts."""
    masked_df = sanitisation.sanitise(docs)
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumns(
        {"text": F.col("sanitised"), "n_chars": n_chars}
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Duplicated rows keep their ``doc_id``."""
    return mixing.mix(docs.select(*COLUMNS), queries.MIX_CONFIG)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, treating null text as empty.

    ``lossless`` indicates whether the IDs decode back to the original text.
    """
    encoded_df = bpe.encode(docs, queries.read_vocabulary(), decoded=True)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    previous_df = None
    for _, stage in STAGES:
        docs = previous_df = scratch_table(
            stage(spark, docs, sf_dir), replaces=previous_df
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session("annals corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
