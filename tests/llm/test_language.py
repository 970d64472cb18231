"""Tests for language identification, evaluated by accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from annals.llm import queries
from annals.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "es": "la de que os ra mi ción",
    "pt-BR": "la de que os ra mi ção",
    "gl": "la de que os ra mi xe",
    "hr": "je na ko sti pri vo ije",
    "sr": "je na ko sti pri vo će",
    "zz": "ωμ αλ φα",
}


def make_labelled_samples(
    seed: int, each: int, length: int
) -> tuple[list[str], list[str]]:
    rng = random.Random(seed)
    labels = list(SYLLABLES) * each
    return [generate_text(rng, length, SYLLABLES[label]) for label in labels], labels


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = make_labelled_samples(seed=1, each=60, length=30)
    return make_documents(
        spark, [*texts, None, "123", "words"], lang=[*labels, "none", "none", None]
    )


@pytest.fixture(scope="module")
def identifier(training) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        with_conflicting_columns(training), max_per_language=40
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    predictions = collect_by_id(queries.language_id(spark, str(data_root / "sf0.01")))
    held_out = [
        doc
        for doc in read_rows(data_root / "sf0.01")
        if predictions[doc["doc_id"]].held_out
    ]
    assert 200 < len(held_out) < 300
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )


def test_distinguishes_similar_languages_within_a_family(spark, identifier):
    assert identifier.families == [["es", "gl", "pt-BR"], ["hr", "sr"], ["zz"]]
    texts, labels = make_labelled_samples(seed=2, each=30, length=30)
    long_text = generate_text(random.Random(3), 200_000, SYLLABLES["sr"])
    docs = with_conflicting_columns(
        make_documents(
            spark, [*texts, long_text], lang=["es"] * 181, doc_id=[None] * 181
        )
    )
    predictions = identifier.identify(docs).collect()
    assert [row.lang_pred for row in predictions] == [*labels, "sr"]
    assert all(0.6 < row.score <= 1 for row in predictions)


def test_text_without_letters_is_undetermined_and_unseen_script_has_low_confidence(
    spark, identifier
):
    predictions_df = identifier.identify(
        make_documents(spark, [None, "", "12 + 3 😀", "日", "日"])
    ).select("lang_pred", "score")
    assert (
        list(map(tuple, predictions_df.collect()))
        == [("und", 0)] * 3 + [("es", 0.5)] * 2
    )


def test_training_is_independent_of_ids_duplicates_and_row_order(training, identifier):
    shuffled_df = (
        training.union(training).drop("doc_id").repartition(3, F.length("text"))
    )
    retrained = LanguageIdentifier.fit(shuffled_df, max_per_language=40)
    assert np.array_equal(retrained.weights, identifier.weights)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], ("und", 0)), ([None], ("und", 0)), (["fi", "fi"], ("fi", 1))],
)
def test_fewer_than_two_languages_need_no_classifier(spark, labels, expected):
    identifier = LanguageIdentifier.fit(
        make_documents(spark, ["sana"] * len(labels), lang=labels)
    )
    assert identifier.identify(make_documents(spark, ["word"])).first()[-2:] == expected
    assert identifier.identify(make_documents(spark, [])).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="machines"):
        LanguageIdentifier.fit(
            make_documents(
                spark, ["word"] * 50, lang=[f"x{index}" for index in range(50)]
            )
        )
