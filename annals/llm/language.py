"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs). The classifier for two similar
languages is trained on those two alone, so its weights focus on the features that distinguish them. (Goutte, Léger
and Carpuat, "The NRC System for Discriminating Similar Languages", 2014.)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack_binary,
)
from annals.llm.frames import (
    batched_arrow_udf,
    text_or_empty,
    valid_utf8_text,
    with_struct_fields,
)
from annals.operators.frames import create_local_df

UNDETERMINED = "und"

# Languages that are easily mistaken for each other, by ISO 639-1 code.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

MAX_CLASSIFIERS = 1024

_FEATURE_BITS = 16
_FEATURE_DTYPE = np.dtype([("index", np.uint16), ("value", np.float32)])
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Keeps a-z and the bytes of non-ASCII characters. Every other byte maps to 0, the word separator.
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).islower() else 0 for byte in range(256)], np.uint32
)
_SVM_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
_SCORE_STEEPNESS = 4.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: its languages grouped by family, and a row of ``weights`` per pair in :func:`_one_vs_one_pairs`."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        max_per_language: int = 2000,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    ) -> LanguageIdentifier:
        """Train on at most ``max_per_language`` deduplicated full texts per ``lang``.

        Sampling is hash-based, so it is reproducible. Rows with a null ``lang`` or no letters are ignored. Labels
        missing from ``families`` form one extra family. Each classifier is trained in its own task. Raises
        ``ValueError`` for more than ``MAX_CLASSIFIERS`` classifiers (256 MB), since the model has to be broadcast.
        """
        labelled_df = docs_df.filter(F.isnotnull("lang") & _has_letter()).select(
            F.col("lang").cast("string"),
            valid_utf8_text().alias("text"),
            F.xxhash64("text").alias("ticket"),
        )
        counts = dict(
            labelled_df.groupBy("lang")
            .agg(F.approx_count_distinct("ticket"))
            .take(MAX_CLASSIFIERS + 2)
        )
        language_groups = _group_by_family(sorted(counts), families)
        class_pairs = _one_vs_one_pairs(language_groups)
        if len(class_pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                f"these labels need over {MAX_CLASSIFIERS} machines; sort them into smaller families"
            )
        weights = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
        if class_pairs:
            for classifier_id, packed in _train_classifiers(
                _sample_per_language(labelled_df, counts, max_per_language), class_pairs
            ).collect():
                weights[classifier_id] = np.frombuffer(packed, np.float32)
        return cls(language_groups, weights)

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, predicted from the full text alone.

        The score is the sigmoid of the predicted class's minimum margin: 0.5 is the decision boundary, and typical
        text is above 0.9. Ties in votes are broken by the larger minimum margin, then by label order. Text that is
        null or has no letters gets ``und`` with score 0, as does all text if the model has no languages. Rows are
        neither merged nor dropped, and existing output columns are replaced. Empty input gives empty output.
        """
        families = self.families
        weights = docs_df.sparkSession.sparkContext.broadcast(self.weights)
        predict_udf = batched_arrow_udf(
            lambda texts: _predict(texts, families, weights.value),
            "lang_pred string, score double",
        )
        return with_struct_fields(
            docs_df, predict_udf(F.when(_has_letter(), valid_utf8_text()))
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    """Group labels such as ``pt`` and ``pt-BR`` by the family of their language code."""
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    grouped: dict[str | None, list[str]] = {}
    for label in languages:
        code = label.lower().replace("_", "-").partition("-")[0]
        grouped.setdefault(
            family_by_language.get(label, family_by_language.get(code)), []
        ).append(label)
    return list(grouped.values())


def _one_vs_one_pairs(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each classifier's two classes: all family pairs, then all language pairs within each family."""
    language_pairs = [
        ([left], [right])
        for family in families
        for left, right in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _sample_per_language(
    labelled_df: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` distinct texts with the lowest hashes per language, pre-filtering to reduce the shuffle."""
    fractions = [
        (language, (1.25 * limit + 50) / count) for language, count in counts.items()
    ]
    return (
        labelled_df.join(
            F.broadcast(
                create_local_df(
                    labelled_df.sparkSession, fractions, "lang string, share double"
                )
            ),
            "lang",
        )
        .filter(F.col("ticket") / 2.0**64 + 0.5 <= F.col("share"))
        .dropDuplicates(["lang", "ticket"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
        )
        .filter(F.col("place") <= limit)
    )


def _train_classifiers(
    sample_df: DataFrame, class_pairs: Sequence[tuple[Sequence[str], Sequence[str]]]
) -> DataFrame:
    class_assignments = [
        (classifier_id, language, sign)
        for classifier_id, class_pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), class_pair, strict=True)
        for language in languages
    ]
    features_udf = batched_arrow_udf(
        lambda texts: [_TrigramVectors.of(texts).packed()], "features binary"
    )
    return (
        with_struct_fields(sample_df, features_udf("text"))
        .select("lang", "ticket", "features")
        .join(
            F.broadcast(
                create_local_df(
                    sample_df.sparkSession,
                    class_assignments,
                    "machine int, lang string, sign int",
                )
            ),
            "lang",
        )
        .groupBy("machine")
        .applyInArrow(_train_svm, "machine int, weights binary")
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).

    The bias term is omitted because it would skew predictions for short texts.
    """
    examples = examples.sort_by([("ticket", "ascending"), ("sign", "ascending")])
    features, offsets = unpack_binary(examples["features"], _FEATURE_DTYPE)
    vectors = [
        (features["index"][start:end], features["value"][start:end] * sign)
        for (start, end), sign in zip(
            pairwise(offsets), examples["sign"].to_pylist(), strict=True
        )
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(vectors)
    ridge = 0.5 / _SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


class _TrigramVectors(NamedTuple):
    """Sparse unit vectors, one per text, holding the square roots of its hashed byte trigrams' relative frequencies."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TrigramVectors:
        padding = pa.scalar(" ", texts.type)
        data, text_offsets = unpack_binary(
            pc.binary_join_element_wise(padding, padding, pc.utf8_lower(texts))
        )
        letters = _LETTER_BYTES[data]
        trigram_hashes = (
            letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        ) * _NGRAM_HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
        key_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << _FEATURE_BITS)
        )
        row_prefixes = np.arange(len(texts) + 1, dtype=key_dtype) << _FEATURE_BITS
        keys = (
            np.repeat(row_prefixes[:-1], np.diff(text_offsets))[1:-1] | trigram_hashes
        )[letters[1:-1] != 0]
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = np.searchsorted(keys, row_prefixes)
        totals = np.repeat(np.diff(runs[offsets]).astype(np.float32), np.diff(offsets))
        return cls(
            keys.astype(np.uint16),
            np.sqrt(np.diff(runs).astype(np.float32) / totals),
            offsets,
        )

    def packed(self) -> pa.Array:
        return pack_binary(
            np.rec.fromarrays([self.indices, self.values], _FEATURE_DTYPE), self.bounds
        )

    def take(self, rows: np.ndarray) -> _TrigramVectors:
        lengths = np.diff(self.bounds)[rows]
        positions = concat_ranges(self.bounds[rows], lengths)
        return _TrigramVectors(
            self.indices[positions], self.values[positions], lengths_to_offsets(lengths)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights.take(self.indices) * self.values, self.bounds)


def _predict(
    texts: pa.Array, families: Sequence[Sequence[str]], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if not families:
        return labels, scores
    vectors = _TrigramVectors.of(texts)
    classifiers = iter(weights)

    def predict_one_vs_one(
        features: _TrigramVectors, num_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its minimum margin, consuming one classifier per class pair."""
        votes = np.zeros((num_classes, len(features.bounds) - 1), np.int64)
        min_margins = np.full(votes.shape, np.inf)
        for positive, negative in combinations(range(num_classes), 2):
            margins = features.margins(next(classifiers))
            for class_id, class_margins in ((positive, margins), (negative, -margins)):
                votes[class_id] += class_margins > 0
                np.minimum(
                    min_margins[class_id], class_margins, out=min_margins[class_id]
                )
        min_margins[votes < votes.max(axis=0)] = -np.inf
        return min_margins.argmax(axis=0), min_margins.max(axis=0)

    predicted_families, family_margins = predict_one_vs_one(vectors, len(families))
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for family_id, languages in enumerate(families):
        rows = np.flatnonzero(is_valid & (predicted_families == family_id))
        predictions, margins = predict_one_vs_one(vectors.take(rows), len(languages))
        labels[rows] = np.array(languages, object)[predictions]
        scores[rows] = (
            1
            + np.tanh(_SCORE_STEEPNESS / 2 * np.minimum(margins, family_margins[rows]))
        ) / 2
    return labels, scores
