"""Redact personal data (PII) and the terms that could re-identify it.

Masking an address is not enough if a rare name next to it still identifies it. The information a term t discloses
about a protected entity c is their pointwise mutual information in the corpus, log(p(c, t) / (p(c) p(t))). The
entity's information content is -log p(c). A term that discloses too large a share of that is generalised or removed.
(Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization", 2016.)
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import SLICE_BYTES, iter_slices
from annals.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key,
    batched_arrow_udf,
    temp_column_name,
    valid_utf8_text,
    with_struct_fields,
)
from annals.llm.identifiers import Span, normalize_entity, find_identifiers
from annals.operators.lookups import SizedLookup, lookup_join
from annals.storage.scratch import scratch_table

NUMBER_PLACEHOLDER = "[NUMBER]"
REMOVED_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = re.compile(r"\w+")
# Every identifier contains at least one of these characters.
_IDENTIFIER_HINT_PATTERN = "[@0-9]"
_EPSILON = 1e-9
_HASH_LIST_TYPE = pa.list_(pa.int64())
_MENTION_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "tag": pa.int64(),
        "entities": _HASH_LIST_TYPE,
        "terms": _HASH_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to protect and how much disclosure to allow.

    Email addresses, IP addresses, card numbers and phone numbers are always protected, as are the ``protected``
    words or phrases (case-insensitive). A term co-occurs with an entity in any document containing both, at any
    distance. It discloses the entity if it carries at least 1 / ``strictness`` of the entity's information content
    and they co-occur in at least ``min_support`` distinct texts. The default is one text, since a surname that only
    appears next to one address identifies it. ``broader`` maps a lowercase term to a more general one.
    """

    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    strictness: float = 1.1
    min_support: int = 1

    def __post_init__(self):
        if self.strictness < 1 or not all(self.protected):
            raise ValueError(
                "strictness is at least 1, and no protected phrase is empty"
            )

    def mentions(self, text: str) -> list[Span]:
        phrase_matches = self._phrases.finditer(text) if self.protected else ()
        return find_identifiers(text) + [
            Span("protected", *match.span()) for match in phrase_matches
        ]

    def may_mention(self, texts: pa.Array) -> np.ndarray:
        """Return the indices of the rows that may contain a protected entity."""
        is_candidate = (
            texts.is_valid()
            if self.protected
            else pc.match_substring_regex(texts, _IDENTIFIER_HINT_PATTERN)
        )
        return np.flatnonzero(is_candidate.fill_null(False))

    def generalisations(self, term: str) -> list[str]:
        """Return the term followed by its generalisations, from most to least specific."""
        chain = [term]
        while (
            parent := self.broader.get(
                chain[-1], NUMBER_PLACEHOLDER if chain[-1].isdigit() else term
            )
        ) not in chain:
            chain.append(parent)
        return chain

    @cached_property
    def _phrases(self) -> re.Pattern:
        longest_first = sorted(self.protected, key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)",
            re.IGNORECASE,
        )


def sanitise(docs: DataFrame, policy: RedactionPolicy | None = None) -> DataFrame:
    """Add the ``spans`` to redact from each full text (``kind``, ``start``, ``end``) and the ``sanitised`` text.

    Spans are ordered by kind, then by start. The kinds are ``email``, ``ip``, ``card``, ``phone`` and ``protected``,
    replaced with ``[EMAIL]`` and so on; ``term``, for each occurrence of a term that discloses an entity in the
    document; and ``uncovered``, for an identifier detectable only after an adjacent span is masked. A term is
    replaced with its nearest non-disclosing generalisation, or ``[REMOVED]``. Overlapping spans are masked as one.

    Documents with no entities are unchanged and null text stays null; neither has any spans. A term exactly at the
    threshold is redacted. Duplicate rows are preserved, ``doc_id`` may be null, and existing columns with the output
    names are overwritten. Empty input produces empty output. Scratch storage holds only hashes of entities and terms.
    """
    policy = policy or RedactionPolicy()
    texts = docs.select(*document_key(), valid_utf8_text().alias("text"))
    find_mentions = partial(_find_mentions, policy=policy)
    mentions = scratch_table(
        texts.mapInArrow(
            find_mentions, "id long, tag long, entities array<long>, terms array<long>"
        )
    )

    terms_column = temp_column_name()
    disclosing_terms = _find_disclosing_terms(texts, mentions, policy)
    docs_with_terms = join_on_document_key(
        docs,
        disclosing_terms.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("term").alias(terms_column)
        ),
    )
    output_schema = (
        "spans array<struct<kind: string, start: int, end: int>>, sanitised string"
    )
    mask_udf = batched_arrow_udf(partial(_mask_texts, policy=policy), output_schema)
    masked = with_struct_fields(
        docs_with_terms, mask_udf(valid_utf8_text(), terms_column)
    ).drop(terms_column)
    return masked.withColumn("sanitised", F.coalesce("sanitised", "text"))


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Pair each document with every ``term`` that discloses one of its entities, based on document frequencies."""
    information_content = F.ln(texts.count() / F.col("with_entity"))

    def is_disclosing(cooccurrence_column: str) -> Column:
        pmi = information_content + F.ln(
            F.col(cooccurrence_column) / F.col("with_term")
        )
        return (pmi > _EPSILON) & (
            pmi >= information_content / policy.strictness - _EPSILON
        )

    partial_counts = texts.select("text").mapInArrow(
        partial(_count_terms, policy=policy), "term long, count long"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))
    entity_groups = SizedLookup.of(_group_entities(mentions), DOCUMENT_KEY)

    # PMI is highest when a term occurs in all of an entity's documents, so prune terms too frequent to qualify even then.
    # A term that is too frequent for a document's most frequent entity is also too frequent for all the others.
    may_disclose = is_disclosing("with_entity")
    doc_terms = entity_groups.join(mentions).select(
        *DOCUMENT_KEY, "with_entity", F.explode("terms").alias("term")
    )
    rare_terms = scratch_table(
        lookup_join(doc_terms, term_counts, ["term"])
        .filter(may_disclose)
        .drop("with_entity")
    )
    candidate_pairs = (
        entity_groups.join(rare_terms)
        .select(*rare_terms.columns, F.inline("groups"))
        .filter(may_disclose)
    )
    disclosing_pairs = (
        candidate_pairs.groupBy("group", "term", "with_entity", "with_term")
        .agg(F.count("*").alias("together"), F.count_distinct("tag").alias("support"))
        .filter((F.col("support") >= policy.min_support) & is_disclosing("together"))
        .select("group", "term", "together")
    )
    return (
        SizedLookup.of(disclosing_pairs, ["group", "term"])
        .join(candidate_pairs)
        .filter(F.isnotnull("together"))
    )


def _group_entities(mentions: DataFrame) -> DataFrame:
    """Return each document's entity ``groups`` and their maximum document frequency, ``with_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they share one ``group``.
    A long list of addresses is therefore joined to its terms once rather than once per address.
    """
    doc_entities = mentions.select(*DOCUMENT_KEY, F.explode("entities").alias("entity"))
    entities = (
        doc_entities.groupBy(*DOCUMENT_KEY, "entity")
        .count()
        .groupBy("entity")
        .agg(
            F.bit_xor(F.xxhash64(*DOCUMENT_KEY)).alias("group"),
            F.sum("count").alias("with_entity"),
        )
    )
    return (
        lookup_join(doc_entities, entities, ["entity"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct("group", "with_entity")).alias("groups"),
            F.max("with_entity").alias("with_entity"),
        )
    )


def _find_mentions(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per document that mentions an entity, holding all its entity and term hashes."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            chunk, records = batch[row_slice], []
            for doc in chunk.take(policy.may_mention(chunk["text"])).to_pylist():
                text = doc.pop("text")
                if entities := {
                    normalize_entity(mention, text) for mention in policy.mentions(text)
                }:
                    records.append(
                        doc
                        | {
                            "entities": _hash_names(entities),
                            "terms": _hash_names(_extract_terms(text, policy)),
                        }
                    )
            yield pa.RecordBatch.from_pylist(records, _MENTION_SCHEMA)


def _extract_terms(text: str, policy: RedactionPolicy) -> set[str]:
    """Return all terms in the text, including those inside identifiers, plus their generalisations."""
    terms = set(map(str.lower, _TERM_PATTERN.findall(text)))
    generalisable = [*filter(str.isdigit, terms), *(policy.broader.keys() & terms)]
    terms.update(*map(policy.generalisations, generalisable))
    return terms


def _count_terms(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per slice. A term also counts towards its generalisations."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 4 * SLICE_BYTES):
            counts = Counter()
            for text in batch["text"][row_slice].to_pylist():
                counts.update(_extract_terms(text, policy))
            yield pa.record_batch(
                {
                    "term": _hash_names(counts),
                    "count": np.fromiter(counts.values(), np.int64),
                }
            )


def _mask_texts(
    texts: pa.Array, disclosing_hashes: pa.Array, policy: RedactionPolicy
) -> tuple[list, list]:
    """Return the spans and masked version of each text. Unchanged text is returned as null to avoid serialising it."""
    spans = [[]] * len(texts)
    masked = [None] * len(texts)
    for row in policy.may_mention(texts):
        text = texts[row].as_py()
        if replacements := _build_replacements(
            text, set(disclosing_hashes[row].as_py() or ()), policy
        ):
            spans[row] = list(replacements)
            masked[row] = "".join(
                text[start:end] + replacements.get(span, "")
                for start, end, span in _iter_gaps(replacements, text)
            )
    return spans, masked


def _build_replacements(
    text: str, disclosing_hashes: Collection[int], policy: RedactionPolicy
) -> dict[Span, str]:
    """Map each span that must be redacted to its replacement text."""
    replacements = {
        mention: f"[{mention.kind.upper()}]" for mention in policy.mentions(text)
    }
    # Also scan before masking terms, since masking one digit group of a card number would leave the others exposed.
    remaining = _find_remaining_identifiers(replacements, text)
    for match in (
        _find_terms_outside_spans([*replacements, *remaining], text)
        if disclosing_hashes
        else ()
    ):
        if _hash_name(term := match[0].lower()) in disclosing_hashes:
            safe_terms = (
                broader
                for broader in policy.generalisations(term)
                if _hash_name(broader) not in disclosing_hashes
            )
            replacements[Span("term", *match.span())] = next(
                safe_terms, REMOVED_PLACEHOLDER
            )
    return replacements | dict.fromkeys(
        sorted(
            remaining + _find_remaining_identifiers([*replacements, *remaining], text)
        ),
        REMOVED_PLACEHOLDER,
    )


def _find_remaining_identifiers(spans: Collection[Span], text: str) -> list[Span]:
    """Find identifiers in the gaps between spans, such as a card number adjoining the digits of an IP address."""
    remaining = []
    pending_gaps = (
        [(start, end) for start, end, _ in _iter_gaps(spans, text)] if spans else []
    )
    while pending_gaps:
        gap_start, gap_end = pending_gaps.pop()
        if identifiers := find_identifiers(gap_text := text[gap_start:gap_end]):
            remaining += [
                Span("uncovered", gap_start + span.start, gap_start + span.end)
                for span in identifiers
            ]
            pending_gaps += [
                (gap_start + start, gap_start + end)
                for start, end, _ in _iter_gaps(identifiers, gap_text)
            ]
    return remaining


def _iter_gaps(
    spans: Iterable[Span], text: str
) -> Iterator[tuple[int, int, Span | None]]:
    """Yield the start and end of each gap outside the spans, with the span that follows it (None for the last gap)."""
    cursor = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            yield cursor, span.start, span
        cursor = max(cursor, span.end)
    yield cursor, len(text), None


def _find_terms_outside_spans(spans: Iterable[Span], text: str) -> list[re.Match]:
    return [
        term
        for start, end, _ in _iter_gaps(spans, text)
        for term in _TERM_PATTERN.finditer(text, start, end)
    ]


def _hash_name(name: str) -> int:
    return xxhash.xxh3_64_intdigest(name.encode()) >> 1


def _hash_names(names: Collection[str]) -> np.ndarray:
    return np.fromiter(map(_hash_name, names), np.int64, len(names))
