"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from annals.llm import queries
from annals.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from annals.llm.sanitisation import RedactionPolicy, sanitise
from annals.operators.lookups import BROADCAST_BYTES_CONF_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
NON_SENSITIVE_TEXTS = [
    f"please write to the town or city in {1900 + offset}" for offset in range(40)
]


def passes_luhn(digits: str) -> bool:
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def sanitised(
    spark, texts: list[str | None], policy: RedactionPolicy | None = None
) -> list[str | None]:
    rows_by_id = collect_by_id(
        sanitise(with_conflicting_columns(make_documents(spark, texts)), policy)
    )
    return [rows_by_id[index].sanitised for index in range(len(texts))]


def test_identifiers_are_leftmost_matches_that_pass_validation():
    rng = random.Random(6)
    fragments = [
        *"a.@+- (1é٣",
        "x.org",
        "@b.c",
        "255.",
        "0256.",
        "1.2.3",
        "007",
        CARD_NUMBER,
        "+47 555",
        "010-0199",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert find_identifiers(text) == reference_identifiers(text)


def test_scans_long_character_runs_in_linear_time():
    text = " x ".join(["a" * 300_000, "7" * 300_000, "+1" + " " * 300_000, "a@b.c"])
    assert find_identifiers(text) == [("email", len(text) - 5, len(text))]


def test_report_lists_all_identifiers_and_no_spans_for_clean_documents(
    spark, data_root
):
    actual = collect_by_id(queries.personal_data(spark, str(data_root / "sf0.01")))
    for doc in read_rows(data_root / "sf0.01"):
        row, spans = actual[doc["doc_id"]], reference_identifiers(doc["text"])
        serialised_spans, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        assert row[1:6] == (
            *(counts[kind] for kind in IDENTIFIER_KINDS),
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
    assert any(row.n_terms for row in actual.values())


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    texts = [
        "write to Zorblat in Tromvik 5531 ann@example.com",
        "ANN@example.com: zorblat, the town Tromvik 5531",
        "a stranger wrote to bo@example.com",
        "a stranger wrote to bo@example.com",
        *NON_SENSITIVE_TEXTS,
    ]
    assert sanitised(
        spark,
        texts,
        RedactionPolicy(broader={"tromvik": "hamlet", "hamlet": "town"}, min_support=2),
    ) == [
        "write to [REMOVED] in town [NUMBER] [EMAIL]",
        "[EMAIL]: [REMOVED], the town town [NUMBER]",
        "a stranger wrote to [EMAIL]",
        "a stranger wrote to [EMAIL]",
        *NON_SENSITIVE_TEXTS,
    ]


@pytest.mark.parametrize(("strictness", "broadcast_bytes"), [(1, 1 << 20), (2, 0)])
def test_redacts_only_terms_at_or_above_threshold(
    spark, configure, strictness, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF_KEY, broadcast_bytes)
    rng = random.Random(7)
    addresses = [None] * 6 + [f"10.0.0.{host}" for host in range(6)]
    docs = [(generate_text(rng, 8).split(), rng.choice(addresses)) for _ in range(400)]
    term_doc_freq = Counter(term for terms, _ in docs for term in set(terms))
    entity_doc_freq = Counter(ip for _, ip in docs)
    cooccurrences = defaultdict(
        int, Counter((ip, term) for terms, ip in docs for term in set(terms) if ip)
    )

    def discloses_entity(term: str, ip: str) -> bool:
        probability = cooccurrences[ip, term] / term_doc_freq[term]
        return bool(ip) and math.log(probability) >= (1 - 1 / strictness) * math.log(
            entity_doc_freq[ip] / 400
        )

    texts = [" ".join([*terms, ip or "."]) for terms, ip in docs]
    expected = [
        " ".join(
            [
                *(
                    "[REMOVED]" if discloses_entity(term, ip) else term
                    for term in terms
                ),
                "[IP]" if ip else ".",
            ]
        )
        for terms, ip in docs
    ]
    assert sanitised(spark, texts, RedactionPolicy(strictness=strictness)) == expected
    assert any("[REMOVED]" in text for text in expected)


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = "please write to the town " * 100
    templates = [
        "{name} " + body + "{ann}",
        *["{surname} {bo} " + body] * 3,
        *["{surname} " + body + "{bo}"] * 7,
        "{part} " + body + "{cy}",
        *[body + "{cy}"] * 4,
    ]
    names = {"name": "Zorblat", "surname": "Quenwick", "part": "Yarlow"}
    addresses = {
        "ann": "ann@example.com",
        "bo": "bo@example.com",
        "cy": "yarlow@example.com",
    }
    masks = dict.fromkeys(names, "[REMOVED]") | dict.fromkeys(addresses, "[EMAIL]")
    texts = [template.format(**names, **addresses) for template in templates]
    assert (
        sanitised(spark, texts + NON_SENSITIVE_TEXTS * 5)
        == [template.format(**masks) for template in templates]
        + NON_SENSITIVE_TEXTS * 5
    )


@pytest.mark.parametrize(("strictness", "broadcast_bytes"), [(1.1, 1 << 20), (1.5, 0)])
def test_cooccurrences_are_counted_per_document_in_long_multi_entity_texts(
    spark, configure, strictness, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF_KEY, broadcast_bytes)
    rng = random.Random(9)
    addresses = [f"10.0.0.{host}" for host in [*range(150), *[0, 1, 2] * 20]]
    docs = [
        (
            index,
            generate_text(rng, 300).split(),
            rng.sample(addresses, rng.choice([0, 0, 1, 4])),
        )
        for index in range(150)
    ]
    docs += docs[:20]
    term_doc_freq = Counter(term for _, terms, _ in docs for term in set(terms))
    entity_doc_freq = Counter(ip for _, _, ips in docs for ip in set(ips))
    cooccurrences = Counter(
        (ip, term) for _, terms, ips in docs for ip in set(ips) for term in set(terms)
    )

    def discloses_entity(term: str, ip: str) -> bool:
        probability = cooccurrences[ip, term] / term_doc_freq[term]
        return math.log(probability) >= (1 - 1 / strictness) * math.log(
            entity_doc_freq[ip] / len(docs)
        )

    def redact(terms: list[str], ips: list[str]) -> list[str]:
        return [
            "[REMOVED]" if any(discloses_entity(term, ip) for ip in ips) else term
            for term in terms
        ] + ["[IP]"] * len(ips)

    df = make_documents(
        spark,
        [", ".join(terms + ips) for _, terms, ips in docs],
        doc_id=[doc[0] for doc in docs],
    )
    actual = (
        sanitise(df, RedactionPolicy(strictness=strictness))
        .select("doc_id", "sanitised")
        .collect()
    )
    expected = [(index, ", ".join(redact(terms, ips))) for index, terms, ips in docs]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert any("[REMOVED]" in text[:200] for _, text in expected)


def test_handles_edge_case_texts_overlapping_matches_and_protected_phrases(spark):
    filler = "a " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 +1 10.20.30.40!",
        f"9.8.7.6 {CARD_NUMBER}",
        "Fen Pox, fen poxes",
        f"{filler}a@b.example",
    ]
    expected = [
        *EDGE_CASE_TEXTS,
        "😀 [PHONE]!",
        "[IP] [REMOVED]",
        "[PROTECTED], [REMOVED] [REMOVED]",
        f"{filler}[EMAIL]",
    ]
    assert sanitised(spark, texts, RedactionPolicy(protected=["fen pox"])) == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_documents(
        spark,
        [CARD_NUMBER, CARD_NUMBER, "clean", "a@b.example"],
        doc_id=[1, 1, None, None],
    )
    assert sorted(row.sanitised for row in sanitise(docs).collect()) == [
        "[CARD]",
        "[CARD]",
        "[EMAIL]",
        "clean",
    ]
    assert sanitise(make_documents(spark, [])).collect() == []
