"""Linear-time PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Each pattern consumes a whole run of the characters that may start an identifier, and the match counts only if
# the group after that run also matched. Retrying from every character of a long run would take quadratic time.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9][0-9]*+(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """An identifier's location in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind, then start.

    IP address octets must be at most 255. A card number must have 13 to 19 digits and pass the Luhn check. A phone
    number must start with a plus sign and have 9 to 15 digits. Spans of different kinds may overlap.
    """
    emails = (
        [match for match in _EMAIL_PATTERN.finditer(text) if match[1]]
        if "@" in text
        else []
    )
    ip_addresses = [
        match
        for match in _IP_PATTERN.finditer(text)
        if match[1] and all(map(_is_octet, match[0].split(".")))
    ]
    cards = [
        match
        for match in _CARD_PATTERN.finditer(text)
        if _is_card_number(_extract_digits(match[0]))
    ]
    phones = [
        match
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    ]
    matches_by_kind = zip(
        IDENTIFIER_KINDS, (emails, ip_addresses, cards, phones), strict=True
    )
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    ]


def normalize_entity(span: Span, text: str) -> str:
    """Return the span's canonical ``kind:value`` form, ignoring case and digit separators."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def _is_octet(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) < 3 or len(significant) == 3 and significant <= "255"


def _is_card_number(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
