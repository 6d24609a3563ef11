"""Rule-based PII matching, candidate span generation and candidate feature extraction.

All patterns run in time linear in the text length, regardless of the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))
# A text that does not match this pattern has no strict or candidate spans.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]| dot "

_STRICT_PATTERNS = {
    # Match only at the start of a run of address characters or right after the previous match.
    EMAIL: regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    IP: re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])+"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_MAIL_HOST = re.compile(
    rf"{_AT}(?=([\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,6}}))", re.IGNORECASE
)
_MAILBOX_REVERSED = re.compile(r"[\w.%+'-]*\w")
_IP_V4 = re.compile(
    r"[0-9](?<![0-9]{2})(?=([0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"
)
_IP_V6 = re.compile(r"\b[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){1,7}", re.IGNORECASE)
# Digit groups joined by punctuation, with no spaces between them.
_NUMBER = re.compile(r"[+(]{0,2}[0-9]++(?:[().\-/]{1,2}[0-9]++)*+")
_NUMBER_SEPARATORS = (" ", ") ", " - ", " / ")
_DIGIT_RANGES = {CARD: range(13, 20), PHONE: range(7, 18)}
_DIGIT_GROUP = re.compile("[0-9]+")

# Cue words that precede each PII kind (CUES) or a non-PII number (OTHER_CUES).
CUES = {
    EMAIL: ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    IP: ("ip", "host", "server", "address", "client", "gateway"),
    CARD: ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    PHONE: (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
OTHER_CUES = (
    *("version", "release", "build", "section", "isbn", "ean", "doi", "sku"),
    *("order", "invoice", "serial", "tracking", "ref", "id", "total", "timestamp"),
)
_FILE_TYPES = ("png", "jpg", "jpeg", "gif", "svg", "webp", "js", "css")
_CONTEXT_CHARS = 32
_PUNCTUATION = " .-/:([@+"


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``. Spans sort by start, then kind."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_strict_spans(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind's strict pattern, in sorted order."""
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, pattern in _STRICT_PATTERNS.items()
        if kind != EMAIL or "@" in text
        for match in pattern.finditer(text)
        if kind == EMAIL or _is_valid(kind, _DIGIT_GROUP.findall(match[0]))
    )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans, including overlapping matches of the same characters."""
    for host in _MAIL_HOST.finditer(text):
        if mailbox := _MAILBOX_REVERSED.match(
            text[max(0, host.start() - 64) : host.start()][::-1]
        ):
            yield Span(host.start() - mailbox.end(), EMAIL, host.end(1))
    yield from (
        Span(match.start(), IP, match.end(1)) for match in _IP_V4.finditer(text)
    )
    for match in _IP_V6.finditer(text) if ":" in text else ():
        if match[0].count(":") > 1:
            yield Span(match.start(), IP, match.end())
    yield from _number_spans(text)


def extract_span_features(text: str, span: Span) -> list[int]:
    """Return a span's format and context features as small integers."""
    start, kind, end = span
    value = text[start:end].lower()
    groups = _DIGIT_GROUP.findall(value)
    digits = "".join(groups)
    group_sizes = [*map(len, groups)] or [0]
    suffix = re.split(r"\W", value)[-1]
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    preceding_words = re.findall(r"[^\W\d]+", before.lower())[-3:]
    return [
        *(kind == kind_id for kind_id in range(len(KINDS))),
        *(len(value), len(digits), len(set(digits)), sum(map(str.isalpha, value))),
        *(
            len(groups),
            min(group_sizes),
            max(group_sizes),
            group_sizes[0],
            group_sizes[-1],
        ),
        *map(value.count, _PUNCTUATION),
        *(
            value.count(")") - value.count("(") == 0,
            "::" in value,
            "dot" in value,
            " at " in value,
        ),
        *(
            len(digits) - len(digits.lstrip("0")),
            _is_valid(kind, groups),
            passes_luhn(digits),
        ),
        sum(len(group) == 4 and group[:2] in ("19", "20") for group in groups),
        *(len(suffix), suffix.isalpha(), suffix in _FILE_TYPES),
        *_context_features(before[::-1]),
        *_context_features(after),
        *(
            any(word in cues for word in preceding_words)
            for cues in (CUES[kind], OTHER_CUES)
        ),
    ]


def _is_valid(kind: int, groups: list[str]) -> bool:
    digits = "".join(groups)
    if kind == IP:
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    if kind == CARD:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def _number_spans(text: str) -> Iterator[Span]:
    """Yield every run of adjacent numbers whose digit count fits a card or phone number."""
    runs, end = [], 0
    for number in _NUMBER.finditer(text):
        n_digits = sum(map(str.isdigit, number[0]))
        if text[end : number.start()] not in _NUMBER_SEPARATORS or number[0].startswith(
            "+"
        ):
            runs = []
        runs = [
            (start, n + n_digits) for start, n in [*runs, (number.start(), 0)] if n < 19
        ]
        end = number.end()
        for kind, lengths in _DIGIT_RANGES.items():
            yield from (Span(start, kind, end) for start, n in runs if n in lengths)


def _context_features(context: str) -> tuple[bool, bool, int]:
    """Return features for one side of a span. The left context must be passed in reversed.

    The features are whether an alphanumeric character is directly adjacent, whether one is
    attached by punctuation, and the length of any neighbouring number.
    """
    adjacent_number = re.match(r"\)? [(+)]?([0-9][0-9.-]*)", context)
    is_attached = context[:1] in tuple(".,-/:_") and context[1:2].isalnum()
    return (
        context[:1].isalnum(),
        is_attached,
        len(adjacent_number[1]) if adjacent_number else 0,
    )
