"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A half-open range [start, end) of code points containing one kind of PII."""

    kind: str
    start: int
    end: int


class _PiiFormat(NamedTuple):
    sign: regex.Pattern
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in `text` as integers."""
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


# Texts that don't match a format's prefilter (`sign`) are skipped. The lookbehinds don't affect the
# matches: they prevent a long failed run from being retried at each of its characters.
_FORMATS = {
    kind: _PiiFormat(regex.compile(prefilter), regex.compile(pattern), is_valid)
    for kind, prefilter, pattern, is_valid in [
        (
            "email",
            "@",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            bool,
        ),
        ("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
        ("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
        ("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    ]
}

RULE_BASED_KINDS = tuple(_FORMATS)


def find_rule_based_spans(text: str) -> list[Span]:
    """Return each format's leftmost matches that pass validation, ordered by kind and then start.

    Spans of the same kind never overlap, but spans of different kinds may.
    """
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _FORMATS.items()
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
