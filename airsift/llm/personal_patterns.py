"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, card numbers and international phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped, and its substrings
are not retried. Every pattern runs in linear time.
"""

import re
from collections.abc import Iterator

from airsift.llm.crf import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_WORD_START = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the valid matches sorted by start offset, breaking ties in ``PATTERN_KINDS`` order."""
    matches = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    spans = [
        Span(kind, *match.span()) for kind in PATTERN_KINDS for match in matches[kind]
    ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches that start a run of local-part characters or immediately follow the previous match."""
    position, last_at_sign = 0, text.rfind("@")
    while position < last_at_sign:
        if not (
            match := _EMAIL.match(text, position)
            or _EMAIL_AT_WORD_START.search(text, position)
        ):
            return
        yield match
        position = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0") or "0"
    return len(significant_digits) <= 3 and int(significant_digits) <= 255


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 14 to 19 digits and a valid Luhn checksum."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
