"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each PII type is searched independently for leftmost, non-overlapping matches. A match that fails
validation is discarded without retrying its substrings. Every search is linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    weighted = (int(digit) << pos % 2 for pos, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        search_start = domain.start() + 1
        if start < domain.start():
            yield Span("email", start, search_start := domain.end())


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(found: str) -> bool:
    return 16 <= len(digits := extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= len(extract_digits(found)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def has_digit(text: str) -> bool:
    """Check for an ASCII digit. Much faster than a regex, so used to prefilter numeric searches."""
    return any(digit in text for digit in string.digits)


def find_formatted_identifiers(text: str) -> list[Span]:
    """Return the PII spans in the text, ordered by type as in `KINDS` and then by start offset."""
    spans = list(_find_emails(text)) if "@" in text else []
    if has_digit(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans
