"""Pattern-based PII detection for emails, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span in zero-based code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card_number(match: str) -> bool:
    if len(match) < 16 or not 16 <= len(digits := extract_digits(match)) <= 19:
        return False
    luhn_terms = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15


# The pattern and validator for each identifier kind. The lookbehinds do not affect the matches;
# they stop the search from restarting at every character of a long word or number.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_DETECTORS = {
    "email": (regex.compile(_EMAIL_PATTERN), bool),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9]+(?:[ -][0-9]+)*"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)

# Text that does not match this pattern cannot contain an identifier.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start.

    Matches of the same kind never overlap, and substrings of a rejected match are not retried.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
