"""Detects email addresses, IPv4 addresses, card numbers and phone numbers in a single text.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded,
and its substrings are not retried. Every scan runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match of this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]+\.[0-9]|([0-9][ -]?){14}|\+[0-9]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Identifier(NamedTuple):
    """A matched span, in code point offsets, with its normalized ``value``."""

    kind: str
    start: int
    end: int
    value: str


def passes_luhn(digits: str) -> bool:
    """Return whether a card number ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Identifier]:
    # Scan backwards from each domain to avoid rescanning long words that are not followed by "@".
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index, end = domain.span()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        min_start = end if start < at_index else at_index
        if start < at_index:
            yield Identifier("email", start, end, text[start:end].lower())


def _find_numeric_identifiers(text: str) -> Iterator[Identifier]:
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Identifier("ip", *match.span(), ".".join(octets))
    for match in _CARD_PATTERN.finditer(text):
        digits = _NON_DIGIT_PATTERN.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield Identifier("card", *match.span(), digits)
    for match in _PHONE_PATTERN.finditer(text):
        digits = _NON_DIGIT_PATTERN.sub("", match[0])
        if 10 <= len(digits) <= 15:
            yield Identifier("phone", *match.span(), digits)


def find_identifiers(text: str) -> list[Identifier]:
    """Return all identifiers in a text, grouped by kind. Matches of different kinds may overlap."""
    return [*_find_emails(text), *_find_numeric_identifiers(text)]
