"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# No false negatives: any text that contains an identifier matches this pattern.
IDENTIFIER_PREFILTER_PATTERN = r"@[A-Za-z0-9-]+\.|[0-9](?:\.[0-9]+){3}|[0-9](?:[ -]?[0-9]){12}|\+[0-9][ ().0-9-]{8}"

# The trailing group is optional so that long runs of characters are skipped in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")


def _extract_digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, normalised value) for each identifier, ordered by kind, then start.

    For each kind, finds the leftmost non-overlapping matches and drops those that fail validation.
    """
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield "email", *match.span(), match[0].lower()
    for match in _IP.finditer(text):
        if match[1] and all(map(_OCTET.fullmatch, match[0].split("."))):
            yield "ip", *match.span(), match[0]
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits):
            yield "card", *match.span(), digits
    for match in _PHONE.finditer(text):
        if 9 <= len(digits := _extract_digits(match)) <= 15:
            yield "phone", *match.span(), digits
