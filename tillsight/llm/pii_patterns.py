"""PII detection using strict regex patterns with validation. Each search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn", "secret")

# Each digit's contribution to the Luhn sum when in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        LUHN_DOUBLED[int(d)] for d in digits[-2::-2]
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation.

    IP octets must be at most 255, card numbers need 16 to 19 digits and a valid Luhn checksum, and
    international phone numbers need 8 to 15 digits. Rejected matches are not rescanned for shorter
    ones.
    """
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0:
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()
