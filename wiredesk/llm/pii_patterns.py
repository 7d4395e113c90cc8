"""Regex patterns and validators for fixed-format PII. All run in time linear in the text length."""

import re
import string
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "secret")

# The domain is optional so that a long token without one is scanned once, not once per character.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that are valid. Different kinds may overlap."""
    rules = []
    if "@" in text:
        rules.append(("email", _EMAIL_PATTERN, lambda found: "@" in found))
    if any(digit in text for digit in string.digits):
        rules += [
            ("ip", _IP_PATTERN, _is_ip_address),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ]
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in found.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(found)) <= 15
