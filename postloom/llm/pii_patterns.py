"""Regex detection of fixed-format PII: e-mail addresses, IPv4 addresses, card numbers and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails validation
is discarded, and its substrings are not retried. All searches run in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHAR_PATTERN = rb"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_MAILBOX_CHAR_PATTERN + rb"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the start of a run of mailbox characters finds the same matches without quadratic rescanning.
_EMAIL_AT_BOUNDARY = re.compile(
    rb"(?<!" + _MAILBOX_CHAR_PATTERN + rb")" + _EMAIL.pattern
)
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_BYTES = bytes(byte for byte in range(256) if not b"0"[0] <= byte <= b"9"[0])


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Return the start and end byte offsets and the ``PATTERN_KINDS`` index of every match."""
    matches_by_kind = [_find_emails(text) if b"@" in text else ()]
    if text.translate(None, _NON_DIGIT_BYTES):
        matches_by_kind.append(
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(b".")))
        )
        matches_by_kind.append(
            match
            for match in _CARD.finditer(text)
            if _is_valid_card_number(match[0].translate(None, _NON_DIGIT_BYTES))
        )
        matches_by_kind.append(
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(match[0].translate(None, _NON_DIGIT_BYTES)) <= 15
        )
    return [
        (*match.span(), kind)
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    ]


def _find_emails(text: bytes) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_BOUNDARY.search(text, end):
        yield match
        end = match.end()


def _is_octet(digits: bytes) -> bool:
    return int(digits.lstrip(b"0")[:4] or b"0") <= 255


def _is_valid_card_number(digits: bytes) -> bool:
    """Check that the number has 14 to 19 digits and passes the Luhn checksum."""
    if not 14 <= len(digits) <= 19:
        return False
    values = [int(digit) for digit in digits.decode()[::-1]]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0
