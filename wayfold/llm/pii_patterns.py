"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator

from wayfold.llm.tagger import Span

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind doesn't affect the results; it avoids retrying the match at every position in a long run of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and drop the invalid ones. Runs in linear time."""
    spans = (
        [("email", start, end) for start, end in _find_email_spans(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, is_ipv4),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in ``text`` as integers."""
    return list(map(int, _DIGIT_PATTERN.findall(text)))


def is_ipv4(text: str) -> bool:
    """Return whether ``text`` consists of four dot-separated integers between 0 and 255."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return bool(_IP_PATTERN.fullmatch(text)) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` have a valid Luhn checksum."""
    digits = extract_digits(text)
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning backward from each @. Equivalent to a forward search, without rescanning long words."""
    cursor = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = match.start() + 1
        if start < match.start():
            cursor = match.end()
            yield start, cursor


def _is_card(match: str) -> bool:
    return 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match)


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15
