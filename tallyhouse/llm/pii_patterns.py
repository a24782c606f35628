"""Regex patterns for standard PII formats and validation rules for each PII kind."""

import ipaddress
import re

import regex

from tallyhouse.llm.tagger import Span

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds do not affect the matches. They stop the regex engine from retrying at every
# position in a long run of letters or digits.
_STANDARD_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LENIENT_EMAIL_PATTERN = re.compile(
    r"[\w.%+-]+(@| ?[\[({]at[\])}] ?)[\w-]+((\.| ?[\[({]dot[\])}] ?)[\w-]+)+",
    re.IGNORECASE,
)


def find_standard_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, by kind and then start."""
    if not re.search("[0-9@]", text):
        return []
    return [
        Span(kind, *match.span())
        for kind, pattern in _STANDARD_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` passes validation for the given PII kind."""
    if kind == "email":
        return bool(_LENIENT_EMAIL_PATTERN.fullmatch(value))
    if kind == "ip":
        return _is_ipv4(value) or _is_ipv6(value)
    if not re.fullmatch(r"[+(0-9][ ()./0-9-]*[0-9]", value):
        return False
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 9 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid payment card number."""
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _is_ipv4(value: str) -> bool:
    octets = [re.fullmatch("0*([0-9]{1,3})", part) for part in value.split(".")]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >= 1 << 120
    except ValueError:
        return False
