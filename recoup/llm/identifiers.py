"""PII detection in text: email and IP addresses, card and phone numbers, and names.

Each kind is matched independently, left to right and without overlaps. A match that fails
validation is discarded entirely. The patterns never backtrack over a run of characters, so matching
time is linear in the text length.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
NAME = "name"


class Span(NamedTuple):
    """A text span and its replacement. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to (cheap prefilter, pattern, match validator).
_DETECTORS = {
    "email": (
        re.compile("@"),
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (
        re.compile(r"\.[0-9]"),
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip,
    ),
    "card": (re.compile("[0-9]"), re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+"),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


class PiiDetector:
    """Detects the four ``PII_KINDS``, plus any ``names`` as case-insensitive whole words."""

    def __init__(self, names: Iterable[str] = ()):
        longest_first = sorted(filter(None, names), key=len, reverse=True)
        pattern = rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)"
        self._names = re.compile(pattern, re.IGNORECASE) if longest_first else None

    def find(self, text: str) -> list[Span]:
        """Return PII spans ordered by kind, then by start. Spans of different kinds may overlap."""
        matches = [
            (kind, match)
            for kind, (prefilter, pattern, is_valid) in _DETECTORS.items()
            if prefilter.search(text)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
        if self._names:
            matches += [(NAME, match) for match in self._names.finditer(text)]
        return [
            Span(kind, *match.span(), f"[{kind.upper()}]") for kind, match in matches
        ]


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans in the text. Overlapping spans merge and use the first span's replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Mask spans with spaces, preserving all character offsets."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        start = max(span.start, cursor)
        end = max(span.end, cursor)
        parts += [text[cursor:start], " " * (end - start)]
        cursor = end
    return "".join([*parts, text[cursor:]])
