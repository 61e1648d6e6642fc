"""Rules that detect well-formed addresses and numbers, which are redacted regardless of context."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "iban", "national_id", "secret")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``, with a ``kind`` from :data:`KINDS`."""

    kind: str
    start: int
    end: int


def certain_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, in linear time."""
    yield from _find_emails(text, start, end)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, has_octets),
        (
            "card",
            _CARD_PATTERN,
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        ("phone", _PHONE_PATTERN, lambda value: 9 <= len(extract_digits(value)) <= 15),
    ):
        matches = pattern.finditer(text, start, end)
        yield from (
            Span(kind, *match.span()) for match in matches if is_valid(match[0])
        )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of ``text``."""
    return _NON_DIGIT_PATTERN.sub("", text)


def has_octets(text: str) -> bool:
    """Return whether every dot-separated number in ``text`` is at most 255."""
    return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in text.split("."))


def passes_luhn(text: str) -> bool:
    """Return whether the digits of ``text`` pass the Luhn checksum."""
    values = [int(digit) for digit in reversed(extract_digits(text))]
    doubled = (2 * value - 9 * (value > 4) for value in values[1::2])
    return (sum(values[0::2]) + sum(doubled)) % 10 == 0


def iban_remainder(text: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 for a valid IBAN."""
    compact = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_emails(text: str, start: int, end: int) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward scan is quadratic on long words."""
    for domain in _DOMAIN_PATTERN.finditer(text, start, end):
        email_start = start + len(
            text[start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if email_start < domain.start():
            yield Span("email", email_start, domain.end())
            start = domain.end()
        else:
            start = domain.start() + 1
