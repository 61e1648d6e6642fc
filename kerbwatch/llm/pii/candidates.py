"""Candidate span generation and feature extraction for PII detection.

Candidate generation optimises for recall only, and candidates may overlap: every window of a number
sequence with a plausible digit count is emitted, so a card is found even next to another number.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

from kerbwatch.llm.pii.rules import KINDS, Span, has_octets, iban_remainder, passes_luhn

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII identifiers.
PII_CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "login"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "security", "taxpayer", "insurance"),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "pwd",
        "bearer",
    ),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "ticket",
        "ref",
        "isbn",
        "ean",
        "sku",
        "doi",
    ),
    *(
        "commit",
        "checksum",
        "sha",
        "md",
        "uuid",
        "version",
        "build",
        "timestamp",
        "total",
    ),
)

_PREFILTER_PATTERN = re.compile(r"[0-9@=:\[({]| dot ")
_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.IGNORECASE))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++){{1,5}})",
        ),
        ("ip", r"(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
        ("ip", r"(?<![0-9])([0-9]{1,3}(?:\[\.\][0-9]{1,3}){3})(?![0-9])"),
        (
            "iban",
            r"\b((?-i:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?))\b",
        ),
        ("secret", r"(?<![\w+/-])(?=[a-z_+/-]*+[0-9])([a-z0-9_+/-]{20,}+={0,2})"),
        (
            "secret",
            r"(?:token|key|secret|passw(?:or)?d|pwd)[\"']? ?[:=] ?[\"']?([^\s\"']{6,})",
        ),
    )
]
_NUMBER_RUN_PATTERN = re.compile(r"[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){6,}+")
_NUMBER_PATTERN = re.compile(r"[+(]{0,2}([0-9]+)")
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
}
_MAX_DIGIT_GROUPS = 7

_CONTEXT_CHARS = 40
_WORD_PATTERN = re.compile(r"[^\W\d_]+|[0-9]+")
_ALNUM_GROUP_PATTERN = re.compile(r"[^\W_]+")
_NEXT_NUMBER_PATTERN = re.compile(r"[ ()./:,-]{0,3}(?=[0-9])")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[-/.][01]\d[-/.][0-3]\d\b|\b\d\d?[-/.]\d\d?[-/.](?:19|20)\d\d\b"
)
_YEAR_PATTERN = re.compile(r"(?:1[5-9]|20)\d\d")
_MAX_CUE_DISTANCE = 9


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of lines that could match a rule or candidate. Spans never cross lines."""
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield every potential PII span between ``start`` and ``end``."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (
            Span(kind, *match.span(1)) for match in pattern.finditer(text, start, end)
        )
    for run in _NUMBER_RUN_PATTERN.finditer(text, start, end):
        windows = []
        for number in _NUMBER_PATTERN.finditer(text, *run.span()):
            windows = [
                (offset, n_digits + len(number[1]))
                for offset, n_digits in [*windows, (number.start(), 0)]
            ]
            del windows[:-_MAX_DIGIT_GROUPS]
            for kind, valid_counts in _DIGIT_COUNT_RANGES.items():
                yield from (
                    Span(kind, offset, number.end())
                    for offset, n_digits in windows
                    if n_digits in valid_counts
                )


def features(text: str, span: Span) -> list[float]:
    """Return a span's feature vector: format features followed by context features."""
    kind, start, end = span
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    return [
        *_extract_format_features(kind, text[start:end]),
        *_extract_context_features(kind, before, after),
    ]


def _extract_format_features(kind: str, value: str) -> list[float]:
    groups = _ALNUM_GROUP_PATTERN.findall(value) or [""]
    group_lengths = [len(group) for group in groups]
    char_counts = Counter(value)
    n_digits = sum(char_counts[digit] for digit in "0123456789")
    return [
        *(kind == other for other in KINDS),
        len(value),
        n_digits,
        sum(group_lengths) - n_digits,
        sum(map(str.isupper, value)),
        len(groups),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(char_counts[separator] for separator in " -./:@"),
        sum(separator in char_counts for separator in " -./"),
        char_counts["("] + char_counts["["],
        char_counts["("] != char_counts[")"],
        value.startswith(("+", "(+")),
        "0123456789".find(groups[0][:1] or "?"),
        -sum(n * math.log2(n / len(value)) for n in char_counts.values()) / len(value),
        _passes_validation(kind, value),
        _DATE_PATTERN.search(value) is not None,
        sum(_YEAR_PATTERN.fullmatch(group) is not None for group in groups)
        / len(groups),
    ]


def _passes_validation(kind: str, value: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(value)
        case "iban":
            return iban_remainder(value) == 1
        case "ip" if ":" in value:
            return value.count(":") == 7 or value.count("::") == 1
        case "ip":
            return has_octets(value.replace("[.]", "."))
        case "email":
            return _ALNUM_GROUP_PATTERN.findall(f"0 {value}")[-1].isalpha()
    return False


def _extract_context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _WORD_PATTERN.findall(before.lower())[::-1]
    return [
        _distance_to_cue(preceding_words, PII_CUES[kind]),
        _distance_to_cue(preceding_words, NON_PII_CUES),
        before.rstrip(" \"'").endswith(("=", ":")),
        *_extract_side_features(before[::-1]),
        *_extract_side_features(after),
    ]


def _distance_to_cue(words: list[str], cues: tuple[str, ...]) -> int:
    return next(
        (index for index, word in enumerate(words[:_MAX_CUE_DISTANCE]) if word in cues),
        _MAX_CUE_DISTANCE,
    )


def _extract_side_features(context: str) -> list[float]:
    """Extract features from one side of a span. Left context must be passed reversed."""
    gap = _NEXT_NUMBER_PATTERN.match(context)
    return [
        context[:1].isalnum(),
        context.startswith(("-", "/", "_", "+")),
        gap is not None and " " not in gap[0],
        len(_ALNUM_GROUP_PATTERN.match(context, gap.end())[0]) if gap else 0,
    ]
