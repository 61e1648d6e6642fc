"""Synthetic sentences with labelled PII spans, for training when no labelled data is available.

All addresses, numbers and keys are randomly generated, not taken from real people.
"""

import random
from collections.abc import Callable, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.llm.pii.candidates import PII_CUES, NON_PII_CUES
from kerbwatch.llm.pii.rules import (
    KINDS,
    Span,
    certain_spans,
    iban_remainder,
    passes_luhn,
)
from kerbwatch.llm.tasks import Columns, map_partitions
from kerbwatch.session import checkpoint

# Template placeholders: ``#`` is a digit, ``N`` a digit from 2 to 9, ``H`` a hex digit, ``U`` an
# uppercase letter, ``X`` an alphanumeric, ``W`` a word, ``Y`` a year, ``M`` a month, ``D`` a day.
_PII_TEMPLATES = {
    "email": (
        *(
            "W@W.com",
            "W.W@W.org",
            "W.##@W#.W.com",
            "W_W@W.co.uk",
            "Wé@W.fr",
            "W @ W.com",
        ),
        *("W [at] W [dot] com", "W(at)W.de", "W.W{at}W{dot}org", "W at W dot net"),
    ),
    "ip": (
        *(
            ":".join(["HHHH"] * 8),
            "2001:HHH:HHHH::HHHH:HHH:HHHH",
            "fe80::HHHH:HHH:HHHH:HHHH",
        ),
        *("2a0H:HHHH:HH::H", "1##[.]##[.]#[.]1##", "N#[.]1##[.]##[.]##"),
        *("1##.#.#.##", "N#.1##.##.1##"),
    ),
    "card": (
        *(
            "4###############",
            "5###############",
            "################",
            "37#############",
        ),
        *(
            "4### #### #### ####",
            "5###-####-####-####",
            "N### #### #### ####",
            "34## ###### #####",
        ),
    ),
    "phone": (
        *(
            "+1 (###) N##-####",
            "+1-N##-N##-####",
            "+44 ## #### ####",
            "+49 ### #######",
        ),
        *(
            "+33 # ## ## ## ##",
            "+N##########",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
        ),
        *(
            "1-8##-N##-####",
            "0N# #### ####",
            "0N ## ## ## ##",
            "0N#/#######",
            "07### ######",
        ),
    ),
    "iban": (
        *(
            "UU00 #### #### #### #### ##",
            "UU00##################",
            "UU00 UUUU #### #### #### ##",
        ),
        *("UU00 #### #### #### #### #### ###", "UU00UUUU##########"),
    ),
    "national_id": ("N##-##-####", "1##-##-####", "0##-##-####"),
    "secret": ("sk_" + "X" * 32, "W_" + "X" * 36, "W-" + "X" * 24),
}
# These are PII only after a cue for their kind; without one they serve as negative examples.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 15, "#" * 16, "4" + "#" * 15, "5" + "#" * 15, "#" * 19),
    "phone": ("N##-####", "N##N######", "N## ### ###"),
    "national_id": ("#########", "### ## ####"),
    "secret": (
        *("H" * 32, "H" * 40, "H" * 64),
        *("X" * 22 + "==", "W##!XX", "X" * 12, "U" * 16 + "####"),
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D 1#:3#:0#",
        "1#:2#:4#",
        "Y-Y",
        "Y - Y",
        "(Y-Y)",
        "Y Y Y Y",
    ),
    *(
        "N ### ###",
        "N# ### ### ###",
        "N.###.###",
        "N####.##",
        "N#.###### N.######",
        "0.#########",
    ),
    *(
        "#.##.####",
        "978-#-###-#####-#",
        "978##########",
        "1#########",
        "1############",
        "N######",
    ),
    *(
        "1## - 2####",
        "W at W.com",
        "W at #.##",
        "W@#.#.#",
        "W::HH",
        "W/W-W-W-Y/W",
        "W_W_W_v#_W_W",
    ),
    *(
        "HHHHHHHH-HHHH-4HHH-HHHH-HHHHHHHHHHHH",
        "key: WW",
        "token = W.W()",
        "password: ********",
    ),
    *(
        " ".join([number] * 9)
        for number in ("#", "##", "###", "####", "#.##", "## # ###")
    ),
)
# These are negative examples only after a non-PII cue.
_CODE_TEMPLATES = (
    "################",
    "N##-N##-####",
    "####-####-####-####",
    "N##-#######-#######",
)

_PLACEHOLDER_GENERATORS: dict[str, Callable[[random.Random], str]] = {
    "#": lambda rng: rng.choice(digits),
    "N": lambda rng: rng.choice(digits[2:]),
    "H": lambda rng: rng.choice("0123456789abcdef"),
    "U": lambda rng: rng.choice(ascii_uppercase),
    "X": lambda rng: rng.choice(ascii_letters + digits),
    "W": lambda rng: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
    "Y": lambda rng: str(rng.randint(1850, 2039)),
    "M": lambda rng: f"{rng.randint(1, 12):02}",
    "D": lambda rng: f"{rng.randint(1, 28):02}",
}
# Delimiter pairs: (between the cue and its value, after the value).
_VALUE_DELIMITERS = (
    (" ", ""),
    (": ", ""),
    (" is ", ""),
    (" no. ", ""),
    ("=", ""),
    (' = "', '"'),
)
_SUFFIXES = ("", "", "", "", ".", ",", "!!", ";", "\n", " |")


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ``spans``."""

    def generate_batch(seeds: Sequence[int]) -> Columns:
        return dict(zip(("text", "spans"), zip(*map(invented_example, seeds))))

    examples = map_partitions(
        spark.range(count),
        lambda batches: (generate_batch(batch["id"].to_pylist()) for batch in batches),
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
    # Without a checkpoint, chaining another Python step permanently doubles workers per executor.
    return checkpoint(examples)


def invented_example(seed: int) -> tuple[str, list[Span]]:
    """Return a short random text mixing PII and non-PII values, along with its PII spans."""
    rng, text, spans = random.Random(seed), "", []
    for _ in range(rng.randint(1, 3)):
        kind, cue, value = (
            _generate_pii_value(rng)
            if rng.random() < 0.5
            else _generate_non_pii_value(rng)
        )
        opening, closing = rng.choice(_VALUE_DELIMITERS) if cue else ("", "")
        text += _fill_template(rng, "W " * max(0, rng.randint(-3, 7)))
        text += rng.choice((cue, cue.upper())) + opening
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        suffix = "" if kind == "secret" and not closing else rng.choice(_SUFFIXES)
        text += f"{value}{closing}{suffix} "
    return text + _fill_template(rng, "W " * rng.randint(0, 4)), spans


def _generate_pii_value(rng: random.Random) -> tuple[str, str, str]:
    kind = rng.choice(KINDS)
    cue = rng.choice(PII_CUES[kind]) if rng.random() < 0.6 else ""
    value = _fill_template(
        rng,
        rng.choice(
            _PII_TEMPLATES[kind] + (_AMBIGUOUS_TEMPLATES.get(kind, ()) if cue else ())
        ),
    )
    # A mistyped card number is still PII, but only a cue or its grouping distinguishes it from IDs.
    if kind == "card" and (rng.random() < 0.6 or (value.isdigit() and not cue)):
        value = next(
            value[:-1] + digit for digit in digits if passes_luhn(value[:-1] + digit)
        )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return (
        kind,
        cue,
        value.upper() if kind == "secret" and rng.random() < 0.2 else value,
    )


def _generate_non_pii_value(rng: random.Random) -> tuple[None, str, str]:
    cue = rng.choice(NON_PII_CUES) if rng.random() < 0.4 else ""
    template_groups = [
        _NON_PII_TEMPLATES,
        _NON_PII_TEMPLATES,
        rng.choice(list(_AMBIGUOUS_TEMPLATES.values())),
        *[_CODE_TEMPLATES] * bool(cue),
    ]
    value = _fill_template(rng, rng.choice(rng.choice(template_groups)))
    # Resample values that the rules would redact, such as an ID that happens to be a valid card.
    return (
        _generate_non_pii_value(rng)
        if any(certain_spans(value, 0, len(value)))
        else (None, cue, value)
    )


def _fill_template(rng: random.Random, template: str) -> str:
    return "".join(
        _PLACEHOLDER_GENERATORS[char](rng) if char in _PLACEHOLDER_GENERATORS else char
        for char in template
    )
