"""Command-line flags for a job, derived from its keyword-only parameters.

A parameter that takes a settings dataclass expands to one flag per field.
"""

import inspect
import re
from argparse import SUPPRESS, ArgumentParser, Namespace
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import Any, get_args

from kerbwatch.functions.clock import to_utc
from kerbwatch.jobs import Job

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def instant(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp with a time zone, such as ``2026-04-01T18:00Z``."""
    return datetime.now(UTC) if text == "now" else to_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse an integer with a unit suffix, such as ``90s``, ``15m``, ``6h`` or ``2d``."""
    if not re.fullmatch(r"[0-9]+[smhd]", text):
        raise ValueError(f"{text} is not a duration")
    return timedelta(**{_DURATION_UNITS[text[-1]]: int(text[:-1])})


def numbered_paths(text: str) -> dict[int, str]:
    """Parse comma-separated ``number=path`` pairs, such as ``1=spring.txt,2=summer.txt``."""
    pairs = (pair.split("=", 1) for pair in text.split(","))
    return {int(number): path for number, path in pairs}


_FLAG_KWARGS_BY_TYPE: dict[Any, dict] = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {"metavar": "TEXT"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": instant, "metavar": "TIME"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    tuple[int, int]: {"type": int, "nargs": 2, "metavar": ("FROM", "TO")},
    tuple[str, ...]: {"nargs": "+", "metavar": "TEXT"},
    dict[int, str]: {"type": numbered_paths, "metavar": "N=PATH,..."},
}


def add_flags(parser: ArgumentParser, job: Job) -> None:
    """Add a flag to ``parser`` for each configurable option of ``job``."""
    for parameter in _get_keyword_only_parameters(job):
        if is_dataclass(parameter.default):
            group = parser.add_argument_group(
                parameter.name, inspect.getdoc(parameter.default)
            )
            for field in fields(parameter.default):
                _add_flag(
                    group,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        else:
            _add_flag(parser, parameter.name, parameter.annotation, parameter.default)


def build_job_kwargs(args: Namespace, job: Job) -> dict[str, Any]:
    """Build the keyword arguments for ``job`` from the parsed command-line ``args``."""
    arg_values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }
    job_kwargs = {}
    for parameter in _get_keyword_only_parameters(job):
        if is_dataclass(parameter.default):
            overridden_fields = arg_values.keys() & {
                field.name for field in fields(parameter.default)
            }
            job_kwargs[parameter.name] = replace(
                parameter.default,
                **{name: arg_values[name] for name in overridden_fields},
            )
        elif parameter.name in arg_values:
            job_kwargs[parameter.name] = arg_values[parameter.name]
    return job_kwargs


def _get_keyword_only_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_flag(parser_or_group: Any, name: str, value_type: Any, default: Any) -> None:
    value_type = (
        get_args(value_type)[0] if isinstance(value_type, UnionType) else value_type
    )
    help_text = None if default in (None, False) else f"default: {default}"
    flag = "--" + name.replace("_", "-")
    parser_or_group.add_argument(
        flag, default=SUPPRESS, help=help_text, **_FLAG_KWARGS_BY_TYPE[value_type]
    )
