"""Registry of all jobs and reports in the library, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbwatch.plans import (
    collection,
    delays,
    detection,
    flags,
    indicators,
    losses,
    modelling,
    network,
    publishing,
    quality,
)
from kerbwatch.streaming import audit, collector, dashboard, watch

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    collection,
    detection,
    flags,
    losses,
    delays,
    quality,
    network,
    indicators,
    publishing,
    modelling,
    collector,
    watch,
    dashboard,
    audit,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name.

    Each takes a SparkSession and a source directory as its first two arguments.
    """
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
