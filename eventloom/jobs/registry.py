"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventloom.jobs import (
    checks,
    configuration,
    consuming,
    discovery,
    extracts,
    intake,
    loads,
    monitoring,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    consuming,
    streams,
    intake,
    checks,
    configuration,
    extracts,
    loads,
    monitoring,
    discovery,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def writes_tables(job: Job) -> bool:
    """Return whether a job writes tables, as indicated by an `output_dir` parameter."""
    return "output_dir" in inspect.signature(job).parameters
