"""Built-in jobs for the service-case tables described in the README.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
models or tables also take an ``output`` directory, which defaults to a new directory under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError

JOB_MODULES = (
    "preparation",
    "sampling",
    "training",
    "groups",
    "learners",
    "incremental",
    "scoring",
    "evaluation",
    "forecasting",
    "flows",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function defined in one of ``JOB_MODULES``."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def find_job(name: str) -> Callable[..., DataFrame]:
    jobs = discover_jobs()
    if name not in jobs:
        raise SettingsError(f"there is no job {name!r}")
    return jobs[name]
