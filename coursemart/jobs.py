"""Job discovery. A job is any public function with the signature `(spark, source, ...)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from coursemart import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "source"] and not function.__name__.startswith(
        "_"
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in `coursemart.plans` and `coursemart.streaming`, keyed and sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))
