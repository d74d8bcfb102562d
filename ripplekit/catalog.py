"""Job discovery and lookup of each job's reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from ripplekit import plans, streaming

Job = Callable[..., DataFrame]

_JOB_ARGUMENTS = ["spark", "data_dir", "output_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose first parameters are (spark, data_dir, output_dir), keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3] == _JOB_ARGUMENTS
    }


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's keyword parameters, all of which have defaults."""
    return list(inspect.signature(job).parameters.values())[len(_JOB_ARGUMENTS) :]


def get_sql_definition(job: Job) -> str | None:
    """Return the DuckDB query over the input tables that defines a job's result under default options, or None."""
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
