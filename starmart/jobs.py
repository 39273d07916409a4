"""Job discovery. A job is a public function that takes ``(spark, source)`` and returns a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from starmart import learning, matching, plans, quality, reports

Job = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, int: int, float: float}


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    jobs = {}
    for package in (plans, quality, reports, matching, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    jobs[name] = function
    return jobs


def get_default_parameters(job: Job) -> dict[str, object]:
    """Return the job's parameters and their defaults, excluding ``spark`` and ``source``."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def parse_parameters(job: Job, overrides: Iterable[str]) -> dict[str, object]:
    """Parse strings like ``day=2013-06-30`` into keyword arguments, inferring types from the job's defaults."""
    defaults, parsed = get_default_parameters(job), {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in defaults or not raw_value:
            raise ValueError(
                f"{job.__name__} takes {', '.join(defaults) or 'no parameters'}, not {override!r}"
            )
        parsed[name] = _PARSERS.get(type(defaults[name]), str)(raw_value)
    return parsed


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference SQL query, or ``None`` if its result is model-based or approximate.

    Queries are stored under the job's name in each package's ``sql`` directory and are used to validate
    results on a second engine. They are written for DuckDB, against views named after the ERP tables.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
