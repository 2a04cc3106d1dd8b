"""Discover jobs: public functions whose first two parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

_JOB_PACKAGES = (
    "plans",
    "quality",
    "releases",
    "reports",
    "entities",
    "networks",
    "estimates",
    "models",
)


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs keyed by name. Each job returns a DataFrame, described in its docstring."""
    jobs = {}
    for package in (
        importlib.import_module(f"annals.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in vars(module).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module.__name__
                ):
                    parameters = list(inspect.signature(function).parameters)
                    if parameters[:2] == ["spark", "data_dir"] and not name.startswith(
                        "_"
                    ):
                        jobs[name] = function
    return jobs
