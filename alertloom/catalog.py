"""Job discovery. A job is a function that can be called as `job(spark, data_dir)`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "analytics", "streaming", "models")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"alertloom.{name}") for name in PACKAGES):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [p.name for p in parameters if p.default is p.empty]
                if required == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
