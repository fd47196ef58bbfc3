"""Job discovery for batch and streaming jobs."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from parkcast import plans, streaming

type Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public `(spark, data_dir, ...)` functions in `plans` and `streaming`, by name."""
    modules = (
        import_module(module.name)
        for package in (plans, streaming)
        for module in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
