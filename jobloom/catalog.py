"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from jobloom import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Find the ``(spark, data_dir, ...) -> DataFrame`` functions defined in ``modules``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }
