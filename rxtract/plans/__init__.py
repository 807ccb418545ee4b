"""Job definitions: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that write tables accept a ``namespace``. If provided, the job reuses the state of previous
runs in that namespace; otherwise it creates a new namespace in the shared directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of this package's modules), keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    ]
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
