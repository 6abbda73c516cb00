"""Predefined jobs over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

A plan only composes library components. It never modifies the data directory: all output goes to
a new directory under ``spark.checkpoint.dir``. Where the result can be specified exactly, the
adjacent ``<PLAN>_SQL`` constant holds the equivalent DuckDB query, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def find_plans() -> dict[str, Plan]:
    """Return this package's plans by name: all public functions with a ``data_dir`` parameter."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
