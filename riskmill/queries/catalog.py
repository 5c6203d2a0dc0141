"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskmill import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's functions that take ``data_dir``, keyed by name, excluding the ``inputs`` module."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "inputs"
    ]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }
