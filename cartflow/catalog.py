"""Catalog of built-in queries: every public function that takes ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartflow import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(name: str, function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]


@cache
def all_queries() -> dict[str, Query]:
    """Discover all batch, streaming and model queries and return them keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(name, function)
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
