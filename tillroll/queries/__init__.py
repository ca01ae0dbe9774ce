"""Predefined queries over a data directory, each with the signature `(spark, data_dir)`.

A query runs a report or job on the tables in `sources.tables` with default parameters and
returns amounts as doubles. Jobs write to a new directory or database under the shared scratch
directory; call `tillroll.jobs` directly to choose the output location.

If a query `name` can be expressed in SQL, its module defines a DuckDB reference query `NAME_SQL`,
and the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
