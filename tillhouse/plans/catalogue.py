"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import (
    accounts,
    analyst_reports,
    backfill,
    branch_uploads,
    cash,
    controls,
    dashboard,
    database_reports,
    incremental,
    learning,
    refresh,
    revenue,
    stock,
    tables,
)

_MODULES = (
    tables,
    controls,
    revenue,
    stock,
    cash,
    accounts,
    learning,
    branch_uploads,
    refresh,
    dashboard,
    analyst_reports,
    database_reports,
    incremental,
    backfill,
)

# Register every function defined in these modules whose first parameters are (spark, source_dir).
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
}
