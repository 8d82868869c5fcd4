"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tidemark.queries import (
    adjustments,
    ads,
    bars,
    events,
    futures,
    pages,
    payouts,
    prices,
    staged,
    ticks,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    prices,
    staged,
    bars,
    ticks,
    futures,
    adjustments,
    events,
    ads,
    pages,
    payouts,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a query with default arguments, or None if it has none."""
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)
