"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import (
    content,
    correlation,
    factors,
    loading,
    popularity,
    profiles,
    serving,
    similarity,
    splits,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    profiles,
    splits,
    similarity,
    correlation,
    popularity,
    content,
    factors,
    serving,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statement(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
