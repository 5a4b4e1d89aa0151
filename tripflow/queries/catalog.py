"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripflow.queries import (
    cleaning,
    constraints,
    duplicates,
    guard,
    learning,
    live_table,
    migration,
    profiling,
    stations,
    usage,
)

_TOPIC_MODULES = (
    profiling,
    cleaning,
    duplicates,
    migration,
    constraints,
    guard,
    live_table,
    usage,
    stations,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
