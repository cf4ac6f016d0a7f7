"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dayfold.plans import (
    allowlist,
    databases,
    landing,
    maintenance,
    models,
    monitoring,
    reports,
    steps,
    tables,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            allowlist,
            databases,
            landing,
            maintenance,
            models,
            monitoring,
            reports,
            steps,
            tables,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
