"""Plan lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillway.plans import (
    changes,
    progress,
    registrations,
    sales,
    stored_counts,
    topics,
    users,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Every plan, under the name ``<module>.<function>``, such as ``registrations.recent_counts``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": function
        for module in (
            users,
            registrations,
            sales,
            topics,
            changes,
            stored_counts,
            progress,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
