"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftloom.queries import (
    audits,
    dashboard,
    feeds,
    live,
    machines,
    models,
    orders,
    planning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feeds, machines, orders, dashboard, audits, models, planning, live)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
