"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.queries import (
    cash,
    cleaning,
    forecasting,
    learning,
    maintenance,
    reports,
    scoring,
    steps,
    streams,
    training,
)

MODULES = (
    cleaning,
    training,
    forecasting,
    cash,
    scoring,
    maintenance,
    reports,
    streams,
    learning,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
