"""Registry of named queries for lookup at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchform.plans import (
    features,
    feeds,
    fixtures,
    forecasts,
    form,
    leagues,
    matches,
    models,
    seasons,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            seasons,
            matches,
            form,
            features,
            models,
            fixtures,
            forecasts,
            leagues,
            feeds,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
