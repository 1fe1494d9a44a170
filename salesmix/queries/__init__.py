"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output also accept an output path, which defaults to a new directory under
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmix.queries import (
    analytics,
    attribution,
    cleaning,
    files,
    models,
    quality,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (files, cleaning, attribution, quality, analytics, streams, models)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
