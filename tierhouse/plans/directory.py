"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import (
    gold,
    kpis,
    loads,
    model,
    monitoring,
    planning,
    quality,
    silver,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, ordered from ingestion to reporting."""
    return {
        name: query
        for module in (loads, silver, quality, gold, kpis, model, monitoring, planning)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }
