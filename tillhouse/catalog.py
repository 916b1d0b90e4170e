"""Registry of all public queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import queries as audits
from tillhouse.estimates import queries as estimates
from tillhouse.models import queries as models
from tillhouse.plans import star_queries, store_queries
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        store_queries,
        star_queries,
        audits,
        reports,
        streaming,
        estimates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
