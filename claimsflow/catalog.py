"""Registry of built-in queries by name. Each takes a SparkSession and a folder of source tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimsflow.audits import queries as audits
from claimsflow.jobs import queries as jobs
from claimsflow.marts import queries as marts
from claimsflow.models import queries as models
from claimsflow.plans import queries as plans
from claimsflow.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (jobs, plans, marts, audits, streaming, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
