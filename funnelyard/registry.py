"""Registry of the queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "jobs.queries",
    "sources.queries",
    "plans.performance.queries",
    "plans.quality.queries",
    "plans.audience.queries",
    "plans.ledger.queries",
    "plans.customers.queries",
    "plans.attribution.queries",
    "plans.estimates.queries",
    "streaming.queries",
    "models.queries",
    "sources.steps",
    "plans.performance.steps",
    "plans.quality.steps",
    "plans.audience.steps",
    "plans.ledger.steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in `QUERY_MODULES`, in definition order."""
    modules = [import_module(f"{__package__}.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_options(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
