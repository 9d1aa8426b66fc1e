"""Discovery of named queries and lookup of their reference SQL."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockstrata.queries import (
    bronze,
    buying,
    gold,
    history,
    inventory,
    landing,
    learning,
    operations,
    silver,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    landing,
    bronze,
    silver,
    inventory,
    gold,
    history,
    buying,
    operations,
    learning,
)


def discover_queries() -> dict[str, Query]:
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None if it is not defined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
