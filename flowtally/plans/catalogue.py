"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowtally.plans import clusters, files, kmeans, streams, user_functions, words

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take `data_dir`, by name in definition order."""
    return {
        name: member
        for module in (words, files, user_functions, clusters, kmeans, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }


def describe_query(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
