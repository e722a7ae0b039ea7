"""Registry of the built-in queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import (
    auditing,
    issuing,
    ledgers,
    printing,
    reporting,
    sheets,
    updates,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ledgers,
            sheets,
            workbooks,
            printing,
            issuing,
            reporting,
            auditing,
            updates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def format_query_overview() -> str:
    """List each query's name followed by the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in get_all_queries().items()
    )
