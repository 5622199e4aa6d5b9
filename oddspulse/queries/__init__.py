"""Predefined queries over a folder with one `<table>.parquet` per input table.

Every query is a function of `(spark, sf_dir)` that returns a DataFrame. Queries that write use their
own scratch store and never modify the input folder. The `*_sql` modules define equivalent queries in
DuckDB SQL, and the tests compare the results.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

# The default reference time (`now`) for queries.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)

TOPICS = (
    "ingestion",
    "scoring",
    "serving",
    "storage",
    "ticks",
    "trends",
    "tuning",
    "markets",
    "learning",
    "streams",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
