"""Helpers for column expressions that work on whole arrays within one row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per use, even inside a lambda."""
    return F.transform(F.array(value), body)[0]


def positions(items: Column, short_by: int = 0) -> Column:
    """Return the zero-based indices of an array, excluding the last `short_by`."""
    count = F.size(items) - short_by
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column, sql_type: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(sql_type), lambda acc, x: acc + x)
