"""Helpers for controlling where Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it, leaving its value unchanged.

    Spark inlines ordinary column expressions into downstream filters and join keys, which repeats
    expensive work. Generator output is not inlined. Use at most once per `select`.
    """
    return F.explode(F.array(value))
