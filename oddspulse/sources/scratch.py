"""Materialize intermediate results in the cluster's shared folder, where they survive executor loss.

Results are written as Parquet, so downstream steps benefit from column pruning and Spark has accurate
size statistics when deciding whether to broadcast them.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from oddspulse.session import is_local, write_settings
from oddspulse.sources.folders import OwnedFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is removed when the application exits, and return its path."""
    folder = OwnedFolder(spark, shared_folder(spark), label)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage. Data is kept until the `scratch_scope` or application exits."""
    scope = _scope.get()
    if scope is not None:
        return scope.enter_context(staged(rows))
    return _write_and_read(rows, scratch_path(rows.sparkSession, "step"))


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and also return bounded-size aggregates computed in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return result_df, Row(**observation.get)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the data when the context exits."""
    folder = OwnedFolder(rows.sparkSession, shared_folder(rows.sparkSession), "step")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything materialized within the context, so long-running jobs do not leak scratch data."""
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with write_settings(rows.sparkSession):
        rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
