"""The store: a root folder containing all output tables and the checkpoints of the jobs that write them."""

import uuid
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import SparkSession

from oddspulse.schemas import (
    STORED_MARKET,
    STORED_TICK,
    TREND_SCORE,
    TREND_SIGNAL,
    TableSpec,
)
from oddspulse.session import run_concurrently
from oddspulse.sources.files import read_table
from oddspulse.sources.folders import AtomicJsonFile, list_names
from oddspulse.sources.layout import plan_buckets
from oddspulse.sources.scratch import scratch_path
from oddspulse.sources.table import Result, Table, while_unchanged


class Store:
    """A collection of tables under one root folder. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._tables: dict[str, Table] = {}
        self.markets = self.table(STORED_MARKET)
        self.ticks = self.table(STORED_TICK)
        self.signals = self.table(TREND_SIGNAL)
        self.scores = self.table(TREND_SCORE)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, cached by name."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark, f"{self.path}/{spec.name}", spec
            )
        return self._tables[spec.name]

    def progress_path(self, job: str) -> str:
        """Return a job's checkpoint location."""
        return f"{self.path}/_progress/{job}"

    def bookmark(self, job: str) -> AtomicJsonFile:
        """Return the persistent bookmark that tracks a job's progress."""
        return AtomicJsonFile(self.spark, f"{self.progress_path(job)}.json")

    def last_deletion(self) -> str | None:
        """Return a token that changes on every call to `announce_deletion`."""
        return self.bookmark("deletion").get()

    def announce_deletion(self) -> None:
        """Record that markets were deleted, so jobs using `restarts_after_deletion` do not commit stale data."""
        self.bookmark("deletion").set(uuid.uuid4().hex)

    def reclaim(self) -> None:
        """Remove files written through this instance that are no longer referenced by a table."""
        for table in self._tables.values():
            table.reclaim()

    def obsolete_locations(self) -> list[str]:
        """List folders and files that no table needs anymore. The store owner must delete those from earlier jobs."""
        names = [
            name
            for name in list_names(self.spark, self.path)
            if not name.startswith("_")
        ]
        tables = [
            Table(self.spark, f"{self.path}/{name}", TableSpec(name, {}))
            for name in names
        ]
        return [
            location
            for table in tables
            if table.exists()
            for location in table.obsolete_locations()
        ]


def restarts_after_deletion(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to restart after a concurrent deletion, so it cannot reinsert deleted markets.

    Intended for idempotent jobs that write per-market rows to the store passed as their first argument.
    """

    @wraps(job)
    def wrapper(store: Store, *args, **kwargs) -> Result:
        return while_unchanged(
            store.last_deletion, partial(job, store, *args, **kwargs)
        )

    return wrapper


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared folder. It is removed when the application exits."""
    return Store(spark, scratch_path(spark, "store"))


def scratch_copy(spark: SparkSession, folder: str, *specs: TableSpec) -> Store:
    """Copy input tables into a new scratch store, so a job can run without modifying the originals."""
    store = scratch_store(spark)

    def copy_table(spec: TableSpec) -> None:
        df = read_table(spark, folder, spec)
        store.table(spec).overwrite(df, plan_buckets(df, spec))

    run_concurrently(spark, *(partial(copy_table, spec) for spec in specs))
    return store
