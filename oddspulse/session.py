"""Spark session configuration and concurrent job execution."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but once adaptive query execution (AQE)
# has coalesced their partitions, rows with the same key can end up in two tasks.
SAFE_UNION_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

# Small shuffles often feed expensive work: parsing JSON, filling a time grid or writing to hundreds of directories.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}

# Applied only while the library writes files.
WRITE_SETTINGS = {
    **SAFE_UNION_SETTINGS,
    **SMALL_PARTITION_SETTINGS,
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A write's shuffle files are never reused, but Spark would otherwise keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit memory use: a batch of long strings is copied several times across the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Applied by `build_session`. A caller-provided session is used as is.
DEFAULT_SETTINGS = {
    **SAFE_UNION_SETTINGS,
    **SMALL_PARTITION_SETTINGS,
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and codegen for listing normalisation would exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JVM case mappings also handle Unicode and avoid several seconds of ICU startup on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state never expires, so it must be stored on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark's defaults for these suit a cluster. In local mode they scale with the core count instead.
TASK_COUNT_SETTINGS = ("spark.sql.shuffle.partitions", LISTING_TASKS_SETTING)
# In local mode, listing a table's date partitions on the driver is faster than launching a listing job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}

_lock = Lock()
_ref_counts: Counter[tuple] = Counter()
_original_settings: dict[tuple, dict[str, str | None]] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply `WRITE_SETTINGS`, restoring the original values when the session's last writer exits."""
    return _override_settings(spark, WRITE_SETTINGS)


def rewrite_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit scan partitions to a size one task can sort. Sorting needs about 10x the Parquet size."""
    return _override_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


def listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to two tasks per core, avoiding the overhead of one task per directory."""
    return _override_settings(
        spark, {LISTING_TASKS_SETTING: str(2 * spark.sparkContext.defaultParallelism)}
    )


@contextmanager
def packing_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session for writing narrow rows through Arrow.

    With any lower byte limit, Spark would measure the batch size after every row.
    """
    arrow_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    with write_settings(spark), rewrite_settings(spark), _override_settings(
        spark, arrow_settings
    ):
        yield


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    override_key = (spark, *settings)
    with _lock:
        if not _ref_counts[override_key]:
            _original_settings[override_key] = {
                name: spark.conf.get(name, None) for name in settings
            }
            _apply_settings(spark, settings)
        _ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[override_key] -= 1
            if not _ref_counts[override_key]:
                del _ref_counts[override_key]
                _apply_settings(spark, _original_settings.pop(override_key))


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from `spark-submit` or `settings`."""
    builder = (
        SparkSession.builder.appName("oddspulse")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording a Python call site for every column makes building a plan several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    spark = builder.getOrCreate()
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        defaults |= LOCAL_SETTINGS | dict.fromkeys(
            TASK_COUNT_SETTINGS, str(2 * spark.sparkContext.defaultParallelism)
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def task_count(spark: SparkSession) -> int:
    """Return the partition count for expensive stages with small shuffles, whose cost AQE would underestimate."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If a job fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
