"""Helpers for building and running streaming queries that write to a store."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddspulse.schemas import TableSpec
from oddspulse.sources.files import read_stream
from oddspulse.sources.scratch import scratch_path, scratch_scope
from oddspulse.sources.store import Store
from oddspulse.sources.table import while_unchanged

StreamJob = Callable[[DataFrame, Store], DataStreamWriter]


def build_store_writer(
    stream: DataFrame,
    store: Store,
    job: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls `batch_fn` on each micro-batch and checkpoints to the store.

    Spark replays the last batch after a failure, so `batch_fn` must be idempotent. Replaced files
    are removed one batch later, which gives readers of the previous version time to finish.
    Intermediate results are cleaned up after each batch. A batch restarts if markets are deleted concurrently.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.reclaim()
        with scratch_scope():
            while_unchanged(store.last_deletion, partial(batch_fn, batch_df, batch_id))

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.progress_path(job)
    )


def process_available(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    job: StreamJob, store: Store, spec: TableSpec, batches: Iterable[DataFrame]
) -> None:
    """Replay stored rows through a job, writing one batch at a time to a landing folder and restarting the stream."""
    landing = scratch_path(store.spark, "landing")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing)
        process_available(job(read_stream(store.spark, landing, spec), store))
