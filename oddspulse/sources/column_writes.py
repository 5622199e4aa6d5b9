"""Columnar writer that uses Arrow on the executors to write large DataFrames as sorted Parquet files.

Spark's writer shuffles, sorts and encodes row by row, which dominates the cost of a large load. Here tasks serialize
the rows of each output partition into Arrow IPC blocks, Spark shuffles the blocks, and the receiving tasks sort and
write whole columns. All task code is in nested functions, so the executors do not need this package.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from oddspulse.session import packing_settings, task_count
from oddspulse.sources.small_files import URI_DELIMITERS

# Below this row count, Spark's writer finishes before the Python workers have started.
MIN_ROWS = 1_000_000
# Rows per Parquet row group, and the number of rows buffered before they are split into blocks.
ROWS_PER_ROW_GROUP = 250_000
# Approximate number of rows that a task sorts in memory and writes to one file.
ROWS_PER_FILE = 1_000_000


def should_write_sorted(row_count: int) -> bool:
    """Return whether the row count is large enough to benefit from `write_sorted`."""
    return row_count >= MIN_ROWS


def make_file_writer(root: str) -> Callable[[str, Iterator[pa.Table]], list[str]]:
    """Build an executor-side function that writes row groups to a new file in a subfolder of the qualified `root`.

    It returns a list with the file's path relative to `root`, or an empty list if there are no row groups.
    """

    def write_file(parent: str, row_groups: Iterator[pa.Table]) -> list[str]:
        if (first := next(row_groups, None)) is None:
            return []
        fs, root_path = FileSystem.from_uri(quote(root, URI_DELIMITERS))
        # Each task attempt uses a unique file name, so the output of a failed attempt is never returned.
        path = f"{parent}/part-{uuid.uuid4().hex}.snappy.parquet"
        # Omit float statistics: Arrow excludes NaN from the maximum, so Spark would skip rows that match its filter.
        stats_columns = [
            field.name
            for field in first[:0].flatten().schema
            if not pa.types.is_floating(field.type)
        ]
        options = {
            "write_statistics": stats_columns,
            "write_page_checksum": True,
            "store_schema": False,
        }
        fs.create_dir(f"{root_path}/{parent}")
        with pq.ParquetWriter(
            f"{root_path}/{path}", first.schema, filesystem=fs, **options
        ) as writer:
            for row_group in chain([first], row_groups):
                writer.write_table(row_group)
        return [path]

    return write_file


def write_sorted(
    rows: DataFrame,
    row_count: int,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    root: str,
) -> list[str]:
    """Write approximately `row_count` rows, partitioned by `partition_by` and sorted by `sort_by` within each file.

    Returns the file paths relative to the qualified `root`. Only these are valid: failed tasks may leave orphan files.
    """
    write_file = make_file_writer(root)
    rows_per_group = ROWS_PER_ROW_GROUP
    rows_per_file = ROWS_PER_FILE

    def coalesce_batches(
        batches: Iterable[pa.RecordBatch], min_rows: int
    ) -> Iterator[pa.Table]:
        buffer, count = [], 0
        for batch in batches:
            buffer.append(batch)
            count += len(batch)
            if count >= min_rows:
                combined = pa.Table.from_batches(buffer).combine_chunks()
                buffer = []
                count = 0
                yield combined
        if count:
            yield pa.Table.from_batches(buffer).combine_chunks()

    def dense_rank(column: pa.ChunkedArray) -> np.ndarray:
        """Encode values as small order-preserving integers, so that only distinct values need to be compared."""
        encoded = column.chunk(0).dictionary_encode(null_encoding="encode")
        ranks = pc.rank(encoded.dictionary, null_placement="at_start").to_numpy()
        return ranks.astype(np.min_scalar_type(len(ranks)))[encoded.indices.to_numpy()]

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for table in coalesce_batches(batches, rows_per_group):
            ranks = np.stack([dense_rank(table[name]) for name in partition_by])
            order, data = np.lexsort(ranks), table.drop_columns(partition_by)
            boundaries = (
                np.flatnonzero(np.diff(ranks.take(order, axis=1)).any(axis=0)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(table)]):
                folder = "/".join(
                    f"{name}={table[name][order[start]].as_py()}"
                    for name in partition_by
                )
                block = pa.BufferOutputStream()
                with pa.ipc.new_stream(block, data.schema, options=options) as stream:
                    stream.write_table(data.take(order[start:end]))
                yield pa.record_batch(
                    {"folder": [folder], "block": [block.getvalue().to_pybytes()]}
                )

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        keyed_blocks = (
            row
            for batch in batches
            for row in zip(batch["folder"].to_pylist(), batch["block"])
        )
        for folder, blocks in groupby(keyed_blocks, itemgetter(0)):
            streams = (
                pa.ipc.open_stream(block.as_py(), options=options)
                for _, block in blocks
            )
            for table in coalesce_batches(chain.from_iterable(streams), rows_per_file):
                order = np.lexsort(
                    [dense_rank(table[name]) for name in reversed(sort_by)]
                )
                row_groups = (
                    table.take(order[i : i + rows_per_group])
                    for i in range(0, len(table), rows_per_group)
                )
                yield pa.record_batch({"path": write_file(folder, row_groups)})

    num_tasks = max(task_count(rows.sparkSession), row_count // rows_per_file)
    with packing_settings(rows.sparkSession):
        # Rebalancing splits a partition skewed by a hot market across tasks, while a small one gets a single file.
        blocks_df = rows.mapInArrow(
            serialize_blocks, "folder string, block binary"
        ).hint("rebalance", num_tasks, "folder")
        written = (
            blocks_df.sortWithinPartitions("folder")
            .mapInArrow(write_blocks, "path string")
            .collect()
        )
    return sorted(row.path for row in written)
