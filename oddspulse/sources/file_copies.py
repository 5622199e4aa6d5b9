"""Copy Parquet files on the executors, excluding rows by key.

Scattered corrections touch most of a table's files but very few rows in each. Spark's writer would re-sort and
re-encode all the unchanged rows one by one. Here only the keys are shuffled, each to the task that makes a columnar
copy of its file with Arrow. As in `small_files`, the executors do not need this package.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from oddspulse.sources.column_writes import make_file_writer
from oddspulse.sources.small_files import URI_DELIMITERS, is_reachable

# Below this total size, Spark finishes the rewrite before the Python workers have started.
LEAST_BYTES = 8 << 20
# Number of rows that a task holds in memory at a time. Each batch becomes one row group.
BATCH_ROWS = 250_000
# Files vary in size and are hash-partitioned across tasks, so it takes several tasks per core to keep all cores busy.
TASKS_PER_CORE = 4


def should_copy_files(root: str, files: Iterable[str]) -> bool:
    """Return whether to use `copy_files_excluding_keys` for these files under the qualified `root`.

    Arrow must be able to access them, and their total size must be large enough to benefit.
    """
    if not is_reachable(root):
        return False
    fs, root_path = FileSystem.from_uri(quote(root, URI_DELIMITERS))
    sizes = (fs.get_file_info(f"{root_path}/{file}").size or 0 for file in files)
    return any(total >= LEAST_BYTES for total in accumulate(sizes))


def copy_files_excluding_keys(
    keys_df: DataFrame, file_column: str, root: str, folder: str
) -> list[str]:
    """Copy each file listed in `file_column` of `keys_df`, dropping rows that match on all its other columns.

    Returns the paths of the copies, in which `folder` replaces the top-level folder. All paths are relative to the
    qualified `root`. Row order is preserved, and a file with no remaining rows is not copied.
    """
    key_columns = [name for name in keys_df.columns if name != file_column]
    batch_rows = BATCH_ROWS
    string_columns = [
        name
        for name, sql_type in keys_df.dtypes
        if name in key_columns and sql_type == "string"
    ]
    write_file = make_file_writer(root)

    def anti_join(source: pq.ParquetFile, keys: pa.Table) -> Iterator[pa.Table]:
        for batch in source.iter_batches(batch_rows, use_threads=False):
            # Prefilter on the dictionary-encoded strings to rule out most rows before joining on the full key.
            candidates = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            is_candidate = np.ones(len(batch), bool)
            keep_mask = np.ones(len(batch), bool)
            for name in string_columns:
                in_keys = pc.is_in(
                    batch[name].dictionary, keys[name].cast(batch[name].type.value_type)
                )
                is_candidate = pc.and_(is_candidate, in_keys.take(batch[name].indices))
            candidates = candidates.filter(is_candidate).cast(
                keys.schema.append(candidates.field("_row"))
            )
            keep_mask[
                candidates.join(
                    keys, key_columns, join_type="left semi", use_threads=False
                )["_row"].to_numpy()
            ] = False
            if keep_mask.any():
                yield pa.table(batch.filter(keep_mask))

    def copy_file(keys: pa.Table) -> pa.Table:
        fs, root_path = FileSystem.from_uri(quote(root, URI_DELIMITERS))
        file = keys[file_column][0].as_py()
        options = {
            "filesystem": fs,
            "read_dictionary": string_columns,
            "page_checksum_verification": True,
        }
        with pq.ParquetFile(f"{root_path}/{file}", **options) as source:
            paths = write_file(
                "/".join([folder, *file.split("/")[1:-1]]),
                anti_join(source, keys.select(key_columns)),
            )
        return pa.table({"path": pa.array(paths, pa.string())})

    keys_by_file = keys_df.repartition(
        TASKS_PER_CORE * keys_df.sparkSession.sparkContext.defaultParallelism,
        file_column,
    )
    return sorted(
        row.path
        for row in keys_by_file.groupBy(file_column)
        .applyInArrow(copy_file, "path string")
        .collect()
    )
