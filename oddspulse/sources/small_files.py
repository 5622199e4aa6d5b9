"""List and read large numbers of small files on the executors.

Spark's file sources collect every file status on the driver and launch one task per 32 files. Here tasks use Arrow
to list folders and open files by name, so callers must first check file system access with `is_reachable`.
Task functions do not reference this package, so the executors do not need it.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A task emits a batch once it has buffered this many bytes.
BATCH_BYTES = 8 << 20
URI_DELIMITERS = ":/@"


def is_reachable(path: str) -> bool:
    """Return whether a qualified path exists and is accessible through Arrow."""
    try:
        fs, fs_path = FileSystem.from_uri(quote(path, URI_DELIMITERS))
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def find_files(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Recursively search the qualified paths and return the `path` of each file called `name`.

    Non-matching files are filtered out on the executors. Like Spark's readers, this skips hidden folders and
    empty files.
    """

    def list_entries(path: str) -> Iterator[tuple[str, bool]]:
        fs, fs_path = FileSystem.from_uri(quote(path, URI_DELIMITERS))
        path_info = fs.get_file_info(fs_path)
        for entry in (
            [path_info]
            if path_info.is_file
            else fs.get_file_info(FileSelector(fs_path))
        ):
            base_name = entry.base_name
            if entry.type == FileType.Directory:
                if not (
                    base_name.startswith(".")
                    or base_name.startswith("_")
                    and "=" not in base_name
                ):
                    yield f"{path}/{base_name}", True
            elif base_name == name and entry.size:
                yield path if path_info.is_file else f"{path}/{base_name}", False

    sc, matches = spark.sparkContext, []
    while paths:
        entries = (
            sc.parallelize(paths, min(len(paths), sc.defaultParallelism))
            .flatMap(list_entries)
            .collect()
        )
        matches += [path for path, is_folder in entries if not is_folder]
        paths = [path for path, is_folder in entries if is_folder]
    return spark.createDataFrame(pa.table({"path": pa.array(matches, pa.string())}))


def with_content(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Add a binary `content` column with the contents of each row's file.

    The `folder` column holds a folder URI, and the `name` column the name of a file directly inside it.
    A missing file yields null. A file that exists but cannot be read fails the job.
    """

    def read_file(fs: FileSystem, folder_path: str, file: str | None) -> bytes | None:
        if not file or "/" in file or "\0" in file:
            return None
        try:
            with fs.open_input_file(f"{folder_path}/{file}") as stream:
                return stream.read()
        except OSError:
            if fs.get_file_info(f"{folder_path}/{file}").is_file:
                raise
            return None

    def append_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            resolved_uris = {
                uri: FileSystem.from_uri(uri)
                for uri in batch[folder].unique().to_pylist()
            }
            contents, buffered_bytes = [], 0
            for end, (uri, file) in enumerate(
                zip(batch[folder].to_pylist(), batch[name].to_pylist()), 1
            ):
                contents.append(read_file(*resolved_uris[uri], file))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    output_batch = batch.slice(end - len(contents), len(contents))
                    yield output_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    # Repartition explicitly, since the size of the file names does not reflect the cost of reading the files.
    repartitioned_df = rows.repartition(
        2 * rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        append_content, StructType(list(rows.schema)).add("content", "binary")
    )
