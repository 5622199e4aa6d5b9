"""Folder operations on any file system that Spark can access.

All of the library's file deletions are in this module, and each only removes paths that this process created.
"""

import fcntl
import json
import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

IN_USE_MARKER = "_in_use"
# A killed job leaves stale in-use markers behind, so markers expire after this many seconds.
ABANDONED_AFTER_SECONDS = 3 * 24 * 3600
# Lock acquisition timeout in seconds. A lock is only held while one small file is read and replaced.
LOCK_PATIENCE = 60


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_local(fs) -> bool:
    return fs.getUri().getScheme() == "file"


def _without_checksums(fs):
    return fs.getRawFileSystem() if _is_local(fs) else fs


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as Spark's readers report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a folder that are visible to Spark, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string to avoid several Py4J calls per file.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
    )
    names = (child.rpartition("/")[2] for child in listing.split("\0") if child)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def folders_in_use(spark: SparkSession, parent: str) -> set[str]:
    """Return the names of the folders in `parent` that have an unexpired `OwnedFolder.in_use` marker."""
    markers = (
        name.partition("-") for name in list_names(spark, f"{parent}/{IN_USE_MARKER}")
    )
    return {
        folder
        for marked_at, _, folder in markers
        if time.time() - int(marked_at) < ABANDONED_AFTER_SECONDS
    }


class OwnedFolder:
    """A folder with a unique random name, owned by this process.

    It cannot refer to an existing path, so it can never delete data that predates the job.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self, subpath: str = "") -> None:
        """Remove the folder, or only a relative path inside it."""
        if ".." in subpath.split("/"):
            raise ValueError(f"{subpath} is not inside {self.path}")
        self._file_system.delete(self._location.suffix(f"/{subpath}"), True)

    def remove_at_exit(self) -> None:
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Mark the folder as in use within the context, so other jobs know it is needed while still unreferenced."""
        fs = _without_checksums(self._file_system)
        marker = self._location.getParent().suffix(
            f"/{IN_USE_MARKER}/{int(time.time())}-{self.name}"
        )
        fs.create(marker, False).close()
        try:
            yield
        finally:
            fs.delete(marker, False)


class AtomicJsonFile:
    """A small JSON value stored in a single file and updated atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        fs, self._location = _resolve_hadoop_path(spark, path)
        self._is_local = _is_local(fs)
        # A separate checksum file could not be updated atomically with the data.
        self._file_system = _without_checksums(fs)

    def get(self, default: Any = None) -> Any:
        if not self._file_system.exists(self._location):
            return default
        stream = self._file_system.open(self._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def set(self, value: Any) -> None:
        temp_path = self._location.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._is_local:
            if not self._file_system.rename(temp_path, self._location):
                raise OSError(f"cannot write {self._location.toString()}")
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(temp_path, self._location, options)

    def locked(self) -> AbstractContextManager[None]:
        """Return an exclusive advisory lock across threads and jobs, for an atomic read-modify-write."""
        return self._system_lock() if self._is_local else self._lock_file()

    @contextmanager
    def _system_lock(self) -> Iterator[None]:
        lock = Path(f"{self._location.toUri().getPath()}.lock")
        lock.parent.mkdir(parents=True, exist_ok=True)
        with lock.open("a") as handle:
            fcntl.flock(handle, fcntl.LOCK_EX)
            yield

    @contextmanager
    def _lock_file(self) -> Iterator[None]:
        """Acquire the lock by exclusively creating a lock file."""
        lock = self._location.suffix(".held")
        deadline = time.monotonic() + LOCK_PATIENCE
        while True:
            try:
                self._file_system.create(lock, False).close()
                break
            except Py4JJavaError as error:
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"cannot create {lock.toString()}; delete it if no job is running"
                    ) from error
                time.sleep(0.1)
        try:
            yield
        finally:
            self._file_system.delete(lock, False)
