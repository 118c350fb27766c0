"""File and folder operations on any file system Spark supports. Handles paths and sizes, not row data."""

from __future__ import annotations

import posixpath
import random
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from netweir.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COMPLETE = "_COMPLETE"
_MAX_CONCURRENT_MOVES = 32
_LOCK_LEASE_SECONDS = 600


class DataFile(NamedTuple):
    """A data file whose name is relative to the listed folder."""

    name: str
    size: int


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="netweir-"))
        folder = sc.getCheckpointDir()
    return Storage(spark).qualify(folder).rstrip("/")


class Storage:
    """A wrapper around the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def size(self, folder: str) -> int:
        fs, hadoop_path = self._locate(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def data_files(self, folder: str) -> Iterator[DataFile]:
        """Recursively yield the files in a folder, skipping the hidden ones that Spark readers ignore."""
        fs, hadoop_path = self._locate(folder)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from (
                    DataFile(f"{name}/{file.name}", file.size)
                    for file in self.data_files(f"{folder}/{name}")
                )
            else:
                yield DataFile(name, status.getLen())

    def read_text(self, path: str) -> str | None:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file. An existing target is never overwritten."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file. An existing target is never overwritten."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            *self._locate(source), *self._locate(target), False, False, self._settings
        )

    def move_data_files(self, source: str, target: str) -> None:
        """Move a folder's data files to another, preserving relative paths. Runs in parallel if there are many."""
        files = list(self.data_files(source))

        def move_file(file: DataFile) -> None:
            self.move(f"{source}/{file.name}", f"{target}/{file.name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                (pool.map if len(files) > _MAX_CONCURRENT_MOVES else map)(
                    move_file, files
                )
            )

    def move_in_order(self, sources: Iterable[str], folder: str) -> list[str]:
        """Move files to a folder so that a stream reads them in the given order, and return their new paths.

        The file source orders by modification time, then by listing order. Object stores can't set modification
        times, but they timestamp a file when it is moved and list by name, so the new names are ascending too.
        """
        targets, timestamp_ms = [], 0
        for source in sources:
            timestamp_ms = max(timestamp_ms + 1, time.time_ns() // 1_000_000)
            fs, hadoop_path = self._locate(source)
            fs.setTimes(hadoop_path, timestamp_ms, -1)
            targets.append(f"{folder}/{timestamp_ms}-{posixpath.basename(source)}")
            self.move(source, targets[-1])
        return targets


class ManagedFolder:
    """A folder with a new, unique name. It is the only kind of path that this library removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}.{uuid.uuid4().hex}"
        self._system, self._location = Storage(spark)._locate(self.path)

    def remove(self, subpath: str = "") -> None:
        """Remove the folder, or only a `subpath` of it such as `/old`."""
        hadoop_path = self._location.suffix(subpath)
        self._system.delete(hadoop_path, True)
        self._system.cancelDeleteOnExit(hadoop_path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()


@contextmanager
def exclusive(spark: SparkSession, folder: str) -> Iterator[None]:
    """Wait for an exclusive lock on the folder, across threads and applications. Hold it only briefly.

    A caller acquires the lock when its lease is the only active one. A crashed run's lease expires after ten minutes.
    """
    storage = Storage(spark)
    while True:
        with ManagedFolder(
            spark, f"{folder}/_locks", str(int(time.time()) + _LOCK_LEASE_SECONDS)
        ) as lease_path:
            storage.make_folder(lease_path)
            expiry_times = [
                posixpath.basename(path).partition(".")[0]
                for path in storage.glob(f"{folder}/_locks/*")
            ]
            if sum(int(expires_at) > time.time() for expires_at in expiry_times) == 1:
                yield
                return
        time.sleep(random.uniform(0.05, 0.5))


class Outputs:
    """Labelled outputs in a folder, each committed at most once however often its job is retried.

    Each attempt writes to its own folder and is committed by a completion marker, so a
    crash leaves nothing that has to be cleaned up or overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._written_here: dict[str, ManagedFolder] = {}

    def complete(self, label: str = "*") -> dict[str, str]:
        """Return the folders of the committed outputs, keyed by label."""
        markers = self._storage.glob(f"{self._folder}/{label}.*/{_COMPLETE}")
        return {
            posixpath.basename(path).rpartition(".")[0]: path
            for path in map(posixpath.dirname, markers)
        }

    def write_once(self, label: str, write_fn: Callable[[str], None]) -> str:
        """Return an output's folder, first calling `write_fn` with a new path if the output isn't committed yet."""
        if path := self.complete(label).get(label):
            return path
        attempt = ManagedFolder(self._spark, self._folder, label)
        write_fn(attempt.path)
        self._storage.write_text(f"{attempt.path}/{_COMPLETE}", "")
        self._written_here[label] = attempt
        return attempt.path

    def discard(self, label: str) -> None:
        """Remove an output if this instance wrote it. Outputs of earlier runs are preserved."""
        if label in self._written_here:
            self._written_here.pop(label).remove()


def stage_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Return the path of a folder's single output, calling `write_fn` if it is missing. No other folder is listed."""
    return Outputs(spark, folder).write_once("attempt", write_fn)
