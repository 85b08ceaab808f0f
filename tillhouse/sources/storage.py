"""Directory and marker file utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import islice
from typing import TypeVar

from pyspark.sql import SparkSession

Item = TypeVar("Item")

PORTION = 10_000
MAX_PARALLEL_MOVES = 16


class HadoopPath:
    """A path on a Hadoop file system. Intended for file operations and small metadata files, not for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = path.rstrip("/") or "/"
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return self._extended(f"/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def qualified(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List entry names, skipping hidden ones as Spark does. Return an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern. Return 0 if this path is not a directory."""
        return len(self._matches(pattern))

    def first(self, pattern: str) -> HadoopPath | None:
        """Return the first directory entry that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return self / matches[0].getPath().getName() if len(matches) else None

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._system.isFile(self._path)

    def first_bytes(self, size: int) -> bytes:
        """Read the first ``size`` bytes of the file, for format detection."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._extended(f".{uuid.uuid4().hex}")
        temp_path.write_draft(text)
        temp_path.move_to(self)

    def write_draft(self, text: str) -> None:
        """Write or overwrite a small text file in place. Not atomic, so readers must handle truncated content."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def moves_into(
        self, target: HadoopPath, prefix: str = ""
    ) -> Iterator[tuple[HadoopPath, HadoopPath]]:
        """Yield the moves that merge this directory's partitions into ``target``, adding ``prefix`` to file names."""
        for name in self.names():
            if "=" in name and (prefix or (target / name).exists()):
                yield from (self / name).moves_into(target / name, prefix)
            else:
                yield self / name, target / f"{prefix}{name}"

    def make(self) -> None:
        """Create this directory if it does not exist."""
        self._system.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create this directory, which must not exist, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._text)
        self.make()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def work_folder(self, keep_on_failure: str | None = None) -> Iterator[HadoopPath]:
        """Yield a unique subdirectory and delete it on exit.

        On failure, the subdirectory is kept if it contains the marker file named by ``keep_on_failure``.
        """
        work_dir = (
            self / f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex}"
        )
        try:
            yield work_dir
        except Exception:
            if not (keep_on_failure and (work_dir / keep_on_failure).exists()):
                self._system.delete(work_dir._path, True)
            raise
        self._system.delete(work_dir._path, True)

    def _matches(self, pattern: str) -> Sequence:
        return (
            self._system.isDirectory(self._path)
            and self._system.globStatus((self / pattern)._path)
            or ()
        )

    def _extended(self, suffix: str) -> HadoopPath:
        new_path = copy.copy(self)
        new_path._text, new_path._path = self._text + suffix, self._path.suffix(suffix)
        return new_path


def iter_chunks(items: Iterable[Item]) -> Iterator[list[Item]]:
    """Yield lists of at most ``PORTION`` items to keep memory usage bounded."""
    iterator = iter(items)
    while chunk := list(islice(iterator, PORTION)):
        yield chunk


def move_all(moves: Iterable[tuple[HadoopPath, HadoopPath]]) -> None:
    """Run moves in parallel, skipping those whose target already exists. Idempotent."""

    def move(source: HadoopPath, target: HadoopPath) -> None:
        if not target.exists():
            source.move_to(target)

    with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
        for chunk in iter_chunks(moves):
            list(pool.map(move, *zip(*chunk)))


def require_distinct_paths(spark: SparkSession, **paths: str | None) -> None:
    """Raise if a path is unset or two paths resolve to the same location, so a job fails before any read or write."""
    role_by_uri: dict[str, str] = {}
    for role, path in paths.items():
        if not path:
            raise ValueError(f"The {role} path is missing.")
        existing_role = role_by_uri.setdefault(
            HadoopPath(spark, path).qualified(), role
        )
        if existing_role != role:
            raise ValueError(
                f"The {existing_role} and {role} paths must differ, but both are {path}."
            )
