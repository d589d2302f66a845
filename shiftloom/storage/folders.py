"""Folders on the cluster's shared file system.

Output is never overwritten. It is staged under a hidden name and renamed into place, so commits
are atomic and retrying a committed write is a no-op. A process can delete only what it wrote
itself; older data is left to the storage lifecycle policy.
"""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Any

from pyspark.sql import SparkSession

from shiftloom.session import is_local

_written_by_this_process: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A path on any Spark-accessible file system that supports atomic renames."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def make(self) -> Folder:
        """Create the folder if it is missing."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, in ascending order."""
        return sorted(self.names_from_last(prefix))

    def names_from_last(self, prefix: str) -> Iterator[str]:
        """Iterate over :meth:`names` in descending order, fetching each name lazily."""
        entries = self._file_system.globStatus((self / f"{prefix}*")._hadoop_path)
        return (entry.getPath().getName() for entry in reversed(entries or ()))

    def write_new(self, prefix: str, write_fn: Callable[[Folder], object]) -> Folder:
        """Call ``write_fn`` on a uniquely named subfolder and return the subfolder."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        _written_by_this_process.add(child.path)
        try:
            write_fn(child)
        except Exception:
            child.remove()
            raise
        return child

    def write_once(self, write_fn: Callable[[Folder], object]) -> None:
        """Call ``write_fn`` on a staging folder and rename it to this path; no-op if it exists."""
        if not self.exists():
            self._parent.write_new("_draft", write_fn).move_to(self)

    def move_to(self, target: Folder) -> None:
        """Rename a folder written by this process to ``target``, which must not exist."""
        self._require_own()
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
        _written_by_this_process.discard(self.path)
        _written_by_this_process.add(target.path)

    @property
    def is_own(self) -> bool:
        """Whether this process wrote the folder or its immediate parent."""
        parent, name = posixpath.split(self.path)
        return name != ".." and not _written_by_this_process.isdisjoint(
            (self.path, parent)
        )

    def remove(self) -> None:
        """Delete a folder that this process wrote."""
        self._require_own()
        self._file_system.delete(self._hadoop_path, True)
        _written_by_this_process.discard(self.path)

    def remove_if_own(self) -> None:
        """Delete the folder if this process wrote it; otherwise do nothing."""
        if self.is_own:
            self.remove()

    def remove_at_exit(self) -> None:
        """Mark a folder that this process wrote for deletion on application exit."""
        self._require_own()
        self._file_system.deleteOnExit(self._hadoop_path)

    def write_note(self, note: dict[str, Any]) -> None:
        """Write metadata to a JSON sidecar file that Spark's readers ignore."""
        stream = self._file_system.create((self / "_note.json")._hadoop_path, False)
        try:
            stream.write(json.dumps(note).encode())
        finally:
            stream.close()

    def read_note(self) -> dict[str, Any]:
        """Read the metadata written by :meth:`write_note`."""
        stream = self._file_system.open((self / "_note.json")._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @property
    def _parent(self) -> Folder:
        return Folder(self.spark, posixpath.dirname(self.path))

    def _require_own(self) -> None:
        if not self.is_own:
            raise PermissionError(f"{self.path} was not written by this process")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def shared_root(spark: SparkSession) -> Folder:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Folder(spark, path)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, _local_root())


def create_job_folder(spark: SparkSession, job: str) -> Folder:
    """Return a unique output folder under the shared root for one run of ``job``."""
    return shared_root(spark) / f"{job}-{uuid.uuid4().hex}"


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="shiftloom-")
