"""Parquet storage layouts with idempotent writes: append-only, keyed and versioned.

Each assumes a single writer per load or table at a time, which a streaming query guarantees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftloom.operators.combine import join_lookup
from shiftloom.session import is_local
from shiftloom.storage.folders import Folder

# The first snapshot fixes the bucket count, so leave headroom for the cluster to scale out.
_MIN_CLUSTER_BUCKETS = 256


def format_sequence_name(prefix: str, number: int) -> str:
    """Return ``<prefix>-<number>``, zero-padded so that names sort in numeric order."""
    return f"{prefix}-{number:012d}"


def next_sequence_name(name: str) -> str:
    """Increment the sequence number of a name built by :func:`format_sequence_name`."""
    return format_sequence_name(
        name.rpartition("-")[0], _parse_sequence_number(name) + 1
    )


def _parse_sequence_number(name: str) -> int:
    return int(name.rpartition("-")[2])


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of named loads, each stored in a write-once ``load=<name>`` folder."""

    folder: Folder
    schema: str | StructType
    partition_by: tuple[str, ...] = ()

    def append(self, df: DataFrame, load_name: str, **note: object) -> None:
        """Append ``df`` with ``note`` as its metadata, unless the load already exists."""

        def write_load(staging: Folder) -> None:
            df.write.partitionBy(*self.partition_by).parquet(staging.path)
            if note:
                staging.write_note(note)

        self.load_folder(load_name).write_once(write_load)

    def loads(self) -> Iterator[str]:
        """Return the load names in descending order."""
        return (
            name.removeprefix("load=") for name in self.folder.names_from_last("load=")
        )

    def last_load(self, before: str | None = None) -> str | None:
        """Return the last load name in sort order, optionally the last one below ``before``."""
        return next(
            (name for name in self.loads() if before is None or name < before), None
        )

    def next_load(self, prefix: str) -> str:
        """Return the next load name for ``prefix``, built by :func:`format_sequence_name`."""
        latest = next(self.folder.names_from_last(f"load={prefix}-"), None)
        return format_sequence_name(
            prefix, _parse_sequence_number(latest) + 1 if latest else 0
        )

    def load_folder(self, load_name: str) -> Folder:
        """Return the folder for a load, which may not exist yet."""
        return self.folder / f"load={load_name}"

    def read(self, load_name: str | None = None) -> DataFrame:
        """Read the whole table, or a single load."""
        folder = self.folder if load_name is None else self.load_folder(load_name)
        paths = [folder.path] if folder.exists() else []
        return folder.spark.read.schema(self.schema).parquet(*paths).drop("load")

    def read_loads(self, load_names: Iterable[str]) -> DataFrame:
        """Read the given loads."""
        return self.read_parts(f"load={name}" for name in load_names)

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        """Read the given paths, relative to the table root."""
        reader = self.folder.spark.read.schema(self.schema)
        paths = [(self.folder / part).path for part in parts]
        if paths:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*paths).drop("load")

    def stream(self) -> DataFrame:
        """Stream the table's loads, excluding the partition columns."""
        reader = self.folder.spark.readStream.schema(self.schema)
        df = reader.parquet(self.load_folder("*").path, recursiveFileLookup=True)
        return df.drop(*self.partition_by)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, upserted by micro-batches.

    Each batch writes only its changes, and ``combine`` reduces them to one row per key at read
    time. Changes are periodically compacted into a snapshot, partitioned by a hash of the
    ``bucket_by`` key columns. Key lookups scan only the matching buckets, and a new snapshot
    rewrites only the buckets that changed.
    """

    folder: Folder
    schema: str | StructType
    combine: Callable[[DataFrame], DataFrame]
    bucket_by: Sequence[str]
    snapshot_every: int = 16

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless a snapshot already exists."""
        if not self.folder.names("snapshot-"):
            self._write_snapshot(0, df, self._layout(None))

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently upsert a micro-batch's changes and return them as stored."""
        version = batch_id + 1
        part = format_sequence_name("changes", batch_id + 1)
        (self.folder / part).write_once(
            lambda staging: changes.write.parquet(staging.path)
        )
        layout = self._layout(None)
        if len(layout.changes) >= self.snapshot_every:
            changed = self._buckets_of(self._read_parts(layout.changes), layout)
            stale_paths = [
                path for name, path in layout.buckets.items() if name in changed
            ]
            unchanged = {
                name: path
                for name, path in layout.buckets.items()
                if name not in changed
            }
            merged_rows = self.combine(self._read_parts(stale_paths + layout.changes))
            self._write_snapshot(
                version, merged_rows, layout._replace(buckets=unchanged)
            )
            self._remove_parts_before(layout)
        return self._read_parts([part])

    def read(
        self, before_batch: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a batch or filtered to the keys in ``only``."""
        df = self.uncombined(before_batch, only)
        if only is not None:
            df = join_lookup(df, only, only.columns, "left_semi")
        return self.combine(df)

    def uncombined(
        self, before_batch: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot and all later changes without applying ``combine``.

        If ``near`` is given, the snapshot is pruned to the buckets containing its keys.
        """
        layout = self._layout(before_batch)
        selected_buckets = (
            self._buckets_of(near, layout)
            if near and layout.buckets
            else layout.buckets
        )
        bucket_paths = [
            path for name, path in layout.buckets.items() if name in selected_buckets
        ]
        return self._read_parts(bucket_paths + layout.changes)

    def _layout(self, before_batch: int | None) -> _Layout:
        def iter_visible(prefix: str) -> Iterator[str]:
            names = self.folder.names_from_last(f"{prefix}-")
            return (
                n
                for n in names
                if before_batch is None or _parse_sequence_number(n) <= before_batch
            )

        snapshot = next(iter_visible("snapshot"), None)
        if snapshot is None:
            cores = self.folder.spark.sparkContext.defaultParallelism
            bucket_count = (
                cores
                if is_local(self.folder.spark)
                else max(cores, _MIN_CLUSTER_BUCKETS)
            )
            return _Layout(0, bucket_count, {}, list(iter_visible("changes")))
        version = _parse_sequence_number(snapshot)
        metadata = (self.folder / snapshot).read_note()
        written_buckets = {name: f"{snapshot}/{name}" for name in metadata["written"]}
        changes = takewhile(
            lambda name: _parse_sequence_number(name) > version, iter_visible("changes")
        )
        return _Layout(
            version,
            metadata["bucket_count"],
            metadata["unchanged"] | written_buckets,
            list(changes),
        )

    def _bucket(self, layout: _Layout) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(layout.bucket_count))

    def _buckets_of(self, keys: DataFrame, layout: _Layout) -> set[str]:
        bucket_ids = keys.select(F.collect_set(self._bucket(layout))).first()[0]
        return {f"bucket={bucket_id}" for bucket_id in bucket_ids}

    def _read_parts(self, parts: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*((self.folder / part).path for part in parts))

    def _write_snapshot(self, version: int, df: DataFrame, layout: _Layout) -> None:
        def write_buckets(staging: Folder) -> None:
            bucketed_rows = df.withColumn("bucket", self._bucket(layout)).hint(
                "rebalance", "bucket"
            )
            bucketed_rows.write.partitionBy("bucket").parquet(staging.path)
            metadata = {
                "bucket_count": layout.bucket_count,
                "unchanged": layout.buckets,
            }
            staging.write_note(metadata | {"written": staging.names("bucket=")})

        (self.folder / format_sequence_name("snapshot", version)).write_once(
            write_buckets
        )

    def _remove_parts_before(self, layout: _Layout) -> None:
        # Cleanup lags by one snapshot so that active readers and retried batches keep their files.
        obsolete_parts = [
            n
            for n in self.folder.names("changes-")
            if _parse_sequence_number(n) <= layout.snapshot
        ]
        for name in self.folder.names("snapshot-"):
            if _parse_sequence_number(name) < layout.snapshot:
                buckets = {
                    f"{name}/{bucket}"
                    for bucket in (self.folder / name).names("bucket=")
                }
                replaced = buckets.difference(layout.buckets.values())
                obsolete_parts += [name] if replaced == buckets else replaced
        for part in obsolete_parts:
            (self.folder / part).remove_if_own()


class _Layout(NamedTuple):
    """Manifest of a :class:`KeyedTable`: a path per bucket, plus the changes since the snapshot."""

    snapshot: int
    bucket_count: int
    buckets: dict[str, str]
    changes: list[str]


@dataclass(frozen=True)
class VersionedStore:
    """A store replaced in full by each write. Readers use the latest ``version-<n>`` folder."""

    folder: Folder

    def latest(self) -> Folder | None:
        """Return the latest version, or None if the store is empty."""
        name = next(self.folder.names_from_last("version-"), None)
        return self.folder / name if name else None

    def require_latest(self) -> Folder:
        """Return the latest version, raising ``FileNotFoundError`` if the store is empty."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been stored in {self.folder.path} yet"
            )
        return version

    def after(self, version: Folder | None) -> Folder:
        """Return the folder for the version after ``version``, which may not exist yet."""
        return self.folder / (
            next_sequence_name(version.name)
            if version
            else format_sequence_name("version", 1)
        )

    def add(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Write a new version with ``write_fn`` and commit it atomically."""
        version = self.after(self.latest())
        version.write_once(write_fn)
        return version

    def prune(self, keep: int) -> None:
        """Delete versions older than the latest ``keep``, if this process wrote them."""
        for name in self.folder.names("version-")[:-keep]:
            (self.folder / name).remove_if_own()
