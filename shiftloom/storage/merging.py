"""An append table whose loads can be compacted into a single base load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable, next_sequence_name

_BASE_WRITER = "base"


class CompactingTable(AppendTable):
    """A table made up of the latest *base* load and any loads not yet compacted into it.

    A base's metadata records the last compacted load of each writer and the partition folders
    reused unchanged. Compaction therefore commits with a single rename, without blocking writers.
    A *part* is the path of a load, or of one of its partitions, relative to the table root.
    """

    def append(self, df: DataFrame, load_name: str, **note: object) -> None:
        """Append ``df``, unless the load already exists or has been compacted."""
        if not self.has_load(load_name):
            super().append(df, load_name, **note)

    def has_load(self, load_name: str) -> bool:
        """Return whether the load exists or has been compacted."""
        return self.load_folder(load_name).exists() or _is_compacted(
            load_name, self._base()
        )

    def next_load(self, prefix: str) -> str:
        """Return the next load name for ``prefix``, accounting for compacted loads."""
        last_compacted = self._base()["absorbed"].get(prefix)
        return max(
            super().next_load(prefix),
            next_sequence_name(last_compacted) if last_compacted else "",
        )

    def base_folder(self) -> Folder | None:
        """Return the folder of the latest base load, if any."""
        name = next(self.folder.names_from_last(f"load={_BASE_WRITER}-"), None)
        return self.folder / name if name else None

    def parts(self) -> list[str]:
        """Return the parts that currently make up the table."""
        base = self._base()
        return base["parts"] + [
            f"load={n}" for n in self.loads() if not _is_compacted(n, base)
        ]

    def read(self, load_name: str | None = None) -> DataFrame:
        """Read the whole table, or a single load."""
        return super().read(load_name) if load_name else self.read_parts(self.parts())

    def stream_once(self, checkpoint: Folder) -> DataFrame:
        """Stream the table without re-emitting compacted rows; ``checkpoint`` pins the initial base.

        The consumer must finish reading a load before that load is deleted.
        """
        checkpoint.write_once(lambda staging: staging.write_note(self._base()))
        base = checkpoint.read_note()
        reader = self.folder.spark.readStream.schema(self.schema)
        load_name = F.regexp_extract("_metadata.file_path", ".*/load=([^/]+)/", 1)
        writer = F.regexp_replace(load_name, r"-\d+$", "")
        is_new = writer != _BASE_WRITER
        for writer_name, last_compacted in base["absorbed"].items():
            is_new &= (writer != writer_name) | (load_name > last_compacted)
        df = reader.parquet(
            self.load_folder("*").path, recursiveFileLookup=True
        ).filter(is_new)
        if base["parts"]:
            base_glob = (self.folder / f"{{{','.join(base['parts'])}}}").path
            df = df.unionByName(reader.parquet(base_glob, recursiveFileLookup=True))
        return df.drop(*self.partition_by)

    def replace(
        self,
        parts: Sequence[str],
        write_fn: Callable[[Folder], object],
        reused_parts: Sequence[str] = (),
    ) -> Folder:
        """Replace ``parts``, as returned by :meth:`parts`, with a new base load.

        The base consists of the output of ``write_fn`` plus the unchanged ``reused_parts``.
        """
        last_compacted = self._base()["absorbed"]
        for load_name in sorted(
            part.partition("/")[0].removeprefix("load=") for part in parts
        ):
            last_compacted[_parse_writer(load_name)] = max(
                load_name, last_compacted.get(_parse_writer(load_name), "")
            )

        def write_with_metadata(staging: Folder) -> None:
            write_fn(staging)
            staging.write_note({"absorbed": last_compacted, "kept": list(reused_parts)})

        base = self.load_folder(self.next_load(_BASE_WRITER))
        base.write_once(write_with_metadata)
        for folder in self.unused():
            folder.remove_if_own()
        return base

    def unused(self) -> list[Folder]:
        """List folders superseded by a base. Those from other processes are never auto-deleted."""
        base = self._base()
        active_parts, unused_parts = set(base["parts"]), []
        referenced_loads = {part.partition("/")[0] for part in active_parts}
        for load_path in (
            f"load={name}" for name in self.loads() if _is_compacted(name, base)
        ):
            if load_path not in referenced_loads:
                unused_parts.append(load_path)
            elif load_path not in active_parts:
                unused_parts += [
                    part
                    for part in self.partitions(load_path)
                    if part not in active_parts
                ]
        return [self.folder / part for part in unused_parts]

    def partitions(self, part: str) -> list[str]:
        """List the partition folders that make up a part."""
        if "/" in part:
            return [part]
        return [
            f"{part}/{name}"
            for name in (self.folder / part).names(f"{self.partition_by[0]}=")
        ]

    def _base(self) -> dict[str, Any]:
        folder = self.base_folder()
        if folder is None:
            return {"absorbed": {}, "parts": []}
        metadata = folder.read_note()
        return {
            "absorbed": metadata["absorbed"],
            "parts": [folder.name, *metadata["kept"]],
        }


def _parse_writer(load_name: str) -> str:
    writer, _, suffix = load_name.rpartition("-")
    return writer if suffix.isdigit() else load_name


def _is_compacted(load_name: str, base: dict[str, Any]) -> bool:
    return _parse_writer(load_name) == _BASE_WRITER or load_name <= base[
        "absorbed"
    ].get(_parse_writer(load_name), "")
