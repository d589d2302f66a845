"""Named arrays in a file on shared storage, which tasks write and map into memory."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from shiftloom.session import register_module_by_value

register_module_by_value(__name__)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write an Arrow file under a name of its own and rename it, so a task may be run twice."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    storage, path = _locate(uri)
    draft = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with storage.open_output_stream(draft) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as file:
        file.write_batch(batch)
    storage.move(draft, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map a file's arrays. A remote file cannot be mapped, and is read into memory."""
    storage, path = _locate(uri)
    if isinstance(storage, fs.LocalFileSystem):
        mapped = pa.memory_map(path)
    else:
        with storage.open_input_file(path) as remote:
            mapped = remote.read_buffer()
    batch = pa.ipc.open_file(mapped).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
