"""Tests for reading and writing array files on local and remote storage."""

import numpy as np
import pytest
from pyarrow import fs

from shiftloom.llm import mapped_files


@pytest.mark.parametrize("is_remote", [False, True])
def test_arrays_round_trip_after_repeated_write(tmp_path, monkeypatch, is_remote):
    if is_remote:
        filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(mapped_files, "_locate", lambda uri: (filesystem, "arrays"))
    arrays = {"codes": np.arange(5, dtype=np.uint16), "none": np.zeros(0, np.int64)}
    for _ in range(2):
        mapped_files.write_arrays(f"{tmp_path}/arrays", arrays)
    np.testing.assert_equal(mapped_files.map_arrays(f"{tmp_path}/arrays"), arrays)
    assert [file.name for file in tmp_path.iterdir()] == ["arrays"]
