"""NumPy helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from shiftloom.session import register_module_by_value

register_module_by_value(__name__)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def list_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans; an empty list sums to 0."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def to_arrow_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def slice_by_total_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows ascending. Negative values require single-column input.

    NumPy's sort is several times faster than argsort, so each key is sorted with its row index
    packed into the low bits. If that truncates the key, a second, stable sort resolves the ties.
    """
    columns = [np.asarray(column, np.int64) for column in columns]
    index_bits = len(columns[0]).bit_length()
    keys = [columns[-1]]
    for column in reversed(columns[:-1]):
        if _max_bit_length(column) + _max_bit_length(keys[-1]) + index_bits < 64:
            keys[-1] = column << _max_bit_length(keys[-1]) | keys[-1]
        else:
            keys.append(column)
    order = indices = np.arange(len(columns[0]))
    for key in keys:
        truncated_bits = max(0, _max_bit_length(key) + index_bits - 63)
        packed = np.sort(key[order] >> truncated_bits << index_bits | indices)
        order = order[packed & (1 << index_bits) - 1]
        if truncated_bits:
            order = order[np.argsort(key[order], kind="stable")]
    return order


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct row's first index, in :func:`argsort_rows` order, and each row's dense rank."""
    order = argsort_rows(*columns)
    is_first = is_run_start(*(column[order] for column in columns))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order[np.flatnonzero(is_first)], ranks


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.view(np.uint64).max(initial=0)).bit_length()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Adjacent spans are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively with the SplitMix64 finalizer."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits ^ bits >> 31).view(np.int64)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * 0x2545F4914F6CDD1D + second)


def rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable = pair_hash
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, in a logarithmic number of passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def view_unaligned_longs(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian int64 at byte offset ``i``."""
    return np.ndarray(len(data) - 7, "<i8", data, strides=1)


def delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode sorted values for better compression. Decode with ``np.cumsum``."""
    return np.diff(sorted_values, prepend=0)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays into one binary value, so a shuffle moves a few bytes per element.

    Bytes of equal significance are compressed together, and all-zero high-order bytes are omitted.
    """
    arrays = [np.ascontiguousarray(array, "<i8") for array in arrays]
    widths = [(_max_bit_length(array) + 7) // 8 for array in arrays]
    header = np.array([len(arrays), *map(len, arrays), *widths], "<i8")
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [compressor.compress(header.tobytes())]
    for array, width in zip(arrays, widths):
        for byte_index in range(width):
            parts.append(
                compressor.compress(array.view(np.uint8)[byte_index::8].tobytes())
            )
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(cell: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`pack_arrays` into int64 arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(cell)
    num_arrays = int.from_bytes(data[:8], "little")
    sizes, widths = (
        np.frombuffer(data, "<i8", 2 * num_arrays, 8).reshape(2, num_arrays).tolist()
    )
    arrays, offset = [], 8 + 16 * num_arrays
    for size, width in zip(sizes, widths):
        array = np.zeros(size, "<i8")
        for byte_index in range(width):
            array.view(np.uint8)[byte_index::8] = np.frombuffer(
                data, np.uint8, size, offset
            )
            offset += size
        arrays.append(array)
    return arrays


def unpack_and_concat(blobs: list[bytes], num_arrays: int) -> list[np.ndarray]:
    """Unpack blobs of ``num_arrays`` arrays each, and concatenate the corresponding arrays."""
    empty_arrays = [np.zeros(0, np.int64)] * num_arrays
    return [np.concatenate(parts) for parts in zip(empty_arrays, *map(unpack, blobs))]
