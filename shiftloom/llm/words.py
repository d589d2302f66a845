"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shiftloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slice_by_total_size,
    rolling_reduce,
    view_unaligned_longs,
)
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)


def _byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first pattern it matches, or 0 if none match."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Byte class lookup tables. A word is a maximal run of UTF-8 bytes of the same nonzero class.
NON_SPACE = _byte_classes(rb"\S")
ALPHANUMERIC = _byte_classes(rb"[0-9a-z\x80-\xff]")
ALPHANUMERIC_OR_SYMBOLS = _byte_classes(rb"[0-9a-z\x80-\xff]", rb"\S")

BATCH_BYTES = 1 << 20
_MAX_CONCAT_ROWS = 10_000
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(8)] + [-1])
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words, with A-Z lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``text_starts[t]`` and has
    ``counts[t]`` words.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], class_table: bytes = NON_SPACE) -> TokenizedTexts:
        """Tokenize UTF-8 texts using one of this module's byte class lookup tables."""
        data = b"\n".join([b"", *texts, b" " * 8]).lower()
        class_ids = np.frombuffer(data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries])
        starts = boundaries[start_indices]
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        counts = np.diff(np.searchsorted(starts, text_offsets))
        return cls(
            data, starts, boundaries[start_indices + 1], text_offsets[:-1], counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        longs = view_unaligned_longs(self.data)
        sizes = self.ends - self.starts
        first_block = longs[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(sizes * 0x5851F42D4C957F2D ^ first_block)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            block = (
                longs[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            word_bytes = self.data[self.starts[index] : self.ends[index]]
            hashes.view(np.uint64)[index] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow binary array."""
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], sizes)
        ]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(indices), buffers)

    def line_counts(self) -> np.ndarray:
        """Return the word count of each line, skipping lines with no words."""
        newline_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) == ord("\n")
        )
        counts = np.diff(np.searchsorted(self.starts, newline_offsets))
        return counts[counts > 0]


def shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count of each text.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    padded_offsets = sizes_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = hashes
    sizes = np.maximum(counts - width + 1, counts > 0)
    return (
        rolling_reduce(padded, width)[concat_ranges(padded_offsets[:-1], sizes)],
        sizes,
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch to at most ``max_bytes`` of text, or one oversized row, to bound task memory."""
    buffered = []
    for batch in batches:
        if sum(map(len, buffered)) + len(batch) > _MAX_CONCAT_ROWS:
            yield from buffered
            buffered = []
        rebatched = [
            combined[rows]
            for combined in pa.Table.from_batches([*buffered, batch])
            .combine_chunks()
            .to_batches()
            for rows in slice_by_total_size(
                pc.binary_length(combined["text"]).to_numpy(), max_bytes
            )
        ]
        yield from rebatched[:-1]
        buffered = rebatched[-1:]
    yield from buffered
