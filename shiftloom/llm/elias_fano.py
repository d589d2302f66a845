"""Elias-Fano encoding of sorted integers, with vectorized lookups."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from shiftloom.llm.arrays import view_unaligned_longs
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

_HEADER_BYTES = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ``n`` ascending values below ``u`` as bytes, using about ``2 + log2(u / n)`` bits each.

    The low bits of each value are stored verbatim. The high part of value ``i`` is stored by
    setting bit ``high_part + i`` of a bit vector.
    """
    size = len(values)
    max_value = int(values.max(initial=0))
    width = min(56, max(0, (max_value // max(size, 1)).bit_length() - 1))
    value_bytes = values.astype("<i8").view(np.uint8).reshape(size, 8)
    low = np.unpackbits(value_bytes, axis=1, count=max(width, 1), bitorder="little")[
        :, :width
    ]
    high = np.zeros((max_value >> width) + size + 1, bool)
    high[(values >> width) + np.arange(size)] = True
    header = np.array([size, width], "<i8").view(np.uint8)
    packed_low, packed_high = (
        np.packbits(bits, bitorder="little") for bits in (low, high)
    )
    return np.concatenate([header, packed_low, np.zeros(8, np.uint8), packed_high])


class EliasFano:
    """A view over the output of :func:`encode`. Only the bit vector's index is built in memory."""

    def __init__(self, data: np.ndarray) -> None:
        self._size, self._width = data[:_HEADER_BYTES].view("<i8").tolist()
        high_start = _HEADER_BYTES + (self._size * self._width + 7) // 8 + 8
        self._low = view_unaligned_longs(data[_HEADER_BYTES:high_start])
        self._high = data[high_start:]

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._ones[positions] - positions << self._width | self._low_bits(
            positions
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the length if there is none."""
        max_high = len(self._run_starts) - 1
        high = np.minimum(targets >> self._width, max_high)
        positions = self._run_starts[high]
        ends = self._run_starts[np.minimum(high + 1, max_high)]
        rows = np.flatnonzero(ends > positions)
        starts, remaining, low = (
            positions[rows],
            (ends - positions)[rows],
            targets[rows] & (1 << self._width) - 1,
        )
        while len(rows):
            half = remaining >> 1
            is_below = self._low_bits(starts + half) < low
            positions[rows] = starts = starts + is_below * (half + 1)
            remaining = remaining - is_below >> 1
            active = np.flatnonzero(remaining > 0)
            rows, starts, remaining, low = (
                array[active] for array in (rows, starts, remaining, low)
            )
        return positions

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _run_starts(self) -> np.ndarray:
        """For each high part, the number of values with a smaller high part."""
        zeros = np.flatnonzero(np.unpackbits(~self._high, bitorder="little").view(bool))
        return np.concatenate(([0], zeros - np.arange(len(zeros))))
