"""Exact Jaccard similarity join of two bounded lists of sets, reusing work across related sets
(Wang, Qin, Lin, Zhang and Chang, 2017).

All sets use the same global token order, rarest first. Tokens unique to one set in the corpus
sort first and are omitted, but still count towards positions and set size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shiftloom.llm.arrays import (
    factorize_rows,
    list_sums,
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    is_run_start,
)
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

_ANCHOR_SLACK = 0.25


class TokenSet(NamedTuple):
    """A set of ``size`` tokens; ``shared`` is the suffix of tokens that also occur in other sets."""

    size: int
    shared: np.ndarray


def min_overlap(
    sizes: np.ndarray | int, other: np.ndarray | int, similarity_percent: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
    return -(-similarity_percent * (sizes + other) // (100 + similarity_percent))


def min_partner_size(sizes: np.ndarray | int, similarity_percent: int) -> np.ndarray:
    """Return the minimum size of a matching set, which is also a lower bound on the overlap."""
    return -(-similarity_percent * sizes // 100)


class PositionIndex:
    """Inverted index whose posting lists are split into blocks by set size and sorted by position.

    A token's position bounds the overlap that can follow it. Once an entry's position is too high
    to reach the overlap required for its block's set size, the rest of the block is skipped.
    """

    def __init__(self, sets: Sequence[TokenSet], similarity_percent: int) -> None:
        self.percent = similarity_percent
        self.sizes = np.array([token_set.size for token_set in sets])
        self._lengths = np.array([len(token_set.shared) for token_set in sets])
        self._set_starts = sizes_to_offsets(self._lengths)
        tokens = np.concatenate([token_set.shared for token_set in sets])
        unique_indices, self._ids = factorize_rows(tokens)
        self._vocabulary = tokens[unique_indices]

        set_indices = list_parent_indices(self._lengths)
        positions = concat_ranges(self.sizes - self._lengths, self._lengths)
        order = np.lexsort((positions, self.sizes[set_indices], self._ids))
        self._holders = set_indices[order]
        ids = self._ids[order]
        sizes = self.sizes[self._holders]
        is_block_start = is_run_start(ids, sizes)
        self._list_starts = sizes_to_offsets(np.bincount(ids))
        self._first_blocks = sizes_to_offsets(np.bincount(ids[is_block_start]))
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[is_block_start]
        self._block_positions = np.cumsum(is_block_start) - 1 << 32 | positions[order]

    def ids_of(self, probe: TokenSet) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the probe's indexed tokens and the suffix length starting at each."""
        ids = np.minimum(
            np.searchsorted(self._vocabulary, probe.shared), len(self._vocabulary) - 1
        )
        matched_positions = np.flatnonzero(self._vocabulary[ids] == probe.shared)
        return ids[matched_positions], len(probe.shared) - matched_positions

    def candidates(self, probe: TokenSet, slack: int) -> np.ndarray:
        """Return all sets whose overlap with the probe may be within ``slack`` of the required one."""
        ids, suffix_lengths = self.ids_of(probe)
        in_prefix = suffix_lengths >= min_partner_size(probe.size, self.percent) - slack
        first_blocks = self._first_blocks[ids[in_prefix]]
        block_counts = self._first_blocks[ids[in_prefix] + 1] - first_blocks
        blocks = concat_ranges(first_blocks, block_counts)
        required_overlap = (
            min_overlap(self._block_sizes[blocks], probe.size, self.percent) - slack
        )
        max_position = self._block_sizes[blocks] - required_overlap
        can_match = (
            required_overlap <= np.repeat(suffix_lengths[in_prefix], block_counts)
        ) & (max_position >= 0)
        blocks = blocks[can_match]
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._block_positions, blocks << 32 | max_position[can_match], "right"
        )
        return np.flatnonzero(
            np.bincount(self._holders[concat_ranges(starts, ends - starts)])
        )

    def overlaps(self, ids: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """Count the tokens from ``ids`` in each of the given sets by scanning those sets."""
        token_mask = np.zeros(len(self._vocabulary), bool)
        token_mask[ids] = True
        lengths = self._lengths[sets]
        return list_sums(
            token_mask[self._ids[concat_ranges(self._set_starts[sets], lengths)]],
            lengths,
        )

    def holdings(self, ids: np.ndarray) -> np.ndarray:
        """Count every set's overlap with a small list of tokens by scanning their posting lists."""
        starts = self._list_starts[ids]
        postings = concat_ranges(starts, self._list_starts[ids + 1] - starts)
        return np.bincount(self._holders[postings], minlength=len(self.sizes))


class Anchor:
    """A probe's exact candidate overlaps, cached to compute those of similar probes incrementally.

    Candidates are generated with a slack on the overlap threshold. They include every match of
    another probe as long as its added tokens plus any decrease in size do not exceed that slack.
    """

    def __init__(self, index: PositionIndex, probe: TokenSet) -> None:
        self._index, self._size = index, probe.size
        max_slack = min_overlap(probe.size, 0, index.percent) - 1
        self._slack = min(int(_ANCHOR_SLACK * probe.size), max_slack)
        ids = index.ids_of(probe)[0]
        self._ids = set(ids.tolist())
        self.candidates = index.candidates(probe, self._slack)
        self.overlaps = index.overlaps(ids, self.candidates)

    def derive(self, probe: TokenSet) -> np.ndarray | None:
        """Return the probe's candidate overlaps, or None if it differs too much from the anchor."""
        ids = set(self._index.ids_of(probe)[0].tolist())
        added, removed = ids - self._ids, self._ids - ids
        if (
            max(len(added) + max(0, self._size - probe.size), len(removed))
            > self._slack
        ):
            return None
        added_counts, removed_counts = (
            self._index.holdings(np.fromiter(delta, int)) for delta in (added, removed)
        )
        return self.overlaps + (added_counts - removed_counts)[self.candidates]


def join_sets(
    indexed_sets: Sequence[TokenSet],
    probes: Sequence[TokenSet],
    similarity_percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each probe, yield the indices of the matching indexed sets and their overlaps."""
    index = PositionIndex(indexed_sets, similarity_percent)
    anchor = None
    for probe in probes:
        overlaps = anchor.derive(probe) if anchor else None
        if overlaps is None:
            anchor = Anchor(index, probe)
            overlaps = anchor.overlaps
        is_match = overlaps >= min_overlap(
            index.sizes[anchor.candidates], probe.size, similarity_percent
        )
        yield anchor.candidates[is_match], overlaps[is_match]
