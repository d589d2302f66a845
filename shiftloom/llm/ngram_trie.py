"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level ``d`` stores the last word id of each distinct ``d``-gram, in sorted n-gram order. Each id is
offset by the last value before its context's range, so the level is monotonic and can be Elias-Fano
encoded, as can the pointers to those ranges. Probabilities are quantised to one byte each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from shiftloom.llm.arrays import sizes_to_offsets, is_run_start
from shiftloom.llm.elias_fano import EliasFano, encode
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

NO_WORD = 0
"""The id for out-of-vocabulary words and for padding after the end of a text."""

# Code c decodes to 10 ** -(c / _CODES_PER_ROOT) ** 2, with the finest resolution near 1 and a
# minimum of 1e-16. Code 255 represents 0.
_CODES_PER_ROOT = 63.5
_ONE, _ZERO = 0, 255
PROBABILITY_BY_CODE = np.append(10.0 ** -((np.arange(_ZERO) / _CODES_PER_ROOT) ** 2), 0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to byte codes. Decode with :data:`PROBABILITY_BY_CODE`."""
    codes = np.rint(np.sqrt(np.abs(np.log10(probabilities))) * _CODES_PER_ROOT)
    return np.minimum(codes, _ZERO - 1).astype(np.uint8)


def compute_backoff_codes(
    num_successors: np.ndarray, context_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return each context's quantised backoff weight, given its number of distinct successors."""
    return quantise(
        np.where(num_successors > 0, discount * num_successors / context_counts, 1)
    )


def build_levels(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    unigram_counts: np.ndarray,
    bigram_counts: np.ndarray,
    discount: float,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from distinct, sorted n-grams, given as one column per word position.

    ``shares`` holds each node's discounted probability: its discounted count divided by its
    context's count. ``backoffs`` holds its backoff weight: the probability mass discounted from its
    successors.

    The successors of a leading unigram span multiple shards, and those of a leading bigram may too.
    ``unigram_counts`` therefore holds the corpus-wide count of each n-gram's first word, and
    ``bigram_counts`` that of its first bigram, or 0 if the bigram occurs only in this shard.
    """
    levels = {}
    parent_of_row = np.zeros(len(counts), np.int64)
    parent_counts = np.ones(1, np.int64)
    for depth, words in enumerate(ngrams, 1):
        is_node = is_run_start(*ngrams[:depth]) & (words != NO_WORD)
        rows = np.flatnonzero(is_node)
        word_ids = words[rows]
        parents = parent_of_row[rows]
        num_successors = np.bincount(parents, minlength=len(parent_counts))
        deltas = np.where(is_run_start(parents), word_ids, np.diff(word_ids, prepend=0))
        levels[f"words{depth}"] = encode(sizes_to_offsets(deltas))
        levels[f"pointers{depth}"] = encode(sizes_to_offsets(num_successors))
        if depth == 1:
            node_counts = unigram_counts[rows]
        else:
            node_counts = np.add.reduceat(counts * (words != NO_WORD), rows)
            if depth == 2:
                node_counts = np.maximum(node_counts, bigram_counts[rows])
            levels[f"shares{depth}"] = quantise(
                (node_counts - discount) / parent_counts[parents]
            )
        if depth > 2:
            levels[f"backoffs{depth - 1}"] = compute_backoff_codes(
                num_successors, parent_counts, discount
            )
        parent_of_row = np.cumsum(is_node) - 1
        parent_counts = node_counts
    return levels


class NgramTrie:
    """A trie that queries the arrays from :func:`build_levels` in place."""

    def __init__(self, levels: Mapping[str, np.ndarray], order: int) -> None:
        self._levels = levels
        depths = range(1, order + 1)
        self._words = {depth: EliasFano(levels[f"words{depth}"]) for depth in depths}
        self._pointers = {
            depth: EliasFano(levels[f"pointers{depth}"]) for depth in depths
        }

    def look_up(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the discounted probability and backoff codes for each n-gram's prefixes.

        The arrays alternate probability and backoff, from the bigram prefix up to the probability
        of the full n-gram. Missing entries get the codes for probability 0 and backoff 1.
        """
        num_ngrams, results = len(ngrams[0]), []
        rows = np.arange(num_ngrams)
        nodes = np.zeros(num_ngrams, np.int64)
        for depth, words in enumerate(ngrams, 1):
            word_ids = words[rows]
            is_new = is_run_start(nodes, word_ids)
            run_starts = np.flatnonzero(is_new)
            nodes = self._children(depth, nodes[run_starts], word_ids[run_starts])[
                np.cumsum(is_new) - 1
            ]
            found = np.flatnonzero(nodes >= 0)
            rows, nodes = rows[found], nodes[found]
            for name, default_code in (
                (f"shares{depth}", _ZERO),
                (f"backoffs{depth}", _ONE),
            ):
                if name in self._levels:
                    codes = np.full(num_ngrams, default_code, np.uint8)
                    codes[rows] = self._levels[name][nodes]
                    results.append(codes)
        return results

    def _children(
        self, depth: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the index of each parent's child with the given word id, or -1 if there is none.

        Each level starts with a 0, so the value at a parent's pointer is its range's base offset.
        """
        words = self._words[depth]
        pointers = self._pointers[depth]
        base_positions = pointers[parents]
        end_positions = pointers[parents + 1]
        targets = words[base_positions] + word_ids
        positions = words.successor(targets)
        found = (positions > base_positions) & (
            words[np.minimum(positions, end_positions)] == targets
        )
        return positions * found - 1
