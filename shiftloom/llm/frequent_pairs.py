"""Detect skewed word pairs that prefix too many n-grams to fit in one trie.

Their n-grams are partitioned across all tries by the third word. The counts that a trie would have
held for the pair itself are kept in a small lookup table shipped with the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.arrays import factorize_rows, pair_hash
from shiftloom.llm.tasks import Columns, Record, map_records
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

# A pair beyond this limit has less than 1 / _MAX_PAIRS of the tokens and stays in a single trie.
_MAX_PAIRS = 1 << 16
_PAIR_COLUMNS = ("first", "second", "first_count")


class FrequentPairs:
    """Columnar lookup table of both word ids, the first word's count and the pair's count."""

    def __init__(self, rows: Sequence[Sequence[int]]) -> None:
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        self.firsts, self.seconds, self.first_counts, self.counts = columns
        self.keys = pair_hash(self.firsts, self.seconds)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up pair hashes and return the indices of the matches in ``keys`` and in the table."""
        table_indices = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(table_indices >= 0)
        return matched, table_indices[matched]


def find_frequent_pairs(
    blocks: DataFrame,
    extract_pairs: Callable[[bytes], list[np.ndarray]],
    shards: int,
    num_tokens: int,
) -> list[list[int]]:
    """Return a row for each pair that would take about a quarter or more of a trie's tokens.

    ``extract_pairs`` returns both word ids and the first word's count for a block's pairs. The first
    pass finds candidates that are frequent within individual blocks; the second counts them exactly.
    """

    def find_local_candidates(row: Record) -> Iterator[Columns]:
        pairs = extract_pairs(row["payload"])
        first_indices, pair_ids = factorize_rows(pair_hash(*pairs[:2]))
        counts = np.bincount(pair_ids)
        frequent = np.flatnonzero(counts > max(1, len(pair_ids) // (8 * shards)))
        yield {
            "n": counts[frequent],
            **{
                name: values[first_indices[frequent]]
                for name, values in zip(_PAIR_COLUMNS, pairs)
            },
        }

    candidates = map_records(
        blocks,
        find_local_candidates,
        "n long, first long, second long, first_count long",
    )
    candidates = (
        candidates.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > num_tokens / shards / 4)
    )
    rows = candidates.orderBy(F.desc("n"), *_PAIR_COLUMNS).take(_MAX_PAIRS)
    if not rows:
        return []
    frequent_pairs = FrequentPairs(rows)

    def count_occurrences(row: Record) -> Iterator[Columns]:
        counts = np.bincount(
            frequent_pairs.find(pair_hash(*extract_pairs(row["payload"])[:2]))[1]
        )
        yield {"pair": np.flatnonzero(counts), "n": counts[counts > 0]}

    exact_counts = (
        map_records(blocks, count_occurrences, "pair long, n long")
        .groupBy("pair")
        .sum("n")
    )
    return sorted([*rows[pair][:3], count] for pair, count in exact_counts.collect())
