"""Detect benchmark contamination in a corpus with word-level Wu-Manber multi-pattern search.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The patterns are
all windows of 13 consecutive words in a benchmark item; a shorter item with at least one word is a
single pattern. The corpus is scanned in place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.arrays import (
    to_arrow_lists,
    factorize_rows,
    list_sums,
    merge_spans,
    sizes_to_offsets,
    list_parent_indices,
    pair_hash,
    concat_ranges,
    slice_by_total_size,
)
from shiftloom.llm.tables import (
    split_for_broadcast,
    drop_null_doc_ids,
    store,
    select_texts,
    to_utf8_bytes,
)
from shiftloom.llm.tasks import Columns, broadcast, map_partitions
from shiftloom.llm.words import ALPHANUMERIC, TokenizedTexts, text_batches
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

_SPANS = "array<struct<start: long, end: long>>"
_HITS_SCHEMA = (
    f"doc_id long, text_hash long, n_words long, spans {_SPANS}, item_ids array<string>"
)
_LANE_WORDS = 256
_COMPARISONS = 20_000


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has matches and they cover at least ``percent`` of its words."""

    window_words: int = 13
    percent: int = 5
    broadcast_bytes: int = 4 << 20
    """Maximum bytes of benchmark text per scan. A larger benchmark needs multiple scans."""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Search every document for the items in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``spans`` (half-open word ranges covered by matches),
    ``item_ids`` (distinct, sorted as strings), ``n_hit`` (words in spans) and ``contaminated``.
    A text with no words is never contaminated. An item with a null id still matches, but is omitted
    from ``item_ids``. Rows that share a ``doc_id`` are each evaluated on their own text.
    """
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    chunks = list(
        split_for_broadcast(items, F.length("text") + 32, rule.broadcast_bytes)
    )
    scans = []
    for chunk in chunks:
        pattern_index = broadcast(
            docs.sparkSession, _PatternIndex(chunk.toArrow(), rule)
        )
        scan = _scan(texts, pattern_index)
        if len(chunks) > 1:
            scan = store(scan.filter(F.lit(not scans) | (F.size("spans") > 0)))
            pattern_index.destroy()
        scans.append(scan)
    hits = (scans[0] if len(scans) == 1 else _merge_scans(scans)).drop("text_hash")
    matched_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    hits = hits.withColumns(
        {"item_ids": F.sort_array("item_ids"), "n_hit": matched_words}
    )
    meets_threshold = 100 * F.col("n_hit") >= rule.percent * F.col("n_words")
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop every row of ``docs`` that has the id of a contaminated document."""
    contaminated = find_contamination(docs, benchmark, rule).filter("contaminated")
    ids = store(contaminated.select("doc_id").distinct())
    return drop_null_doc_ids(docs).join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def _scan(texts: DataFrame, pattern_index: Broadcast[_PatternIndex]) -> DataFrame:
    return map_partitions(
        texts,
        lambda batches: map(pattern_index.value.search, text_batches(batches)),
        _HITS_SCHEMA,
    )


def _merge_scans(scans: list[DataFrame]) -> DataFrame:
    """Return the rows of the first scan with the merged hits of all scans."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        merged = last.withField("end", F.greatest(last["end"], span["end"]))
        extended = F.array_append(F.slice(spans, 1, F.size(spans) - 1), merged)
        return F.when(span["start"] < last["end"], extended).otherwise(
            F.array_append(spans, span)
        )

    def collect_sorted_union(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name))))

    key_cols = ["doc_id", "text_hash", "n_words"]
    hits = reduce(DataFrame.union, scans).groupBy(key_cols)
    hits = hits.agg(
        F.aggregate(
            collect_sorted_union("spans"), F.array().cast(_SPANS), merge_span
        ).alias("spans"),
        collect_sorted_union("item_ids").alias("item_ids"),
    )
    return scans[0].select(key_cols).join(hits, key_cols)


class _PatternIndex:
    """An index from each distinct word window to the benchmark items that contain it."""

    def __init__(self, items: pa.Table, rule: ContaminationRule) -> None:
        self.words = TokenizedTexts.of(items["text"].to_pylist(), ALPHANUMERIC)
        word_counts = self.words.counts
        hashes = self.words.hashes()
        windows_per_item = np.maximum(
            word_counts - rule.window_words + 1, word_counts > 0
        )
        starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], windows_per_item)
        sizes = np.repeat(np.minimum(word_counts, rule.window_words), windows_per_item)
        encoded_words = self.words.spellings(np.arange(len(hashes))).dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        columns = (
            word_ids[starts + np.minimum(offset, sizes - 1)]
            for offset in range(rule.window_words)
        )
        first_indices, pattern_ids = factorize_rows(sizes, *columns)
        self.starts = starts[first_indices]
        self.sizes = sizes[first_indices]

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()[
            list_parent_indices(windows_per_item)
        ]
        pattern_ids = pattern_ids[item_indices >= 0]
        item_indices = item_indices[item_indices >= 0]
        distinct_rows = factorize_rows(pattern_ids, item_indices)[0]
        self.item_ids = encoded_ids.dictionary
        self.items = item_indices[distinct_rows]
        self.item_offsets = sizes_to_offsets(
            np.bincount(pattern_ids[distinct_rows], minlength=len(first_indices))
        )

        # The shortest pattern limits the shift distance, so short items get separate tables.
        size_class = np.where(
            self.sizes == rule.window_words, -1, np.log2(self.sizes).astype(int)
        )
        self.tables = [
            ShiftTable(
                hashes, self.starts, self.sizes, np.flatnonzero(size_class == class_id)
            )
            for class_id in np.unique(size_class)
        ]

    def search(self, batch: pa.RecordBatch) -> Columns:
        """Return the matched spans and item ids for each document in a batch."""
        words = TokenizedTexts.of(batch["text"].to_pylist(), ALPHANUMERIC)
        offsets = sizes_to_offsets(words.counts)
        empty = (np.zeros(0, np.int64),) * 2
        positions, pattern_ids = map(
            np.concatenate, zip(empty, *self._occurrences(words, offsets))
        )

        starts, ends = merge_spans(positions, positions + self.sizes[pattern_ids])
        span_docs = np.searchsorted(offsets, starts, "right") - 1
        bounds = [starts - offsets[span_docs], ends - offsets[span_docs]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])

        docs = np.searchsorted(offsets, positions, "right") - 1
        distinct_rows = factorize_rows(docs, pattern_ids)[0]
        lo = self.item_offsets[pattern_ids[distinct_rows]]
        hi = self.item_offsets[pattern_ids[distinct_rows] + 1]
        docs = np.repeat(docs[distinct_rows], hi - lo)
        items = self.items[concat_ranges(lo, hi - lo)]
        distinct_rows = factorize_rows(docs, items)[0]
        item_counts = np.bincount(docs[distinct_rows], minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "spans": to_arrow_lists(
                spans, np.bincount(span_docs, minlength=len(batch))
            ),
            "item_ids": to_arrow_lists(
                self.item_ids.take(items[distinct_rows]), item_counts
            ),
        }

    def _occurrences(
        self, words: TokenizedTexts, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the positions and pattern ids of exact matches that lie within one document."""
        hashes = words.hashes()
        for table in self.tables:
            for positions, pattern_ids in table.candidates(hashes):
                within_doc = (
                    positions + self.sizes[pattern_ids]
                    <= offsets[np.searchsorted(offsets, positions, "right")]
                )
                positions = positions[within_doc]
                pattern_ids = pattern_ids[within_doc]
                sizes = self.sizes[pattern_ids]
                expected = self.words.spellings(
                    concat_ranges(self.starts[pattern_ids], sizes)
                )
                is_equal = np.asarray(
                    pc.equal(words.spellings(concat_ranges(positions, sizes)), expected)
                )
                is_match = list_sums(is_equal, sizes) == sizes
                yield positions[is_match], pattern_ids[is_match]


class ShiftTable:
    """Wu-Manber tables over the first ``span`` words of the selected patterns.

    ``shifts`` maps the last block of words in the search window to how far the window can advance
    without skipping a match. When the shift is 0, the block's hash selects a bucket of patterns,
    which is then filtered by a hash of the words before the block.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> None:
        self.span = min(int(sizes[pattern_ids].min()), 255)
        self.block = min(3, (self.span + 1) // 2)
        max_shift = self.span - self.block + 1
        ends = starts[pattern_ids] + self.span - 1
        self.shifts = np.full(
            1 << (32 * len(pattern_ids)).bit_length(), max_shift, np.uint8
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(hashes, ends - shift)] = shift
        keys = self._bucket_keys(hashes, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = pattern_ids[order]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern ids of candidate matches in bounded batches."""
        ends = self.stops(hashes)
        keys = self._bucket_keys(hashes, ends)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for chunk in slice_by_total_size(counts, _COMPARISONS):
            positions = np.repeat(ends[chunk] - self.span + 1, counts[chunk])
            yield positions, self.patterns[
                concat_ranges(bucket_starts[chunk], counts[chunk])
            ]

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the window ends with shift 0, scanning all lanes (text segments) in lockstep."""
        ends = np.arange(self.span - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(hashes))
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._slots(hashes, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block_hash = reduce(
            pair_hash, (hashes[ends - offset] for offset in range(self.block))
        )
        return block_hash & len(self.shifts) - 1

    def _bucket_keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_words = (
            hashes[ends - offset] for offset in range(self.block, self.span)
        )
        prefix_hash = reduce(pair_hash, prefix_words, np.zeros(len(ends), np.int64))
        return self._slots(hashes, ends) << 32 | prefix_hash & 0xFFFFFFFF
