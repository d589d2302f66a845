"""Deduplicate passages across documents using MinHash LSH.

Two kinds of passage are compared, both using MinHash over five-word shingles:

- *Paragraphs*, defined as lines. Their signatures are split into bands tuned for high recall.
  Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered by
  connected components.
- *Sliding windows* of 50 words, because a quoted passage rarely aligns with line boundaries: it
  is embedded in a longer line or spans several. Windows must match exactly, so one band of one
  row finds all duplicates. Colliding windows are verified by a hash of all their words.

Each cluster is kept in the document with the smallest id and removed from all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.arrays import (
    to_arrow_lists,
    factorize_rows,
    delta_encode,
    list_sums,
    merge_spans,
    mix64,
    sizes_to_offsets,
    pack_arrays,
    pair_hash,
    concat_ranges,
    rolling_reduce,
    unpack,
    unpack_and_concat,
)
from shiftloom.llm.blocks import (
    BLOCK_SCHEMA,
    KeyedValues,
    WordBlock,
    map_blocks,
    reduce_keys,
    build_word_blocks,
)
from shiftloom.llm.components import find_bucket_components, with_components
from shiftloom.llm.tables import (
    Materializer,
    drop_null_doc_ids,
    scratch,
    store,
    to_utf8_bytes,
)
from shiftloom.llm.tasks import Columns, map_partitions
from shiftloom.llm.words import TokenizedTexts, text_batches
from shiftloom.operators.combine import join_lookup
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

_PASSAGE_COLUMNS = ("doc_id", "text_hash", "start", "end")
_PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
_COLLISION_SCHEMA = f"{_PASSAGE_SCHEMA}, node long, content array<long>, buckets array<long>, {BLOCK_SCHEMA}"
_CLEANED_SCHEMA = (
    "doc_id long, text binary, removed_words long,"
    " removed_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds and MinHash settings for detecting duplicate passages."""

    shingle_words: int = 5
    similarity_percent: int = 80
    recall: float = 0.999
    """Probability that two paragraphs at the similarity threshold collide in at least one band."""
    max_hashes: int = 64
    paragraph_words: int = 25
    """Minimum words per paragraph; shorter lines are left to line deduplication."""
    window_words: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= min(self.paragraph_words, self.window_words):
            raise ValueError("a paragraph and a window must hold at least one shingle")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) meeting ``recall`` within ``max_hashes``."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            match_prob = (self.similarity_percent / 100) ** rows_per_band
            n_bands = (
                math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
                if match_prob < 1
                else 1
            )
            if n_bands * rows_per_band <= self.max_hashes:
                return n_bands, rows_per_band
        raise ValueError("max_hashes is too small for this recall")

    def similar(self, left: Column, right: Column) -> Column:
        """Check whether two arrays of distinct shingles meet the Jaccard similarity threshold."""
        overlap = F.size(F.array_intersect(left, right)).cast("long")
        return 100 * overlap >= self.similarity_percent * (
            F.size(left) - overlap + F.size(right)
        )


def dedup_passages(
    docs: DataFrame, matching: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_words`` and ``removed_spans`` per document.

    Spans are half-open character ranges in the original text; surrounding whitespace is preserved.
    Words are runs of non-whitespace characters, with A-Z lowercased. Passages repeated only within
    one document, or across rows with the same ``doc_id``, are kept. A null text becomes empty.
    """
    with scratch() as keep:
        with scratch() as materialize_temp:
            blocks = materialize_temp(build_word_blocks(docs))
            counts = reduce_keys(
                blocks, partial(_count_signatures, matching), np.add, materialize_temp
            )
            collisions = keep(
                map_blocks(
                    blocks,
                    counts,
                    partial(_find_collisions, matching),
                    _COLLISION_SCHEMA,
                )
            )
        paragraphs = _find_duplicate_paragraphs(
            collisions.filter("node IS NOT NULL"), matching, keep
        )
        windows = collisions.filter("block IS NOT NULL")
        min_doc_ids = reduce_keys(windows, _find_first_documents, np.minimum, keep)
        duplicates = paragraphs.union(
            map_blocks(windows, min_doc_ids, _find_duplicate_windows, _PASSAGE_SCHEMA)
        )
        spans = F.collect_set(F.array("start", "end")).alias("spans")
        spans_to_remove = store(duplicates.groupBy("doc_id", "text_hash").agg(spans))
    texts = drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    )
    joined = texts.withColumn("text_hash", F.xxhash64("text")).join(
        spans_to_remove.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    cleaned = map_partitions(
        joined,
        lambda batches: map(_remove_passages, text_batches(batches)),
        _CLEANED_SCHEMA,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


class _Signatures:
    """MinHash keys for a block: a content hash and band keys per paragraph, one key per window."""

    def __init__(self, block: WordBlock, matching: PassageMatchConfig) -> None:
        shingle_overlap = matching.shingle_words - 1
        self.shingles = rolling_reduce(block.word_hashes(), matching.shingle_words)
        is_paragraph = block.line_counts >= matching.paragraph_words
        self.starts = sizes_to_offsets(block.line_counts)[:-1][is_paragraph]
        self.sizes = block.line_counts[is_paragraph] - shingle_overlap
        paragraph_shingles = self.shingles[concat_ranges(self.starts, self.sizes)]
        band_keys = _compute_band_keys(
            paragraph_shingles, self.sizes, *matching.banding()
        )
        self.paragraph_keys = np.stack(
            [list_sums(paragraph_shingles, self.sizes), *band_keys], axis=1
        )

        windows_per_doc = np.maximum(block.word_counts - matching.window_words + 1, 0)
        self.windows = concat_ranges(
            sizes_to_offsets(block.word_counts)[:-1], windows_per_doc
        )
        min_hashes = rolling_reduce(
            self.shingles, matching.window_words - shingle_overlap, np.minimum
        )[self.windows]
        # Adjacent windows usually share the same MinHash, so count each run only once.
        starts_run = (delta_encode(min_hashes) != 0) | (delta_encode(self.windows) != 1)
        self.window_runs = np.cumsum(starts_run) - 1
        self.keys = np.concatenate(
            [self.paragraph_keys.ravel(), mix64(min_hashes[starts_run])]
        )


def _compute_band_keys(
    shingles: np.ndarray, sizes: np.ndarray, n_bands: int, rows_per_band: int
) -> list[np.ndarray]:
    values = shingles.astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1]
    multipliers = mix64(np.arange(1, n_bands * rows_per_band + 1)).astype(np.uint32) | 1
    keys = []
    for band, band_multipliers in enumerate(
        multipliers.reshape(n_bands, rows_per_band)
    ):
        key = np.full(len(sizes), band)
        for multiplier in band_multipliers:
            key = pair_hash(key, np.minimum.reduceat(values * multiplier, starts))
        keys.append(key)
    return keys


def _count_signatures(matching: PassageMatchConfig, payload: bytes) -> KeyedValues:
    return np.unique(
        _Signatures(WordBlock.read(payload), matching).keys, return_counts=True
    )


def _find_collisions(
    matching: PassageMatchConfig, block_id: int, payload: bytes, replies: list[bytes]
) -> Iterator[Columns]:
    """Yield one row per colliding paragraph, then a new block containing the colliding windows.

    Shingles and buckets are included only where a paragraph collides with more than its exact
    duplicates.
    """
    block = WordBlock.read(payload)
    signatures = _Signatures(block, matching)
    keys = signatures.paragraph_keys
    all_counts = unpack_and_concat(replies, 1)[0][factorize_rows(signatures.keys)[1]]
    paragraph_counts = all_counts[: keys.size].reshape(keys.shape)
    window_counts = all_counts[keys.size :]

    has_collision = paragraph_counts.max(axis=1) > 1
    keys = keys[has_collision]
    starts = signatures.starts[has_collision]
    sizes = signatures.sizes[has_collision]
    is_candidate_bucket = (
        paragraph_counts[has_collision] > paragraph_counts[has_collision, :1]
    )
    content_sizes = sizes * is_candidate_bucket.any(axis=1)
    doc_metadata = [block.doc_ids, block.text_hashes, block.word_counts]
    yield _to_passages(
        doc_metadata, starts, starts + sizes + matching.shingle_words - 1
    ) | {
        "node": keys[:, 0],
        "content": to_arrow_lists(
            signatures.shingles[concat_ranges(starts, content_sizes)], content_sizes
        ),
        "buckets": to_arrow_lists(
            keys[is_candidate_bucket], is_candidate_bucket.sum(axis=1)
        ),
    }

    window_starts = signatures.windows[window_counts[signatures.window_runs] > 1]
    hashes = rolling_reduce(block.word_hashes(), matching.window_words)[window_starts]
    packed = pack_arrays(
        *doc_metadata, delta_encode(window_starts), [matching.window_words], hashes
    )
    yield {"block": [block_id], "n_keys": [len(window_starts)], "payload": [packed]}


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, matching: PassageMatchConfig, keep: Materializer
) -> DataFrame:
    candidates = paragraphs.filter(F.size("buckets") > 0).select(
        "node", "content", "buckets"
    )
    nodes = candidates.dropDuplicates(["node"]).withColumn(
        "content", F.array_distinct("content")
    )
    clusters = find_bucket_components(keep(nodes), matching.similar, keep)
    clustered = with_components(paragraphs.select("node", *_PASSAGE_COLUMNS), clusters)
    min_doc_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("first_doc"))
    return (
        join_lookup(clustered, min_doc_ids, ["component"])
        .filter("doc_id > first_doc")
        .select(*_PASSAGE_COLUMNS)
    )


def _find_first_documents(payload: bytes) -> KeyedValues:
    doc_ids, _, word_counts, start_deltas, _, hashes = unpack(payload)
    unique_indices, group_ids = factorize_rows(hashes)
    min_doc_ids = np.full(len(unique_indices), np.iinfo(np.int64).max)
    np.minimum.at(
        min_doc_ids,
        group_ids,
        doc_ids[_get_document_indices(word_counts, np.cumsum(start_deltas))],
    )
    return hashes[unique_indices], min_doc_ids


def _find_duplicate_windows(
    block_id: int, payload: bytes, replies: list[bytes]
) -> Iterator[Columns]:
    *doc_metadata, start_deltas, window_words, hashes = unpack(payload)
    (doc_ids, _, word_counts), starts = doc_metadata, np.cumsum(start_deltas)
    min_doc_ids = unpack_and_concat(replies, 1)[0][factorize_rows(hashes)[1]]
    starts = starts[min_doc_ids < doc_ids[_get_document_indices(word_counts, starts)]]
    yield _to_passages(doc_metadata, *merge_spans(starts, starts + window_words))


def _get_document_indices(
    word_counts: np.ndarray, word_positions: np.ndarray
) -> np.ndarray:
    return np.searchsorted(sizes_to_offsets(word_counts), word_positions, "right") - 1


def _to_passages(
    doc_metadata: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert block-relative word ranges to document-relative word ranges."""
    doc_ids, text_hashes, word_counts = doc_metadata
    indices = _get_document_indices(word_counts, starts)
    offsets = sizes_to_offsets(word_counts)[indices]
    return dict(
        zip(
            _PASSAGE_COLUMNS,
            (doc_ids[indices], text_hashes[indices], starts - offsets, ends - offsets),
        )
    )


def _remove_passages(batch: pa.RecordBatch) -> Columns:
    rows = map(
        _remove_word_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()
    )
    column_names = ("text", "removed_words", "removed_spans")
    return {"doc_id": batch["doc_id"], **dict(zip(column_names, zip(*rows)))}


def _remove_word_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, int, list]:
    if not spans:
        return text, 0, []
    words = TokenizedTexts.of([text])
    starts, ends = merge_spans(*np.array(spans).T)
    byte_spans = (
        np.stack([words.starts[starts], words.ends[ends - 1]], axis=1)
        - words.text_starts
    )
    split_points = [0, *byte_spans.ravel().tolist(), len(text)]
    segments = [text[start:end] for start, end in zip(split_points, split_points[1:])]
    char_offsets = np.cumsum(
        [len(segment.decode(errors="replace")) for segment in segments]
    ).tolist()
    removed_spans = list(zip(char_offsets[::2], char_offsets[1::2]))
    return b"".join(segments[::2]), int((ends - starts).sum()), removed_spans
