"""Pack tokenised documents into training sequences using bounded-space best-fit bin packing.

A document is split only if it exceeds the sequence length, into full sequences and one remainder.
Each partition packs its remainders into a fixed number of open context windows (bins). Only the
windows still open at the end of a partition are shuffled and merged across partitions.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.arrays import sizes_to_offsets
from shiftloom.llm.tables import get_shuffle_partitions, store, select_texts
from shiftloom.llm.tasks import (
    Columns,
    Record,
    rows_to_columns,
    map_partitions,
    map_runs,
)
from shiftloom.llm.token_ids import TOKEN_DTYPE, Encoder
from shiftloom.llm.words import text_batches
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

_PIECE_TYPE = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
_SCHEMA = f"sequence_id long, n_tokens long, tokens binary, pieces array<{_PIECE_TYPE}>, open boolean"
_ENCODE_BYTES = 3 << 20
_ROWS_PER_BATCH = 512

# Sequence id layout, from high to low bits: partition id, one merge flag bit, counter.
_PARTITION_SHIFT = 36
_MERGED_ID_OFFSET = 1 << _PARTITION_SHIFT - 1


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and per-task memory limits."""

    sequence_tokens: int = 1024
    end_id: int = 0
    """EOS token id appended to every document."""
    open_windows: int = 256
    merged_windows: int = 8192
    """Approximate maximum number of open windows per merge group."""

    def __post_init__(self) -> None:
        if min(self.sequence_tokens, self.open_windows, self.merged_windows) < 1:
            raise ValueError("sizes must be positive")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, as bytes, beginning at token ``start``."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    tokens: bytes


@dataclass
class SequenceBin:
    """A sequence being packed; ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    open: bool = True


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[SequenceBin]:
    """Assign each piece to the open window with the smallest remaining capacity that fits it.

    If a new window would exceed ``max_open``, the fullest open window is closed first.
    Windows are yielded as they close, followed by those that remain open.
    """
    remaining_capacity = attrgetter("room")
    open_windows: list[SequenceBin] = []

    def close_window(window: SequenceBin) -> SequenceBin:
        window.open = False
        return window

    for piece in pieces:
        index = bisect_left(open_windows, piece.length, key=remaining_capacity)
        window = (
            open_windows.pop(index)
            if index < len(open_windows)
            else SequenceBin(capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if not window.room:
            yield close_window(window)
            continue
        if len(open_windows) == max_open:
            yield close_window(open_windows.pop(0))
        insort(open_windows, window, key=remaining_capacity)
    yield from open_windows


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``tokens`` and ``pieces``.

    ``tokens`` holds the token ids as little-endian unsigned 32-bit integers, without padding. Each
    entry in ``pieces`` gives a document slice and its ``offset`` in the sequence. An empty or null
    text produces only the EOS token, and input rows are not deduplicated. Sequence ids are unique
    but not consecutive.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is only needed on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pieces = _tokenize_to_pieces(
            batches, Encoder(tokenizer_broadcast.value), config
        )
        windows = pack_best_fit(pieces, config.sequence_tokens, config.open_windows)
        return _build_sequence_batches(
            windows, TaskContext.get().partitionId() << _PARTITION_SHIFT
        )

    def repack_group(group_id: int, rows: Iterator[Record]) -> Iterator[Columns]:
        pieces = [piece for row in rows for piece in _unpack_sequence(row)]
        pieces.sort(key=lambda piece: (-piece.length, piece))
        windows = pack_best_fit(pieces, config.sequence_tokens, len(pieces))
        return _build_sequence_batches(
            windows, group_id << _PARTITION_SHIFT | _MERGED_ID_OFFSET
        )

    windows_df = store(map_partitions(select_texts(docs), pack_partition, _SCHEMA))
    open_df = windows_df.filter("open")
    n_open = open_df.count()
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    target_parallelism = min(n_partitions, n_open // config.open_windows)
    n_groups = max(1, target_parallelism, math.ceil(n_open / config.merged_windows))
    open_df = open_df.withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups))
    )
    open_df = open_df.repartition(min(n_groups, n_partitions), "group")
    merged_df = map_runs(
        open_df.sortWithinPartitions("group"), "group", repack_group, _SCHEMA
    )
    return windows_df.filter("NOT open").union(merged_df).drop("open")


def _tokenize_to_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[Piece]:
    for batch in text_batches(batches, _ENCODE_BYTES):
        token_ids, sizes = encoder.encode(batch["text"].to_pylist())
        token_ids = np.insert(token_ids, sizes_to_offsets(sizes)[1:], config.end_id)
        documents = np.split(token_ids, sizes_to_offsets(sizes + 1)[1:-1])
        for doc_id, document in zip(batch["doc_id"].to_pylist(), documents):
            for start in range(0, len(document), config.sequence_tokens):
                chunk = document[start : start + config.sequence_tokens]
                yield Piece(doc_id, start, len(chunk), len(document), chunk.tobytes())


def _build_sequence_batches(
    windows: Iterator[SequenceBin], first_id: int
) -> Iterator[Columns]:
    rows = map(_build_sequence_record, windows, count(first_id))
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield rows_to_columns(batch)


def _build_sequence_record(window: SequenceBin, sequence_id: int) -> Record:
    piece_metadata, offset = [], 0
    for piece in window.pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "tokens": b"".join(piece.tokens for piece in window.pieces),
        "pieces": piece_metadata,
        "open": window.open,
    }


def _unpack_sequence(sequence: Record) -> Iterator[Piece]:
    token_ids = np.frombuffer(sequence["tokens"], TOKEN_DTYPE)
    for piece in sequence["pieces"]:
        offset = piece.pop("offset")
        yield Piece(
            **piece, tokens=token_ids[offset : offset + piece["length"]].tobytes()
        )
