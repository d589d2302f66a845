"""Join every word position in a corpus with corpus-wide statistics.

One Spark row per word would make shuffles ten times the size of the text. Instead, documents are
grouped into *blocks* of about a million words, and the keys of a statistic are partitioned into
*shards*. A block sends each shard one row with its distinct keys for that shard, pre-aggregated and
serialized, and receives one row in reply. Even a hot key reaches its shard only once per block.

With very many shards, these rows would hold only a few keys each. Fan-out is therefore capped at a
few hundred rows per sender: *relays* merge the messages from several blocks for a range of shards
and repartition them into narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.arrays import (
    factorize_rows,
    delta_encode,
    sizes_to_offsets,
    pack_arrays,
    argsort_rows,
    is_run_start,
    unpack,
)
from shiftloom.llm.tables import (
    Materializer,
    get_shuffle_partitions,
    select_texts,
    total,
)
from shiftloom.llm.tasks import (
    Columns,
    Record,
    batch_by_bytes,
    map_partitions,
    map_records,
    map_runs,
)
from shiftloom.llm.words import TokenizedTexts, text_batches
from shiftloom.operators.combine import union_by_name
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_SCHEMA = "block long, n_keys long, payload binary"
MESSAGE_SCHEMA = "block long, shard int, payload binary, route binary"

_BLOCK_BYTES = 6 << 20
_SHARD_KEYS = range(20_000, 1_000_000)
_FAN_OUT = 512
_RELAY_BYTES = 4 << 20

KeyedValues = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WordBlock:
    """Whole documents tokenized into words: runs of non-space bytes with A-Z lowercased."""

    doc_ids: np.ndarray
    text_hashes: np.ndarray
    word_counts: np.ndarray
    line_counts: np.ndarray
    vocabulary: np.ndarray
    """Hashes of the block's distinct words, in ascending order."""
    words: np.ndarray
    """The words, dictionary-encoded as indices into ``vocabulary``."""

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> WordBlock:
        """Build a block from a batch with ``doc_id``, ``text_hash`` and ``text`` columns."""
        words = TokenizedTexts.of(batch["text"].to_pylist())
        hashes = words.hashes()
        first_indices, word_ids = factorize_rows(hashes)
        id_columns = (batch[name].to_numpy() for name in ("doc_id", "text_hash"))
        return cls(
            *id_columns,
            words.counts,
            words.line_counts(),
            hashes[first_indices],
            word_ids,
        )

    @classmethod
    def read(cls, payload: bytes) -> WordBlock:
        """Deserialize a block from the payload of a :func:`build_word_blocks` row."""
        return cls(*unpack(payload))

    def word_hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.vocabulary[self.words]


def build_word_blocks(
    docs: DataFrame, **serializers: Callable[[WordBlock], bytes]
) -> DataFrame:
    """Group documents into serialized :class:`WordBlock` rows.

    Materialize the result to keep block ids stable. ``serializers`` define additional columns or
    override ``payload``, which defaults to the whole block.
    """
    serializers = {
        "payload": lambda block: pack_arrays(*vars(block).values()),
        **serializers,
    }

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(text_batches(batches, _BLOCK_BYTES), first_id):
            block = WordBlock.of(batch)
            binary_columns = {
                name: [serialize(block)] for name, serialize in serializers.items()
            }
            yield {
                "block": [block_id],
                "n_keys": [len(block.words) + len(batch)],
                **binary_columns,
            }

    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    binary_schema = ", ".join(f"{name} binary" for name in serializers)
    return map_partitions(
        texts, split_into_blocks, f"block long, n_keys long, {binary_schema}"
    )


def choose_num_shards(blocks: DataFrame) -> int:
    """Choose enough shards to cap keys per shard and, given enough keys, fill the shuffle partitions."""
    num_keys = total(blocks, "n_keys")
    parallelism = min(
        get_shuffle_partitions(blocks.sparkSession), num_keys // _SHARD_KEYS.start
    )
    return max(1, parallelism, math.ceil(num_keys / _SHARD_KEYS.stop))


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that sorted hashes get sorted shard ids."""
    return ((hashes >> 32) + (1 << 31)) * shards >> 32


def messages(
    block: int, shards: int, shard_ids: np.ndarray, *entries: np.ndarray
) -> Columns:
    """Build messages that route ``entries`` (keys, then value arrays) to ascending ``shard_ids``."""
    return _build_messages(block, _get_shard_spans(shards)[0], shard_ids, *entries)


def route_keys_to_shards(
    blocks: DataFrame,
    shards: int,
    extract_entries: Callable[[bytes], KeyedValues],
    payload_col: str = "payload",
) -> DataFrame:
    """Build each block's messages. ``extract_entries`` returns ascending hashes and their values."""

    def route_block(row: Record) -> Iterator[Columns]:
        keys, values = extract_entries(row[payload_col])
        yield messages(row["block"], shards, assign_shards(keys, shards), keys, values)

    return map_records(blocks.select("block", payload_col), route_block, MESSAGE_SCHEMA)


class ShardMessages:
    """The messages for one shard, concatenated into a key array and matching value arrays."""

    def __init__(self, shard: int, rows: Iterable[Record]) -> None:
        self._shard, self.senders = shard, []
        parts = [[np.zeros(0, np.int64)] * 2]
        for row in rows:
            key_deltas, *values = unpack(row["payload"])
            self.senders.append(row["block"])
            parts.append([np.cumsum(key_deltas), *values])
        self.keys, *self.values = map(np.concatenate, zip(*(parts[1:] or parts)))
        self.sizes = [len(part[0]) for part in parts[1:]]

    def reduced(self, reducer: np.ufunc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, their aggregated values, and each entry's index into them."""
        order = argsort_rows(self.keys)
        is_new_key = is_run_start(self.keys[order])
        key_indices = np.empty(len(order), np.int64)
        key_indices[order] = np.cumsum(is_new_key) - 1
        aggregated = reducer.reduceat(self.values[0][order], np.flatnonzero(is_new_key))
        return self.keys[order[is_new_key]], aggregated, key_indices

    def replies(self, *results: np.ndarray) -> Columns:
        """Build replies to the senders. Each array in ``results`` holds one value per entry."""
        return _build_replies(self._shard, self.senders, self.sizes, results)


def per_shard(
    sent: DataFrame,
    shards: int,
    work: Callable[[int, Iterator[Record]], Iterable[Columns]],
    keep: Materializer,
    schema: str = MESSAGE_SCHEMA,
    replying: bool = True,
) -> DataFrame:
    """Stream each shard's messages, if any, through ``work``. ``keep`` materializes relay data.

    If ``replying`` is true, output rows with a non-null ``shard`` are routed back to the blocks.
    """
    spark, routing_tables = sent.sparkSession, []
    for span, next_span in pairwise(_get_shard_spans(shards)):
        salt = F.pmod(F.xxhash64("block"), F.lit(span))
        partitioned = sent.repartition(get_shuffle_partitions(spark), "shard", salt)
        relay = partial(_relay_messages, next_span)
        relayed = keep(
            map_runs(
                partitioned.sortWithinPartitions("shard"),
                "shard",
                relay,
                MESSAGE_SCHEMA,
            )
        )
        routing_tables.append(relayed.filter("shard IS NULL"))
        sent = relayed.filter("shard IS NOT NULL")

    def process_shard(shard: int, rows: Iterator[Record]) -> Iterable[Columns]:
        return work(shard, (row for row in rows if row["payload"]))

    all_shards = spark.range(shards, numPartitions=1).selectExpr("int(id) AS shard")
    num_partitions = min(shards, get_shuffle_partitions(spark))
    partitioned = union_by_name([sent, all_shards]).repartitionById(
        num_partitions, F.col("shard")
    )
    result = map_runs(
        partitioned.sortWithinPartitions("shard"), "shard", process_shard, schema
    )
    if not (routing_tables and replying):
        return result
    result = keep(result)
    replies = result.filter("shard IS NOT NULL")
    for routing_table in reversed(routing_tables):
        replies = map_blocks(routing_table, replies, _relay_replies, MESSAGE_SCHEMA)
    return union_by_name([replies, result.filter("shard IS NULL")])


def reduce_keys(
    blocks: DataFrame,
    extract_entries: Callable[[bytes], KeyedValues],
    reducer: np.ufunc,
    keep: Materializer,
) -> DataFrame:
    """Aggregate values by key across all blocks, and reply to each block with its keys' results."""

    def reduce_shard(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        shard_messages = ShardMessages(shard, rows)
        _, aggregated, key_indices = shard_messages.reduced(reducer)
        yield shard_messages.replies(aggregated[key_indices])

    shards = choose_num_shards(blocks)
    return per_shard(
        route_keys_to_shards(blocks, shards, extract_entries),
        shards,
        reduce_shard,
        keep,
    )


def map_blocks(
    blocks: DataFrame,
    replies: DataFrame,
    work: Callable[[int, bytes, list[bytes]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``work`` with each block's id, its payload and its replies ordered by shard."""

    def process_block(block: int, rows: Iterator[Record]) -> Iterable[Columns]:
        payload, *reply_payloads = (row["payload"] for row in rows)
        return work(block, payload, reply_payloads)

    block_rows = blocks.select("block", F.lit(-1).alias("shard"), "payload")
    combined = block_rows.unionByName(replies.select(block_rows.columns))
    partitioned = combined.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    )
    return map_runs(
        partitioned.sortWithinPartitions("block", "shard"),
        "block",
        process_block,
        schema,
    )


def _get_shard_spans(shards: int) -> list[int]:
    """Return the number of shards a message covers at each hop, ending with 1."""
    num_hops = 1
    while _FAN_OUT**num_hops < shards:
        num_hops += 1
    return [
        math.ceil(shards ** (1 / num_hops)) ** hop for hop in reversed(range(num_hops))
    ]


def _build_messages(
    sender: int, span: int, shard_ids: np.ndarray, *entries: np.ndarray
) -> Columns:
    """Build one message per ``span`` shards. If ``span > 1``, ``route`` holds each entry's shard."""
    (keys, *values), starts = entries, np.flatnonzero(is_run_start(shard_ids // span))
    runs = list(map(slice, starts, [*starts[1:], len(shard_ids)]))
    return {
        "block": [sender] * len(runs),
        "shard": shard_ids[starts] // span,
        "payload": [
            pack_arrays(delta_encode(keys[run]), *(array[run] for array in values))
            for run in runs
        ],
        "route": [
            pack_arrays(delta_encode(shard_ids[run])) if span > 1 else None
            for run in runs
        ],
    }


def _build_replies(
    shard: int,
    senders: Sequence[int],
    sizes: Sequence[int],
    results: Sequence[np.ndarray],
) -> Columns:
    runs = (slice(*bounds) for bounds in pairwise(sizes_to_offsets(sizes)))
    payloads = [pack_arrays(*(result[run] for result in results)) for run in runs]
    return {"block": senders, "shard": [shard] * len(payloads), "payload": payloads}


def _relay_messages(span: int, shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
    """Forward each batch of messages under one sender id, and emit metadata for routing replies."""
    for batch in batch_by_bytes(rows, _RELAY_BYTES):
        received = ShardMessages(shard, batch)
        shard_ids = np.concatenate(
            [np.cumsum(unpack(row["route"])[0]) for row in batch]
        )
        relay_id = xxhash.xxh3_64_intdigest(f"{shard} {received.senders[0]}") - (
            1 << 63
        )
        order = argsort_rows(shard_ids)
        yield _build_messages(
            relay_id,
            span,
            *(array[order] for array in (shard_ids, received.keys, *received.values)),
        )
        yield {
            "block": [relay_id],
            "payload": [
                pack_arrays(
                    [shard], received.senders, received.sizes, delta_encode(shard_ids)
                )
            ],
        }


def _relay_replies(relay: int, note: bytes, replies: list[bytes]) -> Iterator[Columns]:
    (shard,), senders, sizes, shard_deltas = unpack(note)
    inverse_order = argsort_rows(argsort_rows(np.cumsum(shard_deltas)))
    results = [
        np.concatenate(parts)[inverse_order] for parts in zip(*map(unpack, replies))
    ]
    yield _build_replies(shard, senders, sizes, results)
