"""Train an n-gram language model on a corpus and score texts with it.

Tokens are the words of a text, with A-Z lower-cased, plus an end token that also serves as the
first word's context. The model uses interpolated absolute discounting, with Kneser-Ney continuation
counts for unigrams. No n-grams are pruned.

The model grows with the corpus, so it is never broadcast. It is stored as a folder of bounded-size
files: the vocabulary is sharded by word, and the n-grams are partitioned into Elias-Fano tries by
their first two words, which avoids skew from frequent words. :mod:`shiftloom.llm.frequent_pairs`
handles skew from frequent bigrams. Document blocks send their distinct n-grams to the task that
memory-maps the matching trie; see :mod:`shiftloom.llm.blocks`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shiftloom.llm.arrays import (
    factorize_rows,
    delta_encode,
    sizes_to_offsets,
    pack_arrays,
    pair_hash,
    concat_ranges,
    is_run_start,
    unpack,
    unpack_and_concat,
)
from shiftloom.llm.blocks import (
    BLOCK_SCHEMA,
    MESSAGE_SCHEMA,
    ShardMessages,
    KeyedValues,
    WordBlock,
    choose_num_shards,
    messages,
    map_blocks,
    per_shard,
    route_keys_to_shards,
    assign_shards,
    build_word_blocks,
)
from shiftloom.llm.frequent_pairs import FrequentPairs, find_frequent_pairs
from shiftloom.llm.mapped_files import map_arrays, write_arrays
from shiftloom.llm.ngram_trie import (
    NO_WORD,
    PROBABILITY_BY_CODE,
    NgramTrie,
    compute_backoff_codes,
    build_levels,
    quantise,
)
from shiftloom.llm.tables import Materializer, scratch, store, total
from shiftloom.llm.tasks import Columns, Record, batch_by_bytes, map_records
from shiftloom.session import register_module_by_value
from shiftloom.storage.folders import Folder, shared_root

register_module_by_value(__name__)

_END_HASH = np.iinfo(np.int64).min
_MERGE_NGRAMS = 1_500_000
_BUNDLE_BYTES = 1 << 20
_COUNTED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, n_distinct long, pair int, followers long"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Location and corpus statistics of a model trained by :func:`train_ngram_model`."""

    path: str
    """A fully qualified URI, since a task would resolve a bare path on its local filesystem."""
    order: int
    discount: float
    shards: int
    tokens: int
    distinct_tokens: int = 0
    distinct_pairs: int = 0
    frequent_pairs: Sequence[Sequence[int]] = ()
    frequent_followers: Sequence[int] = ()
    """Number of distinct words that follow each frequent bigram."""


def load_ngram_model(spark: SparkSession, path: str) -> NgramModel:
    """Load a trained model from ``path``."""
    folder = Folder(spark, path)
    return NgramModel(**{**folder.read_note(), "path": folder.uri})


def train_ngram_model(
    docs: DataFrame, order: int = 3, discount: float = 0.9, path: str | None = None
) -> NgramModel:
    """Train a model on ``docs`` and write it to ``path``, a new folder also accessible to PyArrow.

    Without ``path``, the model is stored in the shared folder until the application exits.
    Duplicate rows are each counted. A model trained on no documents gives every text probability 1.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    folder = _create_folder(docs.sparkSession, path)
    with scratch() as keep:
        blocks, model = _build_vocabulary(
            docs, NgramModel(folder.uri, order, discount, 0, 0), keep
        )
        if order > 2 and model.shards > 1:
            pairs = find_frequent_pairs(
                blocks, _extract_word_pairs, model.shards, model.tokens
            )
            model = replace(model, frequent_pairs=pairs)
        tasks = _NgramTasks(**asdict(model))
        ngrams = map_records(blocks, tasks.count, MESSAGE_SCHEMA)
        run_per_shard = partial(
            per_shard, shards=model.shards, keep=keep, replying=False
        )
        trie_stats = keep(
            run_per_shard(ngrams, work=tasks.build_trie, schema=_COUNTED_MESSAGE_SCHEMA)
        )
        totals = (
            trie_stats.groupBy("pair")
            .sum("n_distinct", "followers")
            .orderBy("pair")
            .collect()
        )
        follower_counts = [row[2] for row in totals[1:]]
        model = replace(
            model, distinct_pairs=totals[0][1], frequent_followers=follower_counts
        )
        keep(
            run_per_shard(
                trie_stats.filter("shard IS NOT NULL"),
                work=_NgramTasks(**asdict(model)).build_unigrams,
            )
        )
    folder.write_note(asdict(model))
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and two log10
    probabilities: the model's ``score`` and a unigram baseline, ``base_score``.

    The baseline gives a token with count ``c`` probability ``(c + 0.5) / (N + 0.5 * (V + 1))``, for
    ``N`` training tokens and vocabulary size ``V``. An empty or null text has only the end token.
    """
    tasks = _NgramTasks(**asdict(model))
    shards = model.shards
    with scratch() as keep:
        with scratch() as keep_temp:
            blocks = keep_temp(_build_token_blocks(docs))
            word_stats = per_shard(
                _route_words_to_shards(blocks, shards),
                shards,
                tasks.find_words,
                keep_temp,
            )
            blocks = keep(
                map_blocks(
                    blocks,
                    word_stats,
                    partial(_attach_vocabulary_arrays, 4),
                    BLOCK_SCHEMA,
                )
            )
        requests = map_records(blocks, tasks.request, MESSAGE_SCHEMA)
        codes = keep(per_shard(requests, shards, tasks.find_ngrams, keep))
        return store(map_blocks(blocks, codes, tasks.score, _SCORES_SCHEMA))


def _build_vocabulary(
    docs: DataFrame, model: NgramModel, keep: Materializer
) -> tuple[DataFrame, NgramModel]:
    """Write the vocabulary; return blocks with word ids and counts, and the updated model."""
    with scratch() as keep_temp:
        blocks = keep_temp(_build_token_blocks(docs))
        model = replace(
            model, shards=choose_num_shards(blocks), tokens=total(blocks, "n_keys")
        )
        words = _route_words_to_shards(blocks, model.shards)
        build_shard = _NgramTasks(**asdict(model)).build_vocabulary
        word_stats = keep_temp(
            per_shard(
                words, model.shards, build_shard, keep_temp, _COUNTED_MESSAGE_SCHEMA
            )
        )
        replies = word_stats.filter("shard IS NOT NULL")
        encoded_blocks = keep(
            map_blocks(
                blocks, replies, partial(_attach_vocabulary_arrays, 2), BLOCK_SCHEMA
            )
        )
        return encoded_blocks, replace(
            model, distinct_tokens=total(word_stats, "n_distinct")
        )


def _create_folder(spark: SparkSession, path: str | None) -> Folder:
    if path is None:
        folder = shared_root(spark).write_new("ngram-model", Folder.make)
        folder.remove_at_exit()
        return folder
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    return Folder(spark, path).make()


class _NgramTasks(NgramModel):
    """Executor-side training and scoring. A word's id is ``rank * shards + shard + 1``, using its
    frequency rank within its shard, so frequent words get small ids without a global sort.
    """

    def build_vocabulary(self, shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        """Count and write a shard's words, and send their ids and counts back to the blocks."""
        incoming = ShardMessages(shard, rows)
        hashes, counts, positions = incoming.reduced(np.add)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        arrays = {
            "hashes": hashes,
            "ranks": ranks.astype(np.int32),
            "counts": -np.sort(-counts),
        }
        write_arrays(self._file("words", shard), arrays)
        yield incoming.replies(self._ids(ranks[positions], shard), counts[positions])
        yield {"n_distinct": [len(hashes)]}

    def count(self, row: Record) -> Iterator[Columns]:
        """Route a block's distinct n-grams and their counts to the trie shards."""
        _, sizes, tokens, ids, word_counts = unpack(row["payload"])
        shard_ids, ngrams, unique_idx, inverse = self._distinct_ngrams(
            ids[tokens], sizes
        )
        counts = np.bincount(inverse)
        context_counts = word_counts[tokens[unique_idx - 1]]
        yield messages(
            row["block"], self.shards, shard_ids, *ngrams, counts, context_counts
        )

    def build_trie(self, shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        """Write a trie, and send distinct follower and predecessor counts to the vocabulary."""
        parts = [[np.zeros(0, np.int64)] * (self.order + 2)]
        num_buffered = 0
        for row in rows:
            deltas, *other_columns = unpack(row["payload"])
            parts.append([np.cumsum(deltas), *other_columns])
            num_buffered += len(deltas)
            if num_buffered > _MERGE_NGRAMS:
                parts = [_merge_ngram_counts(parts)]
                num_buffered = 0
        *ngrams, counts, context_counts = _merge_ngram_counts(parts)
        frequent = self._frequent
        pair_counts = np.zeros_like(counts)
        frequent_rows, pair_idx = frequent.find(pair_hash(*ngrams[:2]))
        pair_counts[frequent_rows] = frequent.counts[pair_idx]
        levels = build_levels(
            ngrams, counts, context_counts, pair_counts, self.discount
        )
        write_arrays(self._file("trie", shard), levels)

        # A frequent bigram spans many tries, so only the shard it hashes to reports it.
        is_pair_start = is_run_start(*ngrams[:2]) & (pair_counts == 0)
        is_owned = assign_shards(frequent.keys, self.shards) == shard
        first_ids = np.append(ngrams[0][is_pair_start], frequent.firsts[is_owned])
        second_ids = np.append(ngrams[1][is_pair_start], frequent.seconds[is_owned])
        yield self._neighbour_counts(shard, first_ids, second_ids)
        yield {"n_distinct": [len(first_ids)]}
        if self.frequent_pairs:
            is_follower = (is_run_start(*ngrams[:3]) & (ngrams[2] != NO_WORD))[
                frequent_rows
            ]
            follower_counts = np.bincount(
                pair_idx[is_follower], minlength=len(is_owned)
            )
            pairs = np.flatnonzero(is_owned | (follower_counts > 0))
            yield {"pair": pairs, "followers": follower_counts[pairs]}

    def _neighbour_counts(
        self, trie_shard: int, first_ids: np.ndarray, second_ids: np.ndarray
    ) -> Columns:
        ranks, shard_ids = np.divmod(
            np.concatenate([first_ids, second_ids]) - 1, self.shards
        )
        unique_idx, inverse = factorize_rows(shard_ids, ranks)
        followers, predecessors = (
            np.bincount(half, minlength=len(unique_idx))
            for half in np.split(inverse, 2)
        )
        return messages(
            trie_shard,
            self.shards,
            shard_ids[unique_idx],
            ranks[unique_idx],
            followers,
            predecessors,
        )

    def build_unigrams(self, shard: int, rows: Iterator[Record]) -> list[Columns]:
        """Write each word's continuation probability and backoff weight."""
        counts = map_arrays(self._file("words", shard))["counts"]
        followers, predecessors = neighbour_counts = np.zeros(
            (2, len(counts)), np.int64
        )
        for row in rows:
            deltas, *partial_counts = unpack(row["payload"])
            for totals, increments in zip(neighbour_counts, partial_counts):
                np.add.at(totals, np.cumsum(deltas), increments)
        continuation_probs = self._add_half(predecessors, self.distinct_pairs)
        backoffs = self.discount * followers / counts
        arrays = {
            "shares": quantise(continuation_probs),
            "backoffs": quantise(backoffs),
        }
        write_arrays(self._file("unigrams", shard), arrays)
        return []

    def find_words(self, shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        """Look up each requested word's id, count, and quantised probability and backoff weight."""
        words, unigrams = (
            map_arrays(self._file(kind, shard)) for kind in ("words", "unigrams")
        )
        oov_defaults = (
            NO_WORD,
            0,
            quantise(self._add_half(np.zeros(1), self.distinct_pairs))[0],
            0,
        )
        for batch in batch_by_bytes(rows, _BUNDLE_BYTES):
            incoming = ShardMessages(shard, batch)
            positions = np.searchsorted(words["hashes"], incoming.keys)
            known_idx = np.flatnonzero(positions < len(words["hashes"]))
            known_idx = known_idx[
                words["hashes"][positions[known_idx]] == incoming.keys[known_idx]
            ]
            ranks = words["ranks"][positions[known_idx]].astype(np.int64)
            word_stats = np.tile(
                np.array(oov_defaults, np.int64)[:, None], len(positions)
            )
            stats_by_rank = words["counts"], unigrams["shares"], unigrams["backoffs"]
            word_stats[:, known_idx] = [
                self._ids(ranks, shard),
                *(array[ranks] for array in stats_by_rank),
            ]
            yield incoming.replies(*word_stats)

    def request(self, row: Record) -> Iterator[Columns]:
        """Route lookup requests for a block's distinct n-grams to the trie shards."""
        _, sizes, tokens, ids, *_ = unpack(row["payload"])
        shard_ids, ngrams, _, _ = self._distinct_ngrams(ids[tokens], sizes)
        yield messages(row["block"], self.shards, shard_ids, *ngrams)

    def find_ngrams(self, shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        """Look up requested n-grams in the memory-mapped trie, in batches sorted in trie order."""
        trie = NgramTrie(map_arrays(self._file("trie", shard)), self.order)
        frequent = self._frequent
        follower_counts = np.array(self.frequent_followers)
        prob_codes = quantise((frequent.counts - self.discount) / frequent.first_counts)
        backoff_codes = compute_backoff_codes(
            follower_counts, frequent.counts, self.discount
        )
        for batch in batch_by_bytes(rows, _BUNDLE_BYTES):
            incoming = ShardMessages(shard, batch)
            ngrams = [incoming.keys, *incoming.values]
            unique_idx, inverse = factorize_rows(*ngrams)
            ngrams = [column[unique_idx] for column in ngrams]
            codes = trie.look_up(ngrams)
            frequent_rows, pair_idx = frequent.find(pair_hash(*ngrams[:2]))
            for trie_codes, frequent_codes in zip(codes, (prob_codes, backoff_codes)):
                trie_codes[frequent_rows] = frequent_codes[pair_idx]
            yield incoming.replies(*(trie_codes[inverse] for trie_codes in codes))

    def score(
        self, block_id: int, payload: bytes, replies: list[bytes]
    ) -> Iterator[Columns]:
        """Score documents, interpolating token probabilities from shortest to longest context."""
        doc_ids, sizes, tokens, ids, counts, unigram_codes, unigram_backoffs = unpack(
            payload
        )
        inverse = self._distinct_ngrams(ids[tokens], sizes)[3]
        codes = [unigram_backoffs[np.roll(tokens, 1)]]
        codes += (
            trie_codes[inverse]
            for trie_codes in unpack_and_concat(replies, 2 * self.order - 3)
        )
        probabilities = PROBABILITY_BY_CODE[unigram_codes[tokens]]
        positions = concat_ranges(0, sizes)
        for offset, (backoff_codes, prob_codes) in enumerate(
            zip(codes[::2], codes[1::2])
        ):
            token_idx = np.flatnonzero(positions >= offset)
            probabilities[token_idx] *= PROBABILITY_BY_CODE[
                backoff_codes[token_idx - offset]
            ]
            probabilities[token_idx] += PROBABILITY_BY_CODE[
                prob_codes[token_idx - offset]
            ]
        base_log_probs = np.log10(self._add_half(counts, self.tokens))
        starts = sizes_to_offsets(sizes)[:-1]
        yield {
            "doc_id": doc_ids,
            "n_tokens": sizes,
            "n_known": np.add.reduceat(np.sign(counts)[tokens], starts),
            "train_tokens": np.full(len(sizes), self.tokens),
            "base_score": np.add.reduceat(base_log_probs[tokens], starts),
            "score": np.add.reduceat(np.log10(np.minimum(probabilities, 1)), starts),
        }

    def _distinct_ngrams(self, ids: np.ndarray, sizes: np.ndarray) -> tuple:
        """Deduplicate the n-grams that start one position before each token. Return their shard ids
        (ascending), their columns, the index of one occurrence of each, and the inverse indices.
        """
        remaining = np.repeat(sizes, sizes) - concat_ranges(0, sizes)
        ngrams = [
            np.where(remaining > offset, np.roll(ids, -offset), NO_WORD)
            for offset in range(-1, self.order - 1)
        ]
        keys = pair_hash(*ngrams[:2])
        if self.frequent_pairs:
            frequent_rows = self._frequent.find(keys)[0]
            keys[frequent_rows] = pair_hash(
                keys[frequent_rows], ngrams[2][frequent_rows]
            )
        shard_ids = assign_shards(keys, self.shards)
        unique_idx, inverse = factorize_rows(shard_ids, *ngrams)
        return (
            shard_ids[unique_idx],
            [column[unique_idx] for column in ngrams],
            unique_idx,
            inverse,
        )

    @property
    def _frequent(self) -> FrequentPairs:
        return FrequentPairs(self.frequent_pairs)

    def _add_half(self, counts: np.ndarray, total_count: int) -> np.ndarray:
        return (counts + 0.5) / (total_count + 0.5 * (self.distinct_tokens + 1))

    def _ids(self, ranks: np.ndarray, shard: int) -> np.ndarray:
        return ranks * self.shards + shard + 1

    def _file(self, kind: str, shard: int) -> str:
        return f"{self.path}/{kind}-{shard}.arrow"


def _build_token_blocks(docs: DataFrame) -> DataFrame:
    """Build blocks whose tokens index into a per-block vocabulary, with the end token at index 0.

    The vocabulary is a separate column, so it does not have to be shuffled with the tokens.
    """

    def encode_tokens(block: WordBlock) -> np.ndarray:
        return np.insert(block.words + 1, sizes_to_offsets(block.word_counts)[1:], 0)

    def pack_vocabulary(block: WordBlock) -> bytes:
        return pack_arrays(
            delta_encode(np.insert(block.vocabulary, 0, _END_HASH)),
            np.bincount(encode_tokens(block)),
        )

    def pack_documents(block: WordBlock) -> bytes:
        return pack_arrays(block.doc_ids, block.word_counts + 1, encode_tokens(block))

    return build_word_blocks(docs, payload=pack_documents, vocabulary=pack_vocabulary)


def _route_words_to_shards(blocks: DataFrame, shards: int) -> DataFrame:
    def unpack_word_counts(vocabulary: bytes) -> KeyedValues:
        deltas, counts = unpack(vocabulary)
        return np.cumsum(deltas), counts

    return route_keys_to_shards(blocks, shards, unpack_word_counts, "vocabulary")


def _attach_vocabulary_arrays(
    n: int, block_id: int, payload: bytes, replies: list[bytes]
) -> Iterator[Columns]:
    """Append the ``n`` per-word arrays returned by the vocabulary shards to a block's payload."""
    yield {
        "block": [block_id],
        "payload": [pack_arrays(*unpack(payload), *unpack_and_concat(replies, n))],
    }


def _extract_word_pairs(payload: bytes) -> list[np.ndarray]:
    _, _, tokens, ids, counts = unpack(payload)
    prev_tokens = np.roll(tokens, 1)
    return [ids[prev_tokens], ids[tokens], counts[prev_tokens]]


def _merge_ngram_counts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum partial counts by n-gram, retaining each n-gram's first-word count. Clears ``parts``."""
    *ngrams, counts, context_counts = map(np.concatenate, zip(*parts))
    parts.clear()
    unique_idx, inverse = factorize_rows(*ngrams)
    totals = np.bincount(inverse, counts).astype(np.int64)
    return [
        *(column[unique_idx] for column in ngrams),
        totals,
        context_counts[unique_idx],
    ]
