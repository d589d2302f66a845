"""Select documents by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams (words and runs of symbols) and bigrams: a
target model on documents labelled as good, and a raw model on the whole corpus. A document's weight
is its likelihood ratio. Adding Gumbel noise to the log weights and taking the top ``k`` samples
``k`` documents without replacement, in proportion to their weights. Sampling shuffles no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.arrays import list_sums, sizes_to_offsets, pair_hash
from shiftloom.llm.tables import (
    drop_null_doc_ids,
    oversample_by_hash,
    scratch,
    repartition_if_small,
    store,
    select_texts,
    to_utf8_bytes,
)
from shiftloom.llm.tasks import Columns, map_partitions
from shiftloom.llm.words import ALPHANUMERIC_OR_SYMBOLS, TokenizedTexts, text_batches
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

# Log ratios and keys use fixed-point numbers so that they are deterministic across passes.
_RATIO_SCALE = 1 << 20
_KEY_SCALE = 1 << 32
_RADIX_BITS = 16

_PSEUDO_COUNT = 8


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for model fitting and sampling."""

    sample_size: int | None = None
    """The sample size ``k``. Defaults to the number of documents whose weight exceeds the
    threshold that best separates held-out positive and negative examples."""
    buckets: int = 1 << 14
    example_words: int = 256
    """The log weight of a longer text is normalized to this many words."""
    max_labels: int = 20_000
    """Maximum number of labelled documents to learn from, selected by a hash of their ids."""
    seed: int = 0


@dataclass(frozen=True)
class ImportanceSample:
    """The result of :func:`draw_sample`."""

    weights: DataFrame
    log_ratios: Broadcast[np.ndarray]
    least_key: int | None
    settings: ResamplingConfig

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``gumbel_key`` and a ``keep`` flag for each document."""
        key = _gumbel_key(F.col("log_weight"), self.settings.seed)
        return self.weights.withColumns(
            {"gumbel_key": key / _KEY_SCALE, "keep": self._drawn(key)}
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``.

        Weights are computed eagerly, because Arrow batches are only kept small in materialized steps.
        """
        key = _gumbel_key(
            _log_weight(self.log_ratios, self.settings), self.settings.seed
        )
        excluded = select_texts(docs).filter(~self._drawn(key))
        excluded = store(
            excluded.select("doc_id", F.xxhash64("text").alias("text_hash"))
        )
        join_condition = [
            docs["doc_id"] == excluded["doc_id"],
            F.xxhash64(to_utf8_bytes()) == excluded["text_hash"],
        ]
        return repartition_if_small(drop_null_doc_ids(docs)).join(
            excluded, join_condition, "left_anti"
        )

    def _drawn(self, key: Column) -> Column:
        return F.coalesce(key >= F.lit(self.least_key), F.lit(False))


def draw_sample(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> ImportanceSample:
    """Sample documents that resemble those whose ``quality`` in ``labels`` is 1 rather than 0.

    A text with no words has a null weight and is never sampled. Null labels are ignored, and
    conflicting labels resolve to the lowest. With no positive labels, all weights are equal. If
    either class is missing, every text with words is sampled by default. The noise is a hash of
    ``doc_id``, so duplicate rows tie; all rows tied with the ``k``-th are included.
    """
    doc_labels = labels.select(F.col("doc_id").cast("long"), "quality").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    sort_key = F.xxhash64("doc_id", F.lit("labels"), F.lit(settings.seed))
    doc_labels = oversample_by_hash(doc_labels, sort_key, settings.max_labels)
    doc_labels = store(
        doc_labels.orderBy(sort_key, "doc_id").limit(settings.max_labels)
    )

    texts = select_texts(docs)
    # Scores on training data are inflated, so hold out half the positives to tune the threshold.
    is_target = F.col("good") & (F.xxhash64("doc_id", F.lit("target")) < 0)
    target_ids = doc_labels.filter(is_target).toArrow()["doc_id"].to_numpy()
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        _fit_log_ratios(texts, target_ids, settings.buckets)
    )
    weights = store(
        texts.select("doc_id", _log_weight(log_ratios, settings).alias("log_weight"))
    )

    valid_weights = weights.dropna()
    sample_size = settings.sample_size
    if sample_size is None:
        held_out = F.broadcast(doc_labels.filter(~is_target))
        labelled = valid_weights.join(held_out, "doc_id").groupBy("doc_id", "good")
        threshold = _find_best_threshold(
            labelled.agg(F.min("log_weight").alias("log_weight")).toArrow()
        )
        sample_size = valid_weights.filter(F.col("log_weight") > threshold).count()
    keys = valid_weights.select(
        _gumbel_key(F.col("log_weight"), settings.seed).alias("key")
    )
    return ImportanceSample(
        weights, log_ratios, _find_kth_largest(keys, sample_size), settings
    )


def hash_ngrams(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each word, and each text's word count.

    Bigrams that repeat the two words just before them all share one bucket, whatever the words are.
    """
    words = TokenizedTexts.of(texts, ALPHANUMERIC_OR_SYMBOLS)
    hashes = words.hashes()
    text_starts = sizes_to_offsets(words.counts)[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    bigrams = pair_hash(lag(hashes), hashes)
    bigrams *= bigrams != lag(lag(bigrams))
    return np.stack([hashes, bigrams]) % buckets, words.counts


def _fit_log_ratios(
    texts: DataFrame, target_ids: np.ndarray, buckets: int
) -> np.ndarray:
    """Compute the target-to-raw log likelihood ratio of each bucket.

    Both models are smoothed as if trained on as much text as the target model. A feature missing
    from the target therefore has little effect if it is rare, and a large effect if it is common.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        raw, target = np.zeros((2, buckets), np.int64)
        for batch in text_batches(batches):
            features, word_counts = hash_ngrams(batch["text"].to_pylist(), buckets)
            is_target = np.repeat(
                np.isin(batch["doc_id"].to_numpy(), target_ids), word_counts
            )
            raw += np.bincount(features.ravel(), minlength=buckets)
            target += np.bincount(
                features.compress(is_target, axis=1).ravel(), minlength=buckets
            )
        bucket_ids = np.flatnonzero(raw)
        yield {
            "bucket": bucket_ids,
            "raw": raw[bucket_ids],
            "target": target[bucket_ids],
        }

    partial_counts = map_partitions(
        texts, count_features, "bucket long, raw long, target long"
    )
    # Outside a materialized step, a whole input split could reach Python as a single batch.
    with scratch() as materialize:
        bucket_ids, *sums = (
            materialize(partial_counts.groupBy("bucket").sum("raw", "target"))
            .toArrow()
            .columns
        )
    raw, target = counts = np.zeros((2, buckets))
    counts[:, bucket_ids.to_numpy()] = [column.to_numpy() for column in sums]
    expected = raw * target.sum() / max(raw.sum(), 1)
    ratios = (target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)
    return np.rint(np.log(ratios) * _RATIO_SCALE).astype(np.int64)


def _log_weight(
    log_ratios: Broadcast[np.ndarray], settings: ResamplingConfig
) -> Column:
    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        features, word_counts = hash_ngrams(batch["text"].to_pylist(), settings.buckets)
        sums = (
            list_sums(log_ratios.value[features].sum(axis=0), word_counts)
            / _RATIO_SCALE
        )
        return pa.array(
            sums / np.maximum(word_counts / settings.example_words, 1),
            mask=word_counts == 0,
        )

    def log_weight(texts):
        batches = text_batches([pa.record_batch({"text": texts})])
        return pa.chunked_array(
            map(score_batch, batches), pa.float64()
        ).combine_chunks()

    return F.arrow_udf(log_weight, "double")(to_utf8_bytes())


def _gumbel_key(log_weight: Column, seed: int) -> Column:
    bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), 12
    )
    uniform = (bits + 0.5) / (1 << 52)
    return F.floor((log_weight - F.log(-F.log(uniform))) * _KEY_SCALE)


def _find_best_threshold(labelled: pa.Table) -> float:
    """Return the log weight, midway between two examples, that minimizes misclassifications.

    Positives count twice, since each also represents one that was used to fit the target model.
    """
    weights, ranks = np.unique(labelled["log_weight"].to_numpy(), return_inverse=True)
    is_positive = labelled["good"].to_numpy()
    gains = np.bincount(ranks, np.where(is_positive, -2, 1)).cumsum()[:-1]
    if not is_positive.any() or gains.max(initial=0) <= 0:
        return float("-inf")
    return float(weights[gains.argmax() :][:2].mean())


def _find_kth_largest(keys: DataFrame, k: int) -> int | None:
    """Return the ``k``-th largest ``key``, or the smallest if there are fewer than ``k``.

    Returns None if ``k <= 0`` or there are no keys. Uses radix selection over three histograms to
    avoid a global sort.
    """
    prefix = None
    for shift in (2 * _RADIX_BITS, _RADIX_BITS, 0) if k > 0 else ():
        prefix_col = F.shiftright("key", shift)
        histogram = sorted(keys.groupBy(prefix_col).count().collect())
        if not histogram:
            return None
        while len(histogram) > 1 and histogram[-1][1] < k:
            k -= histogram.pop()[1]
        prefix = histogram[-1][0]
        keys = keys.filter(prefix_col == prefix)
    return prefix
