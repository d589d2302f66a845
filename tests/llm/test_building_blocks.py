"""Tests for array helpers, word tokenization, Elias-Fano coding and connected components."""

import random
from collections import Counter
from contextlib import closing
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftloom.llm import arrays, blocks, elias_fano
from shiftloom.llm.components import find_bucket_components, connected_components
from shiftloom.llm.tables import split_for_broadcast, scratch, store
from shiftloom.llm.tasks import map_partitions
from shiftloom.llm.words import TokenizedTexts, text_batches
from tests.llm.support import TextGenerator, reference_components, words_of

hypothesis_settings = settings(deadline=None, database=None)
LONGS = st.integers(-(2**63), 2**63 - 1)


@hypothesis_settings
@given(st.lists(st.lists(LONGS | st.integers(0, 300)), max_size=4))
def test_pack_unpack_round_trip(lists):
    packed = arrays.pack_arrays(*(np.array(values, np.int64) for values in lists))
    assert [array.tolist() for array in arrays.unpack(packed)] == lists


@hypothesis_settings
@given(st.lists(st.tuples(*3 * [st.integers(0, 3) | st.integers(0, 2**40)])))
def test_factorize_rows_sorts_and_ranks_distinct_rows(rows):
    first_indices, ranks = arrays.factorize_rows(
        *np.array(rows, np.int64).reshape(-1, 3).T
    )
    assert [rows[i] for i in first_indices] == sorted(set(rows))
    assert [rows[i] for i in first_indices[ranks]] == rows


@hypothesis_settings
@given(st.lists(st.text("aAbé \n\t\x00\u00a0", max_size=200), max_size=5))
def test_tokenization_matches_reference_with_unique_hash_per_word(texts):
    tokenized = TokenizedTexts.of([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert tokenized.spellings(np.arange(len(tokenized.starts))).to_pylist() == expected
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@hypothesis_settings
@given(*2 * [st.lists(st.integers(0, 50) | st.integers(0, 2**50))])
def test_elias_fano_indexing_and_search_match_numpy(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert (
        encoded.successor(targets).tolist() == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_bits_per_value_stay_near_theoretical_bound():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 50_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 12.1


@pytest.mark.parametrize("fan_out", [512, 4])
def test_blocks_receive_global_counts_with_and_without_relays(
    documents, monkeypatch, fan_out
):
    small_limits = {
        "_BLOCK_BYTES": 3000,
        "_SHARD_KEYS": range(10, 200),
        "_RELAY_BYTES": 2000,
    }
    for name, value in (small_limits | {"_FAN_OUT": fan_out}).items():
        monkeypatch.setattr(blocks, name, value)

    def count_block_words(payload):
        block = blocks.WordBlock.read(payload)
        return block.vocabulary, np.bincount(block.words)

    def lookup_global_counts(_, payload, responses):
        block, (counts,) = blocks.WordBlock.read(payload), arrays.unpack_and_concat(
            responses, 1
        )
        yield {
            "id": block.doc_ids,
            "n": arrays.to_arrow_lists(counts[block.words], block.word_counts),
        }

    generator = TextGenerator()
    texts = [generator.words(size) for size in range(150)]
    with scratch() as materialize:
        blocks_df = materialize(
            blocks.build_word_blocks(documents(enumerate(map(" ".join, texts))))
        )
        responses = blocks.reduce_keys(
            blocks_df, count_block_words, np.add, materialize
        )
        actual = blocks.map_blocks(
            blocks_df, responses, lookup_global_counts, "id long, n array<long>"
        ).collect()
    counts = Counter(sum(texts, []))
    assert dict(actual) == {
        n: [counts[word] for word in words] for n, words in enumerate(texts)
    }


def _non_root_labels(components):
    return {
        node: component for node, component in components.items() if node != component
    }


@pytest.mark.parametrize("shape", ["path", "shuffled path", "random", "none"])
def test_connected_components_match_union_find(spark, shape):
    rng = random.Random(1)
    nodes = list(range(-20, 100))
    if shape == "shuffled path":
        rng.shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) if "path" in shape else []
    if shape == "random":
        edges = [tuple(rng.choices(nodes, k=2)) for _ in range(70)] * 2
    with scratch() as materialize:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), materialize
        ).collect()
    assert sorted(actual) == sorted(
        _non_root_labels(reference_components(nodes, edges)).items()
    )


def test_bucket_components_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(node, rng.randrange(4000), rng.sample(range(4), 2)) for node in range(700)]
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if abs(a[1] - b[1]) < 5 and {*a[2]} & {*b[2]}
    ]
    nodes_df = store(
        spark.createDataFrame(rows, "node long, content long, buckets array<long>")
    )
    with scratch() as materialize:
        actual = dict(
            find_bucket_components(
                nodes_df, lambda a, b: F.abs(a - b) < 5, materialize
            ).collect()
        )
    assert actual == _non_root_labels(reference_components(range(700), edges))


def test_pairs_sharing_multiple_buckets_are_compared_once(spark):
    def match_randomly(left, right):
        # Each comparison is an independent random draw, so the match count estimates how many ran.
        random_value = F.java_method(F.lit("java.lang.Math"), F.lit("random")).cast(
            "double"
        )
        return random_value < (left + right) / 200

    rows = [
        (node, 1, [100 * (node // 3) + n for n in range(100)]) for node in range(300)
    ]
    nodes_df = store(
        spark.createDataFrame(rows, "node long, content long, buckets array<long>")
    )
    with scratch() as materialize:
        assert (
            find_bucket_components(nodes_df, match_randomly, materialize).count() < 40
        )


def test_broadcast_chunks_respect_size_limit_and_cover_all_rows(spark):
    chunks = [
        [row.id for row in df.collect()]
        for df in split_for_broadcast(spark.range(12), "id", 20)
    ]
    assert sorted(sum(chunks, [])) == list(range(12))
    assert max(map(sum, chunks)) <= 20


def large_cells(spark):
    """Return a single-partition DataFrame holding 10 MB of large strings."""
    return spark.range(10, 60, 1, 1).selectExpr("repeat(string(id), 100000) AS text")


def test_store_limits_arrow_batch_size_for_large_values(spark):
    def get_batch_sizes(batches):
        return ({"cells": [len(batch)]} for batch in batches)

    batch_sizes = store(
        map_partitions(large_cells(spark), get_batch_sizes, "cells long")
    ).collect()
    assert sum(row.cells for row in batch_sizes) == 50
    assert max(row.cells for row in batch_sizes) <= 6


def test_large_values_are_written_in_small_parquet_pages(spark):
    jvm, original_conf = spark._jvm, spark.conf.getAll
    with scratch() as materialize:
        for df in (materialize(large_cells(spark)), store(large_cells(spark))):
            (path,) = map(jvm.org.apache.hadoop.fs.Path, df.inputFiles())
            reader = jvm.org.apache.parquet.hadoop.ParquetFileReader
            with closing(reader.open(spark._jsc.hadoopConfiguration(), path)) as file:
                stats = file.getRowGroups()[0].getColumns()[0].getEncodingStats()
            assert (
                stats.getNumDataPagesEncodedAs(
                    jvm.org.apache.parquet.column.Encoding.PLAIN
                )
                >= 8
            )
    assert spark.conf.getAll == original_conf


@hypothesis_settings
@given(st.lists(st.lists(st.binary(max_size=30), max_size=4), max_size=12))
def test_text_batches_fill_to_byte_limit_regardless_of_input_batching(input_batches):
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.binary())})
        for texts in input_batches
    )
    actual = [batch["text"].to_pylist() for batch in text_batches(batches, 20)]
    assert sum(actual, []) == sum(input_batches, [])
    assert all(len(texts) == 1 or len(b"".join(texts)) <= 20 for texts in actual)
    assert all(
        len(b"".join([*texts, next_texts[0]])) > 20
        for texts, next_texts in pairwise(actual)
    )


def test_text_batches_limit_row_count_for_empty_texts():
    batches = 10 * [pa.record_batch({"text": 4000 * [b""]})]
    assert list(map(len, text_batches(batches))) == 5 * [8000]
