"""Tests for importance resampling: held-out accuracy and Gumbel top-k sampling."""

import numpy as np
import pytest

from shiftloom.llm import importance, tables
from shiftloom.llm.importance import ResamplingConfig, draw_sample, hash_ngrams
from shiftloom.llm.queries import read_table
from tests.llm.support import (
    TextGenerator,
    make_edge_case_rows,
    to_sorted_tuples,
    drop_null_ids,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def mixed():
    """Return synthetic document rows in which every fifth text is low quality."""
    generator = TextGenerator(5, vocabulary=200)
    return [
        (n, (" " if n % 5 else " ### ").join(generator.words(80))) for n in range(400)
    ]


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    sample = draw_sample(
        read_table(spark, sample_dir), labels_df.where("doc_id % 2 = 0")
    )
    held_out = (
        sample.decisions().join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    )
    assert held_out[held_out.quality == 1].keep.mean() >= 0.98
    assert held_out[held_out.quality == 0].keep.mean() <= 0.1


def test_sample_selects_top_k_by_gumbel_key(spark, documents, mixed):
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 > 0)) for n in range(200)], LABELS_SCHEMA
    )
    docs_df = documents(mixed)
    for size in (0, 1, 137, 1000):
        sample = draw_sample(docs_df, labels_df, ResamplingConfig(sample_size=size))
        rows = sorted(sample.decisions().collect(), key=lambda row: -row.gumbel_key)
        assert [row.keep for row in rows] == [rank < size for rank in range(400)]
        expected_df = docs_df.where(
            docs_df.doc_id.isin([row.doc_id for row in rows[:size]])
        )
        assert to_sorted_tuples(sample.filter(docs_df)) == to_sorted_tuples(expected_df)
    noise = [row.gumbel_key - row.log_weight for row in rows]
    assert (np.mean(noise), np.std(noise)) == pytest.approx((0.577, 1.283), abs=0.2)


def test_handles_edge_case_rows_and_labels(spark, documents, mixed):
    labels = [(n, int(n % 5 > 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (7777, 0),
    ]
    rows = [*mixed, *make_edge_case_rows()]
    decisions = (
        draw_sample(documents(rows), spark.createDataFrame(labels, LABELS_SCHEMA))
        .decisions()
        .collect()
    )
    assert sorted(row.doc_id for row in decisions) == sorted(
        row[0] for row in drop_null_ids(rows)
    )
    by_id = {row.doc_id: row for row in decisions}
    assert [by_id[n].keep for n in range(400)] == [n % 5 > 0 for n in range(400)]
    assert {(by_id[n].log_weight, by_id[n].keep) for n in (9000, 9001, 9002)} == {
        (None, False)
    }


@pytest.mark.parametrize("known", [[], [(9003, 1)], [(9003, 0)]])
def test_keeps_all_non_blank_texts_when_a_label_class_is_missing(
    spark, documents, known
):
    docs_df = documents(make_edge_case_rows())
    sampled_df = draw_sample(
        docs_df, spark.createDataFrame(known, LABELS_SCHEMA)
    ).filter(docs_df)
    expected = [row for row in drop_null_ids(make_edge_case_rows()) if words_of(row[1])]
    assert to_sorted_tuples(sampled_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_arrow_batches_respect_byte_limit(spark, documents, mixed, monkeypatch):
    def enforce_batch_limit(batches):
        for batch in batches:
            if batch.nbytes > 8000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    monkeypatch.setitem(
        tables._STEP_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch", "4000"
    )
    monkeypatch.setattr(importance, "text_batches", enforce_batch_limit)
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 > 0)) for n in range(200)], LABELS_SCHEMA
    )
    docs_df = documents([*mixed, (301, mixed[0][1]), (302, None)])
    sampled_df = draw_sample(docs_df, labels_df).filter(docs_df)
    assert to_sorted_tuples(sampled_df.select("doc_id", "text")) == to_sorted_tuples(
        row for row in mixed if row[0] % 5
    )


def test_ngrams_do_not_cross_document_boundaries():
    batch_features, _ = hash_ngrams([b"a b", b"", b"c, d"], 1000)
    per_doc_features = [hash_ngrams([text], 1000)[0] for text in (b"A  b", b"c , d")]
    assert batch_features.tolist() == np.hstack(per_doc_features).tolist()
