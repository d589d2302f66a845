"""Tests comparing the sharded trie n-gram model with a dictionary-based reference model."""

import math
from collections import Counter

import numpy as np
import pytest

from shiftloom.llm import blocks, queries
from shiftloom.llm.language_model import (
    load_ngram_model,
    score_texts,
    train_ngram_model,
)
from shiftloom.llm.ngram_trie import PROBABILITY_BY_CODE, quantise
from tests.llm.support import (
    TextGenerator,
    make_edge_case_rows,
    drop_null_ids,
    words_of,
)

BOUNDARY_TOKEN = None


def rounded(probability):
    return PROBABILITY_BY_CODE[quantise(np.array([probability]))[0]]


class ReferenceModel:
    def __init__(self, texts, order, discount=0.9):
        self.order = order
        self.discount = discount
        self.counts = Counter()
        for text in texts:
            tokens = (BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN)
            for size in range(1, order + 1):
                self.counts.update(
                    zip(*(tokens[(size == 1) + i :] for i in range(size)))
                )
        higher_order_ngrams = [ngram for ngram in self.counts if len(ngram) > 1]
        self.followers = Counter(ngram[:-1] for ngram in higher_order_ngrams)
        self.leaders = Counter(
            ngram[1] for ngram in higher_order_ngrams if len(ngram) == 2
        )
        self.pairs = self.leaders.total()
        self.distinct = len(self.counts) - len(higher_order_ngrams)
        self.tokens = sum(n for ngram, n in self.counts.items() if len(ngram) == 1)

    def probability(self, history, token, round_fn=float):
        result = round_fn(
            (self.leaders[token] + 0.5) / (self.pairs + 0.5 * (self.distinct + 1))
        )
        for size in range(1, min(self.order - 1, len(history)) + 1):
            context = history[-size:]
            if context_count := self.counts[context]:
                result *= round_fn(
                    self.discount * self.followers[context] / context_count
                )
                if ngram_count := self.counts[(*context, token)]:
                    result += round_fn((ngram_count - self.discount) / context_count)
        return min(result, 1)

    def row(self, doc_id, text):
        tokens = (BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN)
        counts = [self.counts[(token,)] for token in tokens[1:]]
        smoothed_total = self.tokens + 0.5 * (self.distinct + 1)
        score = sum(
            math.log10(
                self.probability(tokens[max(0, i - self.order) : i], tokens[i], rounded)
            )
            for i in range(1, len(tokens))
        )
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        return (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            self.tokens,
            base_score,
            score,
        )


@pytest.mark.parametrize("order, fan_out", [(2, 512), (3, 512), (3, 2), (4, 3)])
def test_scores_match_reference_model(
    spark, documents, monkeypatch, tmp_path, order, fan_out
):
    monkeypatch.setattr(blocks, "_FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "_SHARD_KEYS", range(100, 9000))
    generator = TextGenerator(order, vocabulary=60)
    train_rows = [
        *enumerate(generator.prose(size) for size in range(80)),
        *make_edge_case_rows(),
    ]
    train_rows.insert(0, (100, " of the ".join(TextGenerator(1).words(3000))))
    eval_rows = [
        *train_rows[:20],
        *make_edge_case_rows()[:8],
        (500, generator.prose(400)),
        (501, "of the unseen"),
    ]
    train_ngram_model(documents(train_rows), order, path=str(tmp_path / "model"))
    model = load_ngram_model(spark, str(tmp_path / "model"))
    assert model.shards > 3 and (order == 2 or model.frequent_pairs)

    reference = ReferenceModel([text for _, text in drop_null_ids(train_rows)], order)
    expected = sorted(reference.row(*row) for row in eval_rows)
    np.testing.assert_allclose(
        sorted(score_texts(documents(eval_rows), model).collect()), expected
    )


def test_probabilities_sum_to_one_before_and_after_quantisation():
    reference = ReferenceModel([TextGenerator(0, vocabulary=40).prose(500)], order=3)
    tokens = [*(ngram[0] for ngram in reference.counts if len(ngram) == 1), "unseen"]
    for history in [
        (BOUNDARY_TOKEN,),
        *[ngram for ngram in reference.followers if len(ngram) == 2][:20],
    ]:
        assert sum(reference.probability(history, t) for t in tokens) == pytest.approx(
            1
        )
        assert sum(
            reference.probability(history, t, rounded) for t in tokens
        ) == pytest.approx(1, 0.04)


def test_handles_empty_model_and_empty_input(documents):
    model = train_ngram_model(documents([]))
    assert score_texts(documents([]), model).count() == 0
    assert score_texts(documents([(1, "two words")]), model).first() == (
        1,
        3,
        0,
        0,
        0,
        0,
    )


def test_model_path_is_fully_qualified_uri(spark, documents, tmp_path):
    docs_df = documents([(1, "two words")])
    path = tmp_path / "modèle 1"
    model = train_ngram_model(docs_df, path=str(path))
    assert (
        model.path.startswith("file:")
        and load_ngram_model(spark, str(path)).path == model.path
    )
    assert list(path.glob("trie-*.arrow"))
    assert score_texts(docs_df, model).first().n_known == 3


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert set(scores.train_tokens) == {training.n_tokens.sum()}
    assert held_out.score.sum() > held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.8
