"""Tests that sequence packing round-trips the tokenizer's output exactly."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftloom.llm import queries
from shiftloom.llm.packing import PackingConfig, Piece, pack_best_fit, pack_sequences
from shiftloom.llm.token_ids import Encoder
from tests.llm.support import TextGenerator, make_edge_case_rows, drop_null_ids

FRAGMENTS = [*" \n\t\ra1.'é\u00a0\u2003\u0085日\x00\x1c"]
FRAGMENTS += ["  ", "\n\n", "'s", " the", "<|endoftext|>"]


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
        )
    )
    def assert_encodings_match(texts):
        ids, token_counts = encoder.encode([text.encode() for text in texts])
        expected = [ids_of(tokenizer, text) for text in texts]
        assert (ids.tolist(), token_counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_best_fit_closes_fullest_window():
    pieces = [Piece(0, 0, length, length, b"") for length in (6, 7, 2, 5, 10, 4)]
    windows = [
        ([p.length for p in w.pieces], w.open)
        for w in pack_best_fit(pieces, 10, max_open=2)
    ]
    assert windows == [([7, 2], False), ([10], False), ([6, 4], False), ([5], True)]


def test_packs_every_document_exactly_once(documents):
    generator = TextGenerator(11)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        *enumerate(generator.prose(n % 40) for n in range(300)),
        (300, " a" * 127),
        *make_edge_case_rows(),
    ]
    config = PackingConfig(
        sequence_tokens=64, end_id=7, open_windows=8, merged_windows=16
    )
    sequences = pack_sequences(documents(rows), tokenizer_path(), config).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)

    actual = []
    for row in sequences:
        ids, offset = np.frombuffer(row.tokens, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == offset
            offset += piece.length
            actual.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.doc_tokens,
                    ids[piece.offset : offset],
                )
            )
        assert offset == row.n_tokens == len(ids) <= 64
    tokenized_docs = [
        (doc_id, [*ids_of(tokenizer, text), 7]) for doc_id, text in drop_null_ids(rows)
    ]
    assert sorted(actual) == sorted(
        (doc_id, i, len(ids), ids[i : i + 64])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 64)
    )


def test_packs_sample_data_with_under_two_percent_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = queries.read_table(spark, sample_dir).collect()
    tokens_by_doc = {
        row.doc_id: np.array([*ids_of(tokenizer, row.text), 0], "<u4") for row in docs
    }
    sequence_lengths = defaultdict(int)
    for row in queries.sequence_packing(spark, sample_dir).collect():
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start :][: row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
    assert sum(sequence_lengths.values()) == sum(map(len, tokens_by_doc.values()))
    assert sum(sequence_lengths.values()) / (1024 * len(sequence_lengths)) > 0.98


def test_handles_empty_input(documents):
    assert pack_sequences(documents([]), tokenizer_path()).count() == 0
