"""Encode texts as token ids with a ``tokenizers`` vocabulary, caching each distinct word."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shiftloom.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    concat_ranges,
    slice_by_total_size,
)
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 8 << 20
_BYTES_PER_CALL = 1 << 12


class Encoder:
    """Caching encoder that produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges across the start of a whitespace run. Texts are split at
    those boundaries and each segment's token ids are cached, which is several times faster than
    encoding whole texts. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts. Invalid UTF-8 becomes U+FFFD."""
        decoded = [text.decode(errors="replace") for text in texts]
        if self._token_bytes is None:
            ids = [self._ids_of(text) for text in decoded]
            return np.fromiter(chain(*ids), TOKEN_DTYPE), np.array(
                list(map(len, ids)), np.int64
            )
        segments, segment_counts = _split_before_whitespace(
            [text.encode() for text in decoded]
        )
        cache_indices = self._positions(segments)
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - starts
        return self._ids[concat_ranges(starts, sizes)], list_sums(sizes, segment_counts)

    def _forget(self) -> None:
        self._parts = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, TOKEN_DTYPE), np.zeros(1, np.int64)

    def _positions(self, segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, encoding any cache misses first."""
        if self._parts.nbytes > _MAX_CACHE_BYTES + 8 * len(self._parts):
            self._forget()
        dict_encoded = segments.dictionary_encode()
        unique_segments = dict_encoded.dictionary
        batch_indices = (
            pc.index_in(self._parts, unique_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._parts) + np.arange(len(cache_misses))
        self._learn(unique_segments.take(cache_misses))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _learn(self, segments: pa.Array) -> None:
        """Encode and cache segments in concatenated runs, recovering boundaries from token byte lengths."""
        if not len(segments):
            return
        sizes = pc.binary_length(segments).to_numpy()
        offsets = sizes_to_offsets(sizes)
        data = segments.buffers()[2].to_pybytes()[: offsets[-1]]
        can_concat = _is_split_point(np.frombuffer(data, np.uint8), offsets[:-1])
        can_concat[
            [run.start for run in slice_by_total_size(sizes, _BYTES_PER_CALL)]
        ] = False
        split_points = [*offsets[:-1][~can_concat].tolist(), len(data)]
        encoded_runs = (
            self._ids_of(data[start:end].decode())
            for start, end in zip(split_points, split_points[1:])
        )
        ids = np.fromiter(chain.from_iterable(encoded_runs), TOKEN_DTYPE)
        ends = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._parts = pa.concat_arrays([self._parts, segments])

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all("!" <= char <= "~" for token in added_tokens for char in token.content)
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _split_before_whitespace(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable segments; return the segments and counts per text."""
    data = b"".join(texts)
    byte_values = np.frombuffer(data, np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    space_positions = np.flatnonzero(byte_values <= ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[_is_split_point(byte_values, space_positions)]] = (
        is_boundary[text_offsets]
    ) = True
    split_points = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(split_points) - 1, buffers)
    return segments, np.diff(np.searchsorted(split_points, text_offsets))


def _is_split_point(byte_values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check each position for a space or line feed following visible ASCII or U+00C0 to U+07FF."""
    current, previous, lead_byte = (
        byte_values[np.maximum(positions - lag, 0)] for lag in range(3)
    )
    follows_visible = (previous > 0x20) & (previous < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    return ((current == ord(" ")) | (current == ord("\n"))) & follows_visible
