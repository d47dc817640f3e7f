"""Vectorized tokenization and feature hashing of Arrow text arrays into sparse rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.batches import (
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
)

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte <= 0x20
        else _WORD if byte >= 0x80 or chr(byte).isalnum() else _SYMBOL
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Lowercased words and symbol sequences from a batch of texts, in order of appearance."""

    text: np.ndarray
    hashes: np.ndarray
    first_bytes: np.ndarray

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and prefix hash of each token with at least ``length`` bytes.

        The prefix is the first ``length`` bytes (at most eight), which approximates a word stem.
        """
        token_idx = np.flatnonzero(self.first_bytes > _LOW_BYTE_MASKS[length - 1])
        return self.text[token_idx], mix64(
            self.first_bytes[token_idx] & _LOW_BYTE_MASKS[length]
        )


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` stores its sorted column indices and values from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        sizes = self.bounds[row_idx + 1] - self.bounds[row_idx]
        offsets = sizes_to_offsets(sizes)
        entry_idx = np.arange(offsets[-1]) + np.repeat(
            self.bounds[row_idx] - offsets[:-1], sizes
        )
        return SparseRows(offsets, self.columns[entry_idx], self.values[entry_idx])

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row, given one scalar or vector per stored value."""
        is_nonempty = np.diff(self.bounds) > 0
        totals = np.zeros((len(is_nonempty), *entries.shape[1:]), entries.dtype)
        totals[is_nonempty] = np.add.reduceat(entries, self.bounds[:-1][is_nonempty])
        return totals

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's scalar or vector once per stored value in that row."""
        return np.repeat(row_values, np.diff(self.bounds), axis=0)


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts, hashing each token's length and first and last eight bytes, which covers most words in full."""
    data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_kinds = np.frombuffer(bytearray(data).translate(_BYTE_KINDS), np.uint8)
    # In UTF-8, 0xC2 is the lead byte of two-byte Latin-1 symbols, and 0xE2 of three-byte punctuation and symbols.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        byte_kinds[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
            _SYMBOL
        )

    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_kinds[1:], byte_kinds[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    in_token = byte_kinds != _SPACE
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token) + 1

    sizes = ends - starts
    chunks = sliding_uint64(data, "<")
    first_bytes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hash_inputs = ~first_bytes
    long_token_idx = np.flatnonzero(sizes > 8)
    hash_inputs[long_token_idx] += mix64(
        chunks[ends[long_token_idx] - 8]
        + mix64(sizes[long_token_idx].astype(np.uint64))
    )
    return Tokens(
        offsets_to_row_indices(np.searchsorted(starts, text_offsets)),
        mix64(hash_inputs),
        first_bytes,
    )


def count_terms(
    num_texts: int, hash_bits: int, *terms: tuple[np.ndarray, np.ndarray]
) -> SparseRows:
    """Count term frequencies per text in ``2 ** hash_bits`` columns, given pairs of text indices and term hashes."""
    keys = np.concatenate(
        [
            text_idx << hash_bits | (hashes >> 64 - hash_bits).view(np.int64)
            for text_idx, hashes in terms
        ]
    )
    keys.sort()
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    row_offsets = np.searchsorted(keys, np.arange(num_texts + 1) << hash_bits)
    return SparseRows(
        row_offsets,
        (keys & (1 << hash_bits) - 1).astype(np.int32),
        np.diff(run_offsets).astype(np.float32),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
