"""Suffix sorting within a single task using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterhouse.llm.batches import sliding_uint64, chunk_slices, find_run_offsets
from meterhouse.llm.suffix_buckets import gram_hashes

_GRAM_LENGTH = 8
_SWEEPS = 12
_COMPARE_CHUNK_SIZE = 1 << 19


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions in ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are initially bucketed by their first eight bytes, and each has a pointer to its bucket.
    A bucket with an n-byte common prefix is sorted by the pointers n bytes ahead, and its sub-buckets
    are refined the same way. Pointers are updated in place, so a bucket that points into refined
    buckets inherits their depth, and later buckets finish in one or two steps.
    """
    grams = sliding_uint64(data, ">").astype(np.uint64)
    order = np.argsort(grams)
    offsets = find_run_offsets(grams[order])
    sizes = np.diff(offsets)

    # A pointer is the bucket's first slot in ``order`` plus one. Positions past the end use a sorted sentinel bucket, 0.
    pointers = np.zeros(len(data) + depth, np.int64)
    pointers[order] = np.repeat(offsets[:-1] + 1, sizes)
    prefix_lengths = np.full(len(data) + depth, depth, np.int32)
    prefix_lengths[: len(data)] = _GRAM_LENGTH
    pointer_bits = len(data).bit_length()

    def refine(slots: np.ndarray) -> np.ndarray:
        """Split the buckets occupying ``slots`` and return the slots that need further refinement."""
        suffixes = order[slots]
        sorted_depths = prefix_lengths[suffixes]
        lookahead = suffixes + sorted_depths
        keys = pointers[suffixes] << pointer_bits | pointers[lookahead]
        key_order = _argsort_keys(keys, 2 * pointer_bits)
        suffixes = suffixes[key_order]
        sorted_depths = np.minimum(sorted_depths + prefix_lengths[lookahead], depth)[
            key_order
        ]
        sub_bucket_offsets = find_run_offsets(keys[key_order])
        sub_bucket_sizes = np.diff(sub_bucket_offsets)
        order[slots] = suffixes
        pointers[suffixes] = np.repeat(
            slots[sub_bucket_offsets[:-1]] + 1, sub_bucket_sizes
        )
        prefix_lengths[suffixes] = sorted_depths
        return slots[
            np.repeat(sub_bucket_sizes > 1, sub_bucket_sizes) & (sorted_depths < depth)
        ]

    for buckets in (
        chunk_slices(sizes, len(data) // _SWEEPS) if depth > _GRAM_LENGTH else ()
    ):
        slots = offsets[buckets.start] + np.flatnonzero(
            np.repeat(sizes[buckets] > 1, sizes[buckets])
        )
        while len(slots):
            slots = refine(slots)
    return order


def _argsort_keys(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Argsort ``keys``. When key and index fit in one integer, sorting them packed is twice as fast as ``argsort``."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """Flag the start of every substring of ``length`` bytes that occurs more than once.

    ``offsets`` splits ``data`` into segments, and ``copies`` gives each segment's occurrence count.
    Substrings never cross segment boundaries, and every segment must be at least ``length`` bytes long.
    """
    sizes = np.diff(offsets)
    window_counts = sizes - length + 1
    is_start = np.repeat(
        np.tile([True, False], len(sizes)),
        np.c_[window_counts, sizes - window_counts].ravel(),
    )
    is_repeated = is_start & np.repeat(copies > 1, sizes)

    positions_to_sort = np.flatnonzero(
        np.repeat(_flag_segments_to_sort(data, is_start, window_counts, length), sizes)
    )
    if len(positions_to_sort):
        order = positions_to_sort[suffix_array(data[positions_to_sort], length)]
        starts = order[is_start[order]]
        duplicate_idx = _find_adjacent_duplicates(
            sliding_window_view(data, length), starts
        )
        is_repeated[starts[duplicate_idx]] = is_repeated[starts[duplicate_idx + 1]] = (
            True
        )
    return is_repeated


def _flag_segments_to_sort(
    data: np.ndarray, is_start: np.ndarray, window_counts: np.ndarray, length: int
) -> np.ndarray:
    """Flag segments that need sorting: those with a window whose full-length hash shares a bucket with another's."""
    buckets = gram_hashes(data, length)[is_start[: len(data) - length + 1]]
    segment_bits = len(window_counts).bit_length()
    segment_idx = np.repeat(
        np.arange(len(window_counts), dtype=np.uint64), window_counts
    )
    packed_keys = np.sort(buckets >> segment_bits << segment_bits | segment_idx)
    colliding_idx = np.flatnonzero(
        packed_keys[1:] >> segment_bits == packed_keys[:-1] >> segment_bits
    )
    needs_sort = np.zeros(len(window_counts), bool)
    needs_sort[
        packed_keys[np.r_[colliding_idx, colliding_idx + 1]] & (1 << segment_bits) - 1
    ] = True
    return needs_sort


def _find_adjacent_duplicates(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the indices in ``starts`` whose window has the same bytes as the next one."""
    step = max(_COMPARE_CHUNK_SIZE // windows.shape[1], 1)
    chunks = (
        windows[starts[offset : offset + step + 1]]
        for offset in range(0, len(starts), step)
    )
    return np.flatnonzero(
        np.concatenate([(chunk[1:] == chunk[:-1]).all(axis=1) for chunk in chunks])
    )
