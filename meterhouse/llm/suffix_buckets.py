"""Initial bucketing for the suffix sort, computed in a single scan of the texts.

A *window* is the first ``length`` bytes of a suffix. It is bucketed by its minimizer (the q-gram with
the lowest hash), so identical windows always share a bucket. Adjacent windows usually share a
minimizer too, and each such *run* is stored as one row:

- ``start`` and ``size``: the byte range covered by the run's windows;
- ``lead``: the offset of the minimizer within that range;
- ``echo``: in periodic text, the number of additional bytes covered by exact repeats of the run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from meterhouse.llm.batches import (
    flatten_bytes,
    find_run_offsets,
    mix64,
    text_chunk_slices,
)

RUN_SCHEMA = "bucket long, start int, size int, lead int, echo int"

_POSITION_BITS = 24
_WINDOWS_PER_CHUNK = 1 << 16


def gram_length(length: int) -> int:
    """Choose the q-gram length. Longer q-grams give fewer chance matches; shorter ones give longer runs."""
    return max(length // 3, 1)


def windows_per_run(length: int) -> int:
    """Return the average number of windows per run in non-periodic text."""
    return (length - gram_length(length)) // 2 + 1


def find_runs(length: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the runs for a batch of ``row_key`` and ``bytes``. Every window belongs to exactly one run."""
    for chunk in text_chunk_slices(batch["bytes"], _WINDOWS_PER_CHUNK):
        data, text_offsets = flatten_bytes(batch["bytes"][chunk])
        for offset in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
            text_idx, runs = _compute_runs(
                data[offset : offset + _WINDOWS_PER_CHUNK + length - 1],
                text_offsets - offset,
                length,
            )
            yield pa.record_batch(
                {"row_key": batch["row_key"].take(text_idx + chunk.start), **runs}
            )


def _compute_runs(
    data: np.ndarray, text_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    gram_size = gram_length(length)
    hashes = gram_hashes(data, gram_size)
    packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    min_keys = _sliding_reduce(packed_keys, length - gram_size + 1, np.minimum)
    minimizer_pos = (min_keys & (1 << _POSITION_BITS) - 1).view(np.int64)
    for boundary in text_offsets[1:-1].tolist():
        minimizer_pos[max(boundary - length + 1, 0) : boundary] = -1

    run_offsets = find_run_offsets(minimizer_pos)
    is_within_text = minimizer_pos[run_offsets[:-1]] >= 0
    starts = run_offsets[:-1][is_within_text]
    ends = run_offsets[1:][is_within_text] + length - 1
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    is_new = ~_flag_consecutive_duplicates(
        data.tobytes(), text_idx, starts, ends, hashes[minimizer_pos[starts]]
    )
    repeat_ends = ends[np.roll(is_new, -1)]
    text_idx = text_idx[is_new]
    starts = starts[is_new]
    ends = ends[is_new]
    return text_idx, {
        "bucket": hashes[minimizer_pos[starts]].view(np.int64),
        "start": (starts - text_offsets[text_idx]).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
        "lead": (minimizer_pos[starts] - starts).astype(np.int32),
        "echo": (repeat_ends - ends).astype(np.int32),
    }


def _flag_consecutive_duplicates(
    data: bytes,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
) -> np.ndarray:
    """Flag runs whose bytes match the immediately preceding run in the same text."""
    is_duplicate = np.zeros(len(starts), bool)
    candidates = np.flatnonzero(
        (buckets[1:] == buckets[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    start, end = starts.tolist(), ends.tolist()
    is_duplicate[candidates + 1] = [
        data[start[run] : end[run]] == data[start[run + 1] : end[run + 1]]
        for run in candidates.tolist()
    ]
    return is_duplicate


def gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the ``gram_size`` bytes starting at each position. Collisions only increase bucket size."""
    multipliers = iter(mix64(np.arange(1, _POSITION_BITS + 2, dtype=np.uint64)) | 3)
    return _sliding_reduce(
        data * next(multipliers),
        gram_size,
        lambda left, right: left * next(multipliers) + right,
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
