"""Prefilter lattice cell entries that have no collisions before expanding them into rows.

A vector maps to about a hundred cells and is the only entry in nearly all of them. Each entry is therefore
shuffled as one packed integer: the high bits of its cell key, two flags, and the low bits of its node ID.
A row holds one batch's entries for a *shard* of the cells. To avoid skew, only a batch's first entry per cell
goes to that shard and the rest bypass the filter, so even a cell with a third of all vectors inflates no shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.batches import (
    unflatten_lists,
    flatten_lists,
    columns_to_numpy,
    offsets_to_row_indices,
    find_run_offsets,
)
from meterhouse.llm.steps import map_batches, map_groups

# Given a batch, yields per table: the table index, the node IDs, and each node's cell keys, home cell first.
KeysByTable = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray, np.ndarray]]]

_NODE_BITS = 16
_NODE_MASK = (1 << _NODE_BITS) - 1
_SHARED_CELL_FLAG = 1 << _NODE_BITS
_PROBE_FLAG = 2 << _NODE_BITS
_KEY_SHIFT = _NODE_BITS + 2


def prefilter_cell_entries(
    nodes: DataFrame,
    keys_by_table: KeysByTable,
    entries_per_table: int,
    shard_size: int = 1 << 20,
) -> DataFrame:
    """Return candidate entries as ``cell``, ``node``, ``table`` and ``is_home``. Node IDs must be non-negative.

    The result has every entry of each multi-node cell that is some node's home cell, plus a few false positives.
    """
    shards = max(math.ceil(entries_per_table / shard_size), 1)
    packed_df = map_batches(
        nodes,
        partial(_pack_entries, keys_by_table, shards),
        "shard long, table int, base long, entries array<long>",
    )
    return map_groups(
        packed_df,
        "shard",
        _filter_shards,
        "cell long, node long, table int, is_home boolean",
    )


def _pack_entries(
    keys_by_table: KeysByTable, shards: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Bit-pack entries and group them by shard. A negative ``shard`` is unique to one batch and bypasses the filter."""
    for table, nodes, keys in keys_by_table(batch):
        bases = nodes & ~_NODE_MASK
        flags = _PROBE_FLAG * (np.arange(keys.shape[1]) > 0)
        packed = (
            keys >> _KEY_SHIFT << _KEY_SHIFT | flags | (nodes & _NODE_MASK)[:, None]
        )
        for base in np.unique(bases):
            entries = np.sort(packed[bases == base], axis=None)
            cell_offsets = find_run_offsets(entries >> _KEY_SHIFT)
            cell_starts = cell_offsets[:-1]
            entries[cell_starts[np.diff(cell_offsets) > 1]] |= _SHARED_CELL_FLAG
            shard = np.full(len(entries), ~nodes[0])
            shard[cell_starts] = (
                table * shards + (entries[cell_starts] >> _KEY_SHIFT) % shards
            )

            order = np.argsort(shard, kind="stable")
            row_offsets = find_run_offsets(shard[order])
            yield pa.record_batch(
                {
                    "shard": shard[order[row_offsets[:-1]]],
                    "table": np.full(len(row_offsets) - 1, table, np.int32),
                    "base": np.full(len(row_offsets) - 1, base),
                    "entries": unflatten_lists(entries[order], row_offsets),
                }
            )


def _filter_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy())):
        shard, table, base = columns_to_numpy(
            batch[start:end], "shard", "table", "base"
        )
        entries, offsets = flatten_lists(batch["entries"][start:end])
        selected = _find_colliding_entries(entries) if shard[0] >= 0 else slice(None)
        entries = entries[selected]
        row_indices = offsets_to_row_indices(offsets)[selected]
        yield pa.record_batch(
            {
                "cell": entries >> _KEY_SHIFT << _KEY_SHIFT | table[row_indices],
                "node": base[row_indices] | entries & _NODE_MASK,
                "table": table[row_indices],
                "is_home": entries & _PROBE_FLAG == 0,
            }
        )


def _find_colliding_entries(entries: np.ndarray) -> np.ndarray:
    """Return the indices of entries in home cells with multiple entries. Home entries sort first within a cell."""
    order = np.argsort(entries)
    cell_offsets = find_run_offsets(entries[order] >> _KEY_SHIFT)
    first_entries = entries[order[cell_offsets[:-1]]]
    cell_sizes = np.diff(cell_offsets)
    has_collision = (first_entries & _PROBE_FLAG == 0) & (
        (cell_sizes > 1) | (first_entries & _SHARED_CELL_FLAG != 0)
    )
    return order[np.repeat(has_collision, cell_sizes)]
