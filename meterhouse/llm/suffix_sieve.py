"""Sifting out the runs that need no sorting, before any of them becomes a row.

Runs with the same bytes in one batch are folded while their texts are at hand: all are repeats, and one
stands for them from then on. Of the rest, most meet no other. So they travel as lists: a row holds all
that one batch has for a *shard* of the buckets. Only one of a batch's runs of a bucket goes to that
shard. The others are known to have company and are dealt evenly, so no passage swells a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterhouse.llm.batches import (
    flatten_bytes,
    columns_to_numpy,
    find_run_offsets,
    mix64,
    text_chunk_slices,
)
from meterhouse.llm.steps import map_batches, map_groups
from meterhouse.llm.suffix_buckets import RUN_SCHEMA, find_runs, windows_per_run

_PACK_CHUNK_SIZE = 1 << 16
# A shard gets about one run for so many bytes in a partition of the texts.
_BYTES_PER_SHARD_RUN = 256


def prefilter_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs in rows of ``row_key`` and ``bytes`` that share their bucket or have an echo, and few besides.

    A row that ``is_copied`` is not a run but a stretch of folded ones, all of whose bytes repeat.
    """
    shards = max(texts.rdd.getNumPartitions(), 1) * (
        _BYTES_PER_SHARD_RUN // windows_per_run(length) + 1
    )
    columns = f"row_key {texts.schema['row_key'].dataType.simpleString()}, {RUN_SCHEMA}, is_copied boolean"
    lists = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in StructType.fromDDL(columns)
    )
    packed = map_batches(
        texts,
        partial(pack_runs, length, shards),
        f"shard long, {lists}, has_company array<boolean>",
    )
    return map_groups(packed, "shard", _filter_shards, columns)


def pack_runs(
    length: int, shards: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """The folded runs of a batch of texts, as rows of a ``shard`` and a list per column."""
    for part in text_chunk_slices(
        batch["bytes"], _PACK_CHUNK_SIZE * windows_per_run(length)
    ):
        keys = batch["row_key"][part]
        texts = batch["bytes"][part]
        if found := list(
            find_runs(
                length,
                pa.record_batch({"row_key": np.arange(len(texts)), "bytes": texts}),
            )
        ):
            yield _group_by_shard(
                _deduplicate_runs(pa.concat_batches(found), texts), keys, shards
            )


def _deduplicate_runs(runs: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    """The runs that aren't copies of an earlier one, and the stretches that copies and their originals cover."""
    text, bucket, start, size, lead, echo = columns_to_numpy(runs, *runs.schema.names)
    data, bounds = flatten_bytes(texts)
    view = memoryview(data)
    first = bounds[text] + start

    shared = np.flatnonzero(_find_bucket_collisions(bucket)[1])
    order = shared[np.lexsort((lead[shared], size[shared], bucket[shared]))]
    alike = np.flatnonzero((np.diff(bucket[order]) == 0) & (np.diff(size[order]) == 0))
    earlier, later = order[alike], order[alike + 1]
    pairs = zip(first[earlier].tolist(), first[later].tolist(), size[later].tolist())
    same = np.fromiter(
        (
            bytes(view[a : a + count]) == bytes(view[b : b + count])
            for a, b, count in pairs
        ),
        bool,
    )

    copied = np.union1d(earlier[same], later[same])
    end = (start + size + echo)[copied]
    is_new = np.ones(len(copied), bool)
    is_new[1:] = (np.diff(text[copied]) != 0) | (start[copied[1:]] > end[:-1])
    kept = np.delete(np.arange(len(runs)), later[same])
    stretches = copied[is_new]
    rows = np.r_[kept, stretches]
    return pa.record_batch(
        {
            **{
                name: runs[name].take(rows)
                for name in ("row_key", "bucket", "start", "size", "lead")
            },
            "echo": np.r_[
                echo[kept], end[np.roll(is_new, -1)] - (start + size)[stretches]
            ],
            "is_copied": np.arange(len(rows)) >= len(kept),
        }
    )


def _group_by_shard(
    runs: pa.RecordBatch, keys: pa.Array, shards: int
) -> pa.RecordBatch:
    bucket, echo, is_copied = columns_to_numpy(runs, "bucket", "echo", "is_copied")
    firsts, is_shared = _find_bucket_collisions(bucket)
    shard = np.arange(len(bucket)) % shards
    shard[firsts] = mix64(bucket[firsts].view(np.uint64)) % shards

    # Runs that stay in the order of their texts compress better, and narrow numbers sort faster.
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    rows = find_run_offsets(shard[order]).astype(np.int32)
    runs = runs.append_column(
        "has_company", pa.array(is_shared | is_copied | (echo > 0))
    ).take(order)
    runs = runs.set_column(0, "row_key", keys.take(runs["row_key"]))
    lists = {
        name: pa.ListArray.from_arrays(rows, runs[name]) for name in runs.schema.names
    }
    return pa.record_batch({"shard": shard[order[rows[:-1]]], **lists})


def _filter_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy())):
        runs = pa.record_batch(
            {name: batch[name][start:end].flatten() for name in batch.schema.names[1:]}
        )
        bucket, has_company = columns_to_numpy(runs, "bucket", "has_company")
        yield runs.drop_columns("has_company").filter(
            has_company | _find_bucket_collisions(bucket)[1]
        )


def _find_bucket_collisions(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one run of each bucket, and flags for the runs whose bucket has several."""
    order = np.argsort(bucket)
    bounds = find_run_offsets(bucket[order])
    sizes = np.diff(bounds)
    is_shared = np.zeros(len(bucket), bool)
    is_shared[order[np.repeat(sizes > 1, sizes)]] = True
    return order[bounds[:-1]], is_shared
