"""Exact substring deduplication using a distributed, bucketed suffix sort.

1. Assign every suffix to a q-gram bucket in one scan (``suffix_buckets``). Only positions are shuffled.
2. Skip suffixes that are alone in their bucket or already represented by a duplicate found in the
   scan (``suffix_sieve``). Fetch the bytes of the rest as *segments* (``pieces`` in parameter names).
3. Split buckets that are too large for one task by progressively longer q-grams until they fit.
4. Sort each task's buckets with bucket-pointer refinement (``suffix_sort``), and find repeats by
   comparing adjacent suffixes.

Hashes are used only for bucketing. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.batches import (
    sizes_to_offsets,
    unflatten_lists,
    flatten_bytes,
    columns_to_numpy,
    chunk_slices,
    find_run_offsets,
)
from meterhouse.llm.steps import (
    join_on_row_key,
    map_batches,
    map_groups,
    row_key,
    small_batches,
    materialize,
    stores_result,
    to_utf8_bytes,
)
from meterhouse.llm.suffix_buckets import gram_length
from meterhouse.llm.suffix_sieve import prefilter_runs
from meterhouse.llm.suffix_sort import repeated_windows

MIN_LENGTH_LIMIT = 1 << 20

_SEGMENT_SCHEMA = "bucket long, crowd long, start int, lead int, echo int, bytes binary"
_SEGMENTS_PER_SALT = 100
_SORT_CHUNK_SIZE = 1 << 18
_FETCH_CHUNK_BYTES = 1 << 22


def remove_repeats(
    docs: DataFrame, min_length: int = 200, bucket_pieces: int = 1000
) -> DataFrame:
    """Find every byte of ``text`` covered by a substring of ``min_length`` bytes that occurs more than once.

    Substrings may overlap or repeat within a document, but never cross document boundaries. All
    occurrences are marked, including the first. Every row is returned with its original columns plus
    the following, which replace existing columns of the same name:

    - ``spans``: the maximal repeated byte ranges in the UTF-8 text, as ``start`` and exclusive ``end``;
    - ``kept_bytes``: the bytes outside the spans;
    - ``kept_text``: those bytes as text, excluding characters split by a span boundary.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as repeats.
    ``doc_id`` may be null or duplicated. Empty input gives empty output.
    """
    docs_with_spans = join_on_row_key(
        docs, row_key("text"), repeated_spans(docs, min_length, bucket_pieces), "left"
    )
    return docs_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array())
    ).withColumns(_remaining_text_columns(to_utf8_bytes("text")))


def strip_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from each document's text, keeping all columns.

    ``n_chars``, if present, is updated for modified texts, and documents with no text left are dropped.
    Documents without repeats are unchanged, including those with null or empty text.
    """
    # Blank the text in the struct to avoid shuffling it twice.
    doc_struct = F.struct("*").withField("text", F.lit("")).alias("document")
    deduplicated = remove_repeats(docs.select("doc_id", "text", doc_struct), min_length)
    original_doc = F.col("document").withField("text", F.col("text"))
    stripped_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        stripped_doc = stripped_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.size("spans") == 0
    # Use explode to drop rows, since filtering on the remaining text would make Spark compute it twice.
    output_docs = F.when(is_unchanged, F.array(original_doc)).when(
        F.col("kept_text") != "", F.array(stripped_doc)
    )
    return deduplicated.select(F.explode(output_docs).alias("outcome")).select(
        "outcome.*"
    )


@stores_result
def repeated_spans(
    docs: DataFrame, min_length: int = 200, bucket_pieces: int = 1000
) -> DataFrame:
    """Return ``row_key`` and ``spans`` for documents with repeats. ``bucket_pieces`` caps segments per sorted bucket."""
    if not 1 <= min_length <= MIN_LENGTH_LIMIT or bucket_pieces < 2:
        raise ValueError(
            f"min_length must be from 1 to {MIN_LENGTH_LIMIT}, and a bucket must hold two pieces"
        )
    texts = docs.select(row_key("text"), to_utf8_bytes("text").alias("bytes")).filter(
        F.length("bytes") >= min_length
    )
    key_ddl = f"row_key {texts.schema['row_key'].dataType.simpleString()}"

    with small_batches(docs.sparkSession):
        runs = materialize(prefilter_runs(texts, min_length))
        candidate_runs = _group_colliding_runs(runs.filter("NOT is_copied"))
        segments = materialize(
            map_batches(
                texts.join(candidate_runs, "row_key"),
                _fetch_segments,
                f"{key_ddl}, {_SEGMENT_SCHEMA}",
            )
        )

    levels = [segments]
    spans = [_get_duplicate_spans(runs)]
    reach = min_length - gram_length(min_length) + 1
    while not (
        oversized := levels[-1].filter(F.col("crowd") > bucket_pieces)
    ).isEmpty():
        deduplicated = materialize(_deduplicate_segments(oversized))
        spans.append(_get_duplicate_spans(deduplicated))
        reach = math.ceil(reach / 4)
        levels.append(
            _refine_buckets(deduplicated.filter("bytes IS NOT NULL"), min_length, reach)
        )

    segments_to_sort = (
        reduce(DataFrame.unionByName, levels)
        .filter(F.col("crowd") <= bucket_pieces)
        .drop("crowd", "lead")
    )
    spans.append(
        map_groups(
            segments_to_sort,
            "bucket",
            partial(_sort_buckets, min_length),
            f"{key_ddl}, start int, end int",
        )
    )
    return _merge_spans(reduce(DataFrame.unionByName, spans))


def _get_duplicate_spans(df: DataFrame) -> DataFrame:
    return df.filter("is_copied").selectExpr(
        "row_key", "start", "start + size + echo AS end"
    )


@stores_result
def _group_colliding_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs`` that share a bucket with another run."""
    colliding_runs = _with_bucket_size(runs)
    return colliding_runs.groupBy("row_key").agg(
        F.expr("collect_set(struct(bucket, crowd, start, size, lead, echo)) AS runs")
    )


def _with_bucket_size(runs: DataFrame) -> DataFrame:
    """Add the bucket size as ``crowd`` and drop singleton buckets, which cannot contain repeats.

    The sizes are materialized first; otherwise Spark cannot split the join's skewed partitions.
    """
    bucket_sizes = runs.groupBy("bucket").agg(
        F.expr("sum(IF(echo > 0, 2, 1)) AS crowd")
    )
    return runs.join(materialize(bucket_sizes.filter("crowd > 1")), "bucket")


def _fetch_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, text_offsets = flatten_bytes(batch["bytes"])
    text_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
    runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
    start, size = columns_to_numpy(runs, "start", "size")
    byte_offsets = text_offsets[text_idx] + start
    view = memoryview(data)
    for chunk in chunk_slices(size, _FETCH_CHUNK_BYTES):
        segments = [
            bytes(view[offset : offset + count])
            for offset, count in zip(byte_offsets[chunk].tolist(), size[chunk].tolist())
        ]
        rows = (
            runs[chunk]
            .drop_columns("size")
            .add_column(0, "row_key", batch["row_key"].take(text_idx[chunk]))
        )
        yield rows.append_column("bytes", pa.array(segments, pa.binary()))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Flag duplicate segments within each salted bucket. Only the first of each set of duplicates keeps its bytes."""
    salt = F.pmod(
        F.xxhash64("row_key", "start"), F.ceil(F.col("crowd") / _SEGMENTS_PER_SALT)
    )
    duplicate_window = Window.partitionBy("bucket", "share", "bytes").orderBy(
        "row_key", "start"
    )
    is_first = F.lag("start").over(duplicate_window).isNull()
    is_last = F.lead("start").over(duplicate_window).isNull()
    return segments.withColumn("share", salt).select(
        *("row_key", "bucket", "start", "lead", "echo"),
        F.length("bytes").alias("size"),
        (~(is_first & is_last) | (F.col("echo") > 0)).alias("is_copied"),
        F.when(is_first, F.col("bytes")).alias("bytes"),
    )


@stores_result
def _refine_buckets(pieces: DataFrame, length: int, reach: int) -> DataFrame:
    """Split buckets using a longer q-gram that has only ``reach`` possible offsets within a window.

    Windows are grouped into bands by the offset of the previous q-gram. All windows in a band contain
    the same longer q-gram, and identical windows fall in the same band, so they still share a bucket.
    """
    last_lead = f"(lead - size + {length})"
    bands = pieces.selectExpr(
        "*",
        f"explode(sequence({last_lead} - {last_lead} % {reach}, lead, {reach})) AS band",
    ).selectExpr(
        "*",
        f"least(lead, band + {reach - 1}) AS high",
        f"greatest({last_lead}, band) AS low",
    )
    return _with_bucket_size(
        bands.selectExpr(
            "row_key",
            f"xxhash64(bucket, band, substring(bytes, lead - band + 1, {length - reach + 1})) AS bucket",
            "start + lead - high AS start",
            "high - band AS lead",
            "0 AS echo",
            f"substring(bytes, lead - high + 1, high - low + {length}) AS bytes",
        )
    )


def _sort_buckets(length: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a batch of complete buckets, sorting in small chunks to fit the CPU cache."""
    bucket_offsets = find_run_offsets(batch["bucket"].to_numpy())
    bucket_bytes = np.diff(
        sizes_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[bucket_offsets]
    )
    for chunk in chunk_slices(bucket_bytes, _SORT_CHUNK_SIZE):
        yield _find_repeated_spans(
            batch[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]], length
        )


def _find_repeated_spans(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    start, repeat_length = columns_to_numpy(pieces, "start", "echo")
    encoded = pieces["bytes"].dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    segment_idx = encoded.indices.to_numpy()
    is_repeated = repeated_windows(
        data, offsets, np.bincount(segment_idx, 1 + (repeat_length > 0)), length
    )

    continues_span = np.r_[False, is_repeated[1:] & is_repeated[:-1], False]
    continues_span[offsets] = False
    first_windows = np.flatnonzero(is_repeated & ~continues_span[:-1])
    last_windows = np.flatnonzero(is_repeated & ~continues_span[1:])
    spans_per_row = unflatten_lists(
        np.arange(len(first_windows)), np.searchsorted(first_windows, offsets)
    ).take(encoded.indices)
    row_idx = pc.list_parent_indices(spans_per_row).to_numpy()
    span_idx = spans_per_row.flatten().to_numpy()
    shift = start[row_idx] - offsets[segment_idx[row_idx]]
    return pa.record_batch(
        {
            "row_key": pieces["row_key"].take(row_idx),
            "start": (first_windows[span_idx] + shift).astype(np.int32),
            "end": (
                last_windows[span_idx] + shift + length + repeat_length[row_idx]
            ).astype(np.int32),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as a sorted list per document."""
    window_prefix = (
        "PARTITION BY row_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.distinct()
        .selectExpr(
            "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS after_gap"
        )
        .selectExpr(
            "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS gaps"
        )
        .groupBy("row_key", "gaps")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remaining_text_columns(text: Column) -> dict[str, Column]:
    @F.arrow_udf("binary")
    def kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _split_around_spans(texts, spans)),
            pa.binary(),
            size=len(texts),
        )

    @F.arrow_udf("string")
    def kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remaining_texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _split_around_spans(texts, spans)
        )
        return pa.array([text.encode() for text in remaining_texts], pa.string())

    return {
        "kept_bytes": kept_bytes(text, "spans"),
        "kept_text": kept_text(text, "spans"),
    }


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts, spans.to_pylist()):
        data = text.as_py()
        offsets = [
            0,
            *(offset for span in text_spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
