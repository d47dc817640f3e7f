"""Shared text classifier utilities: bounded training sets from labelled documents, and distributed scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.batches import unflatten_lists, flatten_lists, text_chunk_slices
from meterhouse.llm.steps import (
    bounded_sample,
    map_batches,
    materialize,
    stores_result,
    sanitize_text,
)
from meterhouse.llm.terms import SparseRows
from meterhouse.sources.scratch import scratch_scope

FeatureExtractor = Callable[[pa.Array], SparseRows]

MAX_EXAMPLES = 16_000
MAX_ENTRIES = 8_000_000

_MAX_CHUNK_BYTES = 1 << 18


def is_held_out() -> Column:
    """Return a predicate matching the 20% of ``doc_id`` values held out for evaluation, and null IDs."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


@stores_result
def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Deterministically sample documents with a ``label`` of 0 or 1, with their ``text`` and a hashed sort key, ``lot``.

    Returns at most ``max_examples`` rows. An ID with both labels is labelled 1, and duplicate rows are dropped.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = F.broadcast(bounded_sample(matched_labels, "doc_id", max_examples))
    sampled_docs = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        sampled_docs.selectExpr(
            "xxhash64(doc_id, text) AS lot", "label", "text"
        ).distinct()
    )
    # Reapply the limit, since one ID may have several texts.
    hash_cutoff = (
        examples.select("lot")
        .orderBy("lot")
        .limit(max_examples)
        .agg(F.max("lot"))
        .first()[0]
    )
    return examples.filter(F.col("lot") <= F.lit(hash_cutoff))


def collect_training_set(
    sample: DataFrame, extract_features: FeatureExtractor, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels for as many sample rows as fit within ``max_entries`` total feature values.

    This bounds driver memory regardless of text length.
    """
    with scratch_scope():
        examples = materialize(with_features(sample, extract_features))
        running_totals = examples.select(
            "lot", F.sum("entries").over(Window.orderBy("lot")).alias("entries")
        )
        hash_cutoff = (
            running_totals.filter(F.col("entries") <= max_entries)
            .agg(F.max("lot"))
            .first()[0]
        )
        table = (
            examples.filter(F.col("lot") <= F.lit(hash_cutoff)).toArrow().sort_by("lot")
        )
    columns, offsets = flatten_lists(table["columns"].combine_chunks())
    values, _ = flatten_lists(table["values"].combine_chunks())
    return SparseRows(offsets, columns, values), table["label"].to_numpy()


def with_features(sample: DataFrame, extract_features: FeatureExtractor) -> DataFrame:
    """Replace each text with its sparse feature ``columns`` and ``values``, and their count in ``entries``."""

    def featurise_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk_slice in text_chunk_slices(batch["text"], _MAX_CHUNK_BYTES):
            offsets, columns, values = extract_features(batch["text"][chunk_slice])
            yield pa.record_batch(
                {
                    "lot": batch["lot"][chunk_slice],
                    "label": batch["label"][chunk_slice],
                    "entries": np.diff(offsets),
                    "columns": unflatten_lists(columns.astype(np.int32), offsets),
                    "values": unflatten_lists(values, offsets),
                }
            )

    return map_batches(
        sample,
        featurise_batch,
        "lot long, label int, entries long, columns array<int>, values array<float>",
    )


def score_column(name: str, predict_proba: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return the predicted probability for each full text in a column. Nulls are treated as empty strings."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk_slice in text_chunk_slices(texts, _MAX_CHUNK_BYTES):
            scores[chunk_slice] = predict_proba(texts[chunk_slice])
        return pa.array(scores)

    return score(sanitize_text(name))
