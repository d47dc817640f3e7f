"""Corpus pipeline from raw documents to token ids: filter, deduplicate documents and passages, mix and tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm.byte_bpe import encode_texts
from meterhouse.llm.mixing import mixed_documents
from meterhouse.llm.queries import (
    MIX_CONFIG,
    TOXICITY_THRESHOLD,
    load_corpus_tokenizer,
    read_table,
    train_toxicity_model,
)
from meterhouse.llm.simhash import drop_near_duplicates
from meterhouse.llm.steps import materialize
from meterhouse.llm.suffix_dedup import strip_repeats
from meterhouse.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in ``sf_dir``.

    Each text is scored in full, with null treated as empty. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster.

    Duplicate rows belong to the same cluster, as do all null, empty and blank texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of at least 200 bytes, and drop rows that become empty as a result.

    Null and empty texts pass through unchanged. A duplicate row counts as another occurrence of its text.
    """
    return strip_repeats(docs, min_length=200)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in source-weighted mixture order, using each row up to three times.

    Texts with no words are excluded, null is treated as its own source, and duplicate rows count separately.
    """
    return mixed_documents(docs, MIX_CONFIG)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row, including duplicates. Null text has no tokens."""
    tokens = encode_texts(docs, load_corpus_tokenizer())
    return tokens.selectExpr(
        "doc_id", "token_ids", "CAST(size(token_ids) AS BIGINT) AS n_tokens"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
