"""Queries that run each operator with its production settings over a full table in a corpus folder.

The folder contains ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations`` as
``<table>.parquet``. When an operator's output is as large as its input, the query returns digests instead.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterhouse.llm.byte_bpe import decode_tokens, encode_texts, load_tokenizer
from meterhouse.llm.chat import (
    expand_replies_by_length,
    parse_turns,
    extract_target_text,
)
from meterhouse.llm.classifiers import is_held_out
from meterhouse.llm.html_extraction import extract_main_text, fit_block_labeller
from meterhouse.llm.lattice_dedup import embedding_groups
from meterhouse.llm.mixing import MixConfig, mix_sources
from meterhouse.llm.neighbours import nearest_neighbours
from meterhouse.llm.quality import fit_quality, score_quality
from meterhouse.llm.simhash import simhash_groups
from meterhouse.llm.suffix_dedup import remove_repeats
from meterhouse.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity

RANK_FILE = "byte_bpe_50k.tiktoken"
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> FactorizationMachine:
    """Train the toxicity model on the folder's labelled documents, excluding the held-out set."""
    return fit_toxicity(
        read_table(spark, folder, "documents"),
        _read_training_labels(spark, folder, "toxic"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, folder, "pages")
    texts = extract_main_text(pages, fit_block_labeller(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count, duplicate group and ``kept`` flag at a cosine similarity threshold of 0.95."""
    return embedding_groups(read_table(spark, folder, "embeddings"), threshold=0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate passages of at least 200 bytes, with a digest of the rest."""
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_length=200
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    return _apply_threshold(
        score_toxicity(
            read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
        ),
        TOXICITY_THRESHOLD,
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its duplicate group within Hamming distance 3."""
    groups = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and final token offset."""
    tokenizer = load_corpus_tokenizer(tokenizer_dir)
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.expr("coalesce(try_element_at(token_ends, -1), 0L) AS n_chars"),
    )
    return decode_tokens(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "n_chars",
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours, among all other vectors, of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being of good quality."""
    docs = read_table(spark, folder, "documents")
    return _apply_threshold(
        score_quality(
            docs, fit_quality(docs, _read_training_labels(spark, folder, "quality"))
        ),
        QUALITY_THRESHOLD,
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples and return round-trip counts and digests per conversation.

    Turns are parsed from each conversation's last example, and target texts are extracted from all of
    its examples using their loss masks.
    """
    short_digests, long_digests = map(
        _summarize_round_trip, expand_replies_by_length(turns, keep_unanswered=True)
    )
    return short_digests.unionByName(long_digests)


def _summarize_round_trip(examples: DataFrame) -> DataFrame:
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", extract_target_text().alias("text")).alias("reply"),
        F.length("formatted").alias("chars"),
        F.when(F.col("is_last"), parse_turns(F.col("formatted"))).alias("turns"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
                "trained"
            ),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            *("conv_id", "n_turns", "turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            *("formatted_chars", "n_examples"),
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count under the production mix config, with its source's size and target."""
    mix = mix_sources(read_table(spark, folder, "documents"), MIX_CONFIG)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _apply_threshold(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
