"""Toxicity classification with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a low-rank factor vector, and each pair of terms in a text contributes
the dot product of their vectors. This captures interactions that a linear model cannot, such as an insult
and the mention of a group being toxic together but harmless separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.adam import Adam
from meterhouse.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    columns_to_numpy,
    offsets_to_row_indices,
)
from meterhouse.llm.classifiers import (
    MAX_ENTRIES,
    MAX_EXAMPLES,
    labelled_sample,
    score_column,
    collect_training_set,
    with_features,
)
from meterhouse.llm.steps import materialize
from meterhouse.llm.terms import SparseRows, count_terms, sigmoid, tokenize
from meterhouse.sources.scratch import scratch_scope

HASH_BITS = 24
STEM_BYTES = (4, 6, 8)
RECURRING_SHARE = 0.002

_EXAMPLES_PER_BATCH = 1024


def term_features(texts: pa.Array) -> SparseRows:
    """Build binary presence features from the tokens and stems of each text.

    A term that occurs at least twice and in at least ``RECURRING_SHARE`` of the tokens gets a second
    feature, since repeated use is a stronger signal than a single mention.
    """
    tokens = tokenize(texts)
    stems = map(tokens.stems, STEM_BYTES)
    counts = count_terms(
        len(texts), HASH_BITS - 1, (tokens.text, tokens.hashes), *stems
    )
    min_recurring_counts = np.maximum(
        RECURRING_SHARE * np.bincount(tokens.text, minlength=len(texts)), 2
    )
    features_per_term = 1 + (counts.values >= counts.spread(min_recurring_counts))
    offsets = sizes_to_offsets(features_per_term)
    columns = np.repeat(2 * counts.columns + 1, features_per_term)
    columns[offsets[:-1]] -= 1
    return SparseRows(
        offsets[counts.bounds], columns, np.ones(len(columns), np.float32)
    )


def chosen_features(terms: np.ndarray, texts: pa.Array) -> SparseRows:
    """Filter ``term_features`` to the sorted ``terms``, reindexing columns by their position in ``terms``."""
    features = term_features(texts)
    in_vocabulary = np.zeros(1 << HASH_BITS, bool)
    in_vocabulary[terms] = True
    indices = np.flatnonzero(in_vocabulary[features.columns])
    return SparseRows(
        np.searchsorted(indices, features.bounds),
        np.searchsorted(terms, features.columns[indices]),
        features.values[indices],
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights and factors for the sorted hashes in ``terms``. Out-of-vocabulary terms are ignored."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.margins(chosen_features(self.terms, texts))[0])

    def margins(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and their gradient with respect to the factors of each of its terms.

        Multiplying each term's factors by the sum of all others keeps the cost linear in the number of terms.
        """
        factors = self.factors[features.columns]
        other_factor_sums = features.spread(features.totals(factors)) - factors
        contributions = self.weights[features.columns] + 0.5 * np.einsum(
            "ij,ij->i", factors, other_factor_sums
        )
        return self.bias + features.totals(contributions), other_factor_sums


@dataclass(frozen=True)
class FactorizationMachineTrainer:
    """Fits a weight and ``rank`` factors for each term from ``select_informative_terms``, using proximal Adam.

    Regularization keeps the weights and factors of noise terms at zero. Factors are penalized more heavily,
    so interactions explain only what individual terms cannot. The factor penalty scales with the square root
    of the sample size, as the evidence for a spurious pair does. It ramps up gradually, since a factor can only
    grow while its counterpart is nonzero. Factors use a lower learning rate because each affects many pairs.
    """

    rank: int = 8
    max_terms: int = 512
    weight_penalty: float = 0.005
    factor_penalty: float = 0.25
    steps: int = 200
    weight_step: float = 0.5
    factor_step: float = 0.1

    def fit(
        self,
        features: SparseRows,
        labels: np.ndarray,
        terms: np.ndarray,
        noise_ratios: np.ndarray,
    ) -> FactorizationMachine:
        """Fit the model on the output of ``chosen_features`` for the terms from ``select_informative_terms``."""
        factors = (
            np.random.default_rng(0)
            .normal(0, 0.1, (len(terms), self.rank))
            .astype(np.float32)
        )
        prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
        model = FactorizationMachine(
            terms, np.zeros(len(terms)), factors, np.array([prior_log_odds])
        )

        linear_optimizer = Adam([model.weights, model.bias])
        factor_optimizer = Adam([model.factors])
        weight_reg = self.weight_penalty * (1 + noise_ratios**4)
        factor_reg = self.factor_penalty * np.sqrt(len(labels))
        for progress in np.arange(self.steps) / self.steps:
            margins, margin_grads = model.margins(features)
            errors = sigmoid(margins) - labels
            entry_errors = features.spread(errors)
            weight_grads, *factor_grads = (
                np.bincount(features.columns, entry_errors * grad, len(terms))
                for grad in (1, *margin_grads.T)
            )
            linear_optimizer.step(
                [weight_grads, errors.sum(keepdims=True)],
                self.weight_step * (1 - progress),
                [weight_reg],
            )
            factor_optimizer.step(
                [np.transpose(factor_grads)],
                self.factor_step * (1 - progress),
                [factor_reg * min(10 * progress, 1)],
            )
        return model


def select_informative_terms(
    sample_df: DataFrame, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select terms by information gain and return their sorted hashes and noise ratios.

    Takes the ``top_k`` highest-gain terms that occur in more than one example. A term's noise ratio exceeds 1
    unless its gain is at least twice the highest gain expected by chance for this vocabulary size.
    Of the ``top_k`` most frequent terms below that threshold, those with pairwise interactions are also included.
    Terms are counted in Spark, and only the selected ones are collected to the driver.
    """

    def entropy(positives: Column, total: Column) -> Column:
        class_counts = (positives, total - positives)
        return -sum(
            count * F.log(F.greatest(count, F.lit(1)) / F.greatest(total, F.lit(1)))
            for count in class_counts
        )

    num_examples, num_toxic = map(
        F.lit, sample_df.selectExpr("count(*)", "count_if(label = 1)").first()
    )
    doc_freq = F.col("having")
    toxic_doc_freq = F.col("toxic")
    conditional_entropy = entropy(toxic_doc_freq, doc_freq) + entropy(
        num_toxic - toxic_doc_freq, num_examples - doc_freq
    )
    with scratch_scope():
        features_df = materialize(
            with_features(sample_df, term_features).select("label", "columns")
        )
        gains_df = materialize(
            features_df.select("label", F.explode("columns").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("having"), F.sum("label").alias("toxic"))
            .filter(doc_freq > 1)
            .withColumns(
                {
                    "gain": entropy(num_toxic, num_examples) - conditional_entropy,
                    "share": doc_freq / num_examples,
                }
            )
        )
        chance_gain = np.log1p(gains_df.count())
        candidates = (
            gains_df.filter(F.col("gain") < 2 * chance_gain)
            .orderBy(doc_freq.desc(), "term")
            .limit(top_k)
            .toArrow()
        )
        centred_df = features_df.withColumn(
            "label", F.col("label") - F.try_divide(num_toxic, num_examples)
        )
        interacting_df = gains_df.filter(
            F.col("term").isin(
                _select_interacting_terms(centred_df, candidates.sort_by("term"))
            )
        )
        selected = (
            gains_df.orderBy(F.desc("gain"), "term")
            .limit(top_k)
            .union(interacting_df)
            .distinct()
            .toArrow()
        )
    selected = selected.sort_by("term")
    return selected["term"].to_numpy(), 2 * chance_gain / np.maximum(
        selected["gain"].to_numpy(), 1
    )


def _select_interacting_terms(
    examples_df: DataFrame, candidates: pa.Table
) -> list[int]:
    """Return the candidates in any pair whose interaction gain on the centred label exceeds twice the chance level.

    Presence indicators are centred by each term's ``share`` to exclude main effects.
    """
    terms = candidates["term"].to_numpy()
    shares = candidates["share"].to_numpy()

    def aggregate_pair_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        evidence, variance = np.zeros((2, len(terms), len(terms)))
        for batch in batches:
            for start in range(0, batch.num_rows, _EXAMPLES_PER_BATCH):
                chunk = batch[start : start + _EXAMPLES_PER_BATCH]
                (labels,), (columns, offsets) = columns_to_numpy(
                    chunk, "label"
                ), flatten_lists(chunk["columns"])
                is_candidate = np.isin(columns, terms)
                presence = np.tile(-shares, (chunk.num_rows, 1))
                presence[
                    offsets_to_row_indices(offsets)[is_candidate],
                    np.searchsorted(terms, columns[is_candidate]),
                ] += 1
                evidence += (presence.T * labels) @ presence
                variance += (presence.T * labels) ** 2 @ presence**2
        pairs = left, right = np.triu_indices(len(terms), 1)
        sums = {"evidence": evidence[pairs], "variance": variance[pairs]}
        yield pa.record_batch({"term": terms[left], "partner": terms[right], **sums})

    significant_pairs_df = (
        examples_df.mapInArrow(
            aggregate_pair_stats,
            "term int, partner int, evidence double, variance double",
        )
        .groupBy("term", "partner")
        .agg(F.expr("try_divide(pow(sum(evidence), 2), 2 * sum(variance)) AS gain"))
        .filter(F.col("gain") > 2 * np.log1p(len(terms) ** 2 / 2))
    )
    return [
        term
        for (term,) in significant_pairs_df.select(
            F.explode(F.array("term", "partner"))
        )
        .distinct()
        .collect()
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    trainer: FactorizationMachineTrainer = FactorizationMachineTrainer(),
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> FactorizationMachine:
    """Train a toxicity classifier on a sample bounded by ``max_examples`` and ``max_entries``.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic). Rows with a null label or id are ignored.
    With no training examples, every text scores 1/3.
    """
    with scratch_scope():
        sample_df = labelled_sample(docs, labels, max_examples)
        terms, noise_ratios = select_informative_terms(sample_df, trainer.max_terms)
        return trainer.fit(
            *collect_training_set(
                sample_df, partial(chosen_features, terms), max_entries
            ),
            terms,
            noise_ratios,
        )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace ``score``: the probability that a document is toxic, based only on ``text``.

    Null and empty texts are scored from the bias alone, and long texts are not truncated. Rows, including
    duplicates, are scored independently without a shuffle. Empty input produces empty output.
    """
    return docs.withColumn("score", score_column("text", model.probabilities))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``threshold``, leaving their columns unchanged."""
    return docs.filter(score_column("text", model.probabilities) < threshold)
