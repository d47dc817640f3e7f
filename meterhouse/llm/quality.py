"""Text quality: logistic regression over hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.batches import mix64
from meterhouse.llm.classifiers import (
    MAX_ENTRIES,
    MAX_EXAMPLES,
    labelled_sample,
    score_column,
    collect_training_set,
)
from meterhouse.llm.terms import SparseRows, count_terms, sigmoid, tokenize
from meterhouse.sources.scratch import scratch_scope

HASH_BITS = 20


def ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed unigram and bigram features.

    Each value is the square root of the term's relative frequency, so rows have unit L2 norm. Trigrams
    whose first and last tokens match share one extra feature, which captures repetition even for words
    not seen in training.
    """
    text_indices, hashes, _ = tokenize(texts)
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = (
        text_indices[1:][is_same_text],
        mix64(3 * hashes[:-1] + hashes[1:])[is_same_text],
    )
    repetition_rows = text_indices[2:][
        (text_indices[2:] == text_indices[:-2]) & (hashes[2:] == hashes[:-2])
    ]
    counts = count_terms(
        len(texts),
        HASH_BITS,
        (text_indices, hashes),
        bigrams,
        (repetition_rows, np.zeros(len(repetition_rows), np.uint64)),
    )
    return counts._replace(
        values=np.sqrt(counts.values / counts.spread(counts.totals(counts.values)))
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with ``2 ** HASH_BITS`` feature weights, regardless of the corpus."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = ngram_features(texts)
        return sigmoid(
            self.bias
            + features.totals(self.weights[features.columns] * features.values).astype(
                np.float64
            )
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    The ``l1`` penalty keeps the weights sparse.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3

    def fit(self, features: SparseRows, labels: np.ndarray) -> QualityModel:
        bias_column = 1 << HASH_BITS
        linear_acc = np.zeros(bias_column + 1)
        squared_grad_acc = np.zeros(bias_column + 1)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(labels)):
                row_slice = slice(features.bounds[row], features.bounds[row + 1])
                columns = np.append(features.columns[row_slice], bias_column)
                values = np.append(features.values[row_slice], 1.0)
                prev_linear = linear_acc[columns]
                prev_squared = squared_grad_acc[columns]
                weights = self._leader(prev_linear, prev_squared)
                gradient = (sigmoid((weights * values).sum()) - labels[row]) * values
                new_squared = prev_squared + gradient**2
                linear_acc[columns] = (
                    prev_linear
                    + gradient
                    - (np.sqrt(new_squared) - np.sqrt(prev_squared))
                    / self.alpha
                    * weights
                )
                squared_grad_acc[columns] = new_squared
        weights = self._leader(linear_acc, squared_grad_acc)
        return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))

    def _leader(
        self, linear_acc: np.ndarray, squared_grad_acc: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimise the regularised loss over the accumulated gradients."""
        soft_thresholded = np.sign(linear_acc) * np.maximum(
            np.abs(linear_acc) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_acc)) / self.alpha + self.l2
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    trainer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> QualityModel:
    """Train a quality model on a sample bounded by ``max_examples`` and ``max_entries``.

    ``labels`` has ``doc_id`` and ``label`` (1 for good quality). Rows with a null label or id are ignored.
    With no training examples, the model scores every text 0.5.
    """
    with scratch_scope():
        return trainer.fit(
            *collect_training_set(
                labelled_sample(docs, labels, max_examples), ngram_features, max_entries
            )
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a document is of good quality based only on ``text``.

    Null and empty texts are scored from the bias alone, and long texts are not truncated. Rows,
    including duplicates, are scored independently without a shuffle. Empty input produces empty output.
    """
    return docs.withColumn("score", score_column("text", model.probabilities))
