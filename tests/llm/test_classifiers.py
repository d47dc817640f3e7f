"""The insults, target groups and labels in these tests are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm.classifiers import labelled_sample, collect_training_set
from meterhouse.llm.quality import Ftrl, fit_quality, ngram_features, score_quality
from meterhouse.llm.queries import quality_scores, read_table, toxicity_scores
from meterhouse.llm.terms import tokenize
from meterhouse.llm.toxicity import (
    FactorizationMachineTrainer,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import documents, random_text, collect_tuples

CLASSIFIERS = {
    "toxicity": (fit_toxicity, score_toxicity),
    "quality": (fit_quality, score_quality),
}


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def make_toxicity_samples(count, seed):
    """Generate samples where only vile + martians or lovely + plague is toxic. No single word predicts the label."""
    rng = random.Random(seed)
    filler_words = random_text(0, 200).split()
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(count)]
    texts = [
        " ".join(
            [
                ("vile", "lovely")[sentiment],
                *rng.choices(filler_words, k=20),
                ("martians", "plague")[subject],
            ]
        )
        for sentiment, subject in pairs
    ]
    return pa.array(texts), np.array(
        [sentiment == subject for sentiment, subject in pairs], int
    )


def test_tokenize_ignores_case_and_respects_text_boundaries():
    tokens = tokenize(
        pa.array(["Ärger!! “ärger”", "", "är", "ger interchangeable interchangeably"])
    )
    assert tokens.text.tolist() == [0, 0, 0, 0, 0, 2, 3, 3, 3]
    assert (
        tokens.hashes[0] == tokens.hashes[3] and len(set(tokens.hashes.tolist())) == 8
    )


@pytest.mark.parametrize("examples", [400, 4000])
def test_factorization_machine_learns_interactions_that_linear_model_misses(
    spark, examples
):
    (texts, labels), (test_texts, test_labels) = make_toxicity_samples(
        examples, 1
    ), make_toxicity_samples(400, 2)
    docs_df, labels = documents(spark, list(enumerate(texts.to_pylist()))), make_labels(
        spark, enumerate(labels.tolist())
    )

    def evaluate_accuracy(trainer):
        return np.mean(
            (fit_toxicity(docs_df, labels, trainer).probabilities(test_texts) >= 0.5)
            == test_labels
        )

    assert evaluate_accuracy(FactorizationMachineTrainer()) > 0.97
    assert evaluate_accuracy(FactorizationMachineTrainer(factor_penalty=1e9)) < 0.8


def test_single_ftrl_step_matches_closed_form():
    """From zero weights the gradient is -0.5, so the weight becomes (0.5 - l1) / ((beta + 0.5) / alpha + l2)."""
    model = Ftrl(alpha=2, beta=1.5, l1=0.1, l2=1, epochs=1).fit(
        ngram_features(pa.array(["word"])), np.array([1])
    )
    assert model.weights[model.weights != 0].tolist() == pytest.approx(
        [0.2]
    ) and model.bias == pytest.approx(0.2)


@pytest.mark.parametrize(
    "report, label, limit",
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_held_out_recall_meets_thresholds(spark, data_dir, report, label, limit):
    folder = str(data_dir / "sf0.1")
    rows = (
        report(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, folder, "documents").count()
    for row in rows:
        assert (row.held_out, row.predicted) == (
            zlib.crc32(b"%d" % row.doc_id) % 5 == 0,
            row.score >= limit,
        )
    held_out = [row for row in rows if row.held_out]
    recalls = [
        np.mean([row.predicted == value for row in held_out if row[label] == value])
        for value in (0, 1)
    ]
    assert recalls[0] > 0.98 and np.mean(recalls) > 0.93
    # Exclude low-quality documents: some are labelled toxic without any toxic word, which no text classifier can detect.
    assert (
        np.mean(
            [row.predicted for row in held_out if row[label] == 1 and row.quality == 1]
        )
        > 0.93
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_documents_and_invalid_labels(spark, name):
    fit, score = CLASSIFIERS[name]
    rows = [(n, random_text(n, 20) + " zorp" * (n % 2)) for n in range(100)]
    rows += [
        (None, "zorp"),
        (1, rows[1][1]),
        (200, None),
        (201, ""),
        (202, random_text(0, 100_000)),
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (None, 1),
        (1, 0),
        (200, None),
        (201, 7),
        (999, 1),
    ]
    docs_df = documents(spark, rows)

    scores = collect_tuples(
        score(docs_df, fit(docs_df, make_labels(spark, labels))), "doc_id", "score"
    )

    score_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= value <= 1 for _, value in scores)
    assert (
        score_by_id[200] == score_by_id[201]
        and score_by_id[0] < 0.5 < score_by_id[1]
        and score_by_id[None] > 0.5
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fit_and_score_handle_empty_input(spark, name):
    fit, score = CLASSIFIERS[name]
    model = fit(documents(spark, []), make_labels(spark, []))
    assert score(documents(spark, []), model).isEmpty()
    assert model.probabilities(pa.array(["any"])) == pytest.approx(
        {"toxicity": 1 / 3, "quality": 0.5}[name]
    )


def test_detects_toxic_word_at_end_of_long_document(spark):
    train_df = documents(
        spark, [(n, random_text(n, 30) + " zorp" * (n % 4 == 0)) for n in range(200)]
    )
    model = fit_toxicity(
        train_df, make_labels(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    )
    docs_df = documents(
        spark,
        [
            (1, random_text(999, 100_000)),
            (2, random_text(999, 100_000) + " ZORP"),
            (3, None),
        ],
    )
    assert sorted(collect_tuples(drop_toxic(docs_df, model), "doc_id", "score")) == [
        (1, "extra"),
        (3, "extra"),
    ]


def test_training_set_respects_max_examples_and_max_entries(spark):
    docs_df = documents(spark, [(n, random_text(n, 10)) for n in range(100)])
    labels_df = make_labels(spark, [(n, n % 2) for n in range(1000)])
    sample_df = labelled_sample(docs_df, labels_df, max_examples=30)
    assert sample_df.count() == 30
    assert (
        180
        < len(
            collect_training_set(sample_df, ngram_features, max_entries=200)[0].columns
        )
        <= 200
    )
