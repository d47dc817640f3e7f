"""Synthetic documents and vectors for tests."""

import random

import numpy as np
import pyarrow as pa

# Column names used internally by the operators. Input columns may collide with any of them.
CONFLICTING_COLUMNS = "score spans row_key document node place count bytes size position fingerprint kept_text token_ids".split()


def random_text(seed, num_words):
    """Generate a text of random words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def frame(spark, partitions=3, **columns):
    """Build a DataFrame from Arrow arrays, adding a dummy column for each missing name in ``CONFLICTING_COLUMNS``."""
    num_rows = len(next(iter(columns.values())))
    extras = {
        name: pa.array(["extra"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
        if name not in columns
    }
    return spark.createDataFrame(pa.table({**columns, **extras})).repartition(
        partitions
    )


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    ids, texts, sources = ([(*row, None)[i] for row in rows] for i in range(3))
    string_columns = {
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    return frame(spark, partitions, doc_id=pa.array(ids, pa.int64()), **string_columns)


def embeddings(spark, rows):
    """Build a DataFrame from ``(vec_id, embedding)`` tuples."""
    vectors = [None if vector is None else list(vector) for _, vector in rows]
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    return frame(spark, vec_id=ids, embedding=pa.array(vectors, pa.list_(pa.float64())))


def vectors_at_cosine(unit_vectors, cosine, seed=0):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    noise = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def random_unit_vectors(count, dimension=64, seed=1):
    vectors = np.random.default_rng(seed).normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def transitive_closure(adjacency):
    """Return the reachability matrix for an adjacency matrix. Every node is reachable from itself."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    while not np.array_equal(
        expanded := reachable @ reachable.astype(float) > 0, reachable
    ):
        reachable = expanded
    return reachable


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
