import random
from collections import Counter

import pytest

from meterhouse.llm.mixing import (
    MixConfig,
    mix_sources,
    mixed_documents,
    source_targets,
)
from tests.llm.corpus import documents, collect_tuples

RECIPE = MixConfig(weights=(5, 2, 1))


def reference_targets(sizes, weights, budget, epochs):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    targets = {}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped = {
            s: epochs * sizes[s]
            for s in uncapped_sources
            if weights[s] * per_weight > epochs * sizes[s]
        }
        targets |= capped or {
            source: weights[source] * per_weight for source in uncapped_sources
        }
    return targets


def edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["Z"] * 10 + ["a"] * 200 + ["é"] * 90 + [None] * 100
    rows = [
        (n, "word\u00a0x\t" * rng.randint(1, 20), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (2000, None, "a"),
        (2001, " \n", "b"),
        (None, "no id", "Z"),
        *[(2002, "twice over", "Z")] * 2,
    ]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, edge_case_rows()), RECIPE).collect()


def test_sampled_sizes_approximate_targets_and_respect_max_epochs(mix):
    sizes, sampled_sizes = Counter(), Counter()
    for row in mix:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(
        sizes,
        dict(zip(["Z", "a", "b", "hot", "é", None], [5, 2, 1] * 2)),
        sizes.total(),
        3,
    )

    assert Counter((row.doc_id, row.size) for row in mix) == Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in edge_case_rows()
    )
    for row in mix:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= 40
            and len(row.positions) <= 3
        )
        assert (
            not row.size or abs(len(row.positions) - row.target / row.source_size) <= 1
        )


def test_positions_are_contiguous_and_prefix_preserves_source_proportions(mix):
    stream = sorted(
        (position, row.size, row.source) for row in mix for position in row.positions
    )
    ends = [position + size for position, size, _ in stream]
    budget = sum(row.size for row in mix)
    assert [position for position, _, _ in stream] == [
        0,
        *ends[:-1],
    ] and budget - 20 < ends[-1] <= budget
    for source, target in {(row.source, row.target) for row in mix}:
        prefix_size = sum(
            size
            for position, size, doc_source in stream
            if doc_source == source and position < budget / 3
        )
        assert abs(prefix_size - target / 3) <= 40


def test_mixed_documents_match_planned_order_regardless_of_partitioning(spark, mix):
    docs_df = documents(spark, edge_case_rows()[::-1], partitions=7)
    mixed_df = mixed_documents(docs_df, RECIPE)
    planned = sorted(
        (position, row.doc_id) for row in mix for position in row.positions
    )
    assert mixed_df.columns == docs_df.columns and collect_tuples(
        mixed_df, "doc_id"
    ) == [(doc_id,) for _, doc_id in planned]


def test_named_weights_exclude_unlisted_sources_and_max_epochs_caps_targets(spark):
    sizes_df = spark.createDataFrame(
        [("a", 10), (None, 20), ("other", 70)], "source string, size long"
    )
    targets_df = source_targets(
        sizes_df, MixConfig({"a": 1, None: 3}, budget=2, max_epochs=2)
    )
    assert dict(collect_tuples(targets_df, "source", "target")) == {
        "a": 20,
        None: 40,
        "other": 0,
    }


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), RECIPE).isEmpty()
