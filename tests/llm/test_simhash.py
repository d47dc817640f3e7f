import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.components import label_components
from meterhouse.llm.simhash import (
    close_fingerprints,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from meterhouse.llm.steps import materialize
from tests.llm.corpus import documents, random_text, transitive_closure, collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reachable_within_distance(fingerprints, distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return transitive_closure(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    )


@given(st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint(b"a b c " * 30_000 + b"x " * 100_000) == fingerprint(b"x x x")


def edge_case_rows():
    near_duplicates = [
        (100 + n, f"{random_text(1, 150)} {random_text(n, 1 + n % 5)}")
        for n in range(40)
    ]
    blanks = [(7, None), (8, ""), (9, " \n")]
    duplicates = [
        (20, random_text(2, 50)),
        (20, random_text(2, 50)),
        (20, random_text(3, 50)),
        (21, random_text(2, 50).upper().replace("É", "é")),
    ]
    return [
        *near_duplicates,
        *blanks,
        *duplicates,
        (None, random_text(2, 50)),
        (None, random_text(4, 50)),
        (30, "two words"),
    ]


def test_groups_match_brute_force(spark):
    rows = edge_case_rows()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = (
        [rows[index][0] for index in np.flatnonzero(reachable)]
        for reachable in reachable_within_distance(fingerprints, 3)
    )
    canonical_ids = [min(set(ids) - {None}, default=None) for ids in groups]

    actual = collect_tuples(simhash_groups(documents(spark, rows)))

    assert Counter(
        (doc_id, simhash % 2**64, canonical_id)
        for doc_id, simhash, canonical_id in actual
    ) == Counter(zip((doc_id for doc_id, _ in rows), fingerprints, canonical_ids))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    id_counts = Counter(
        doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")
    )
    assert id_counts.total() == len(
        np.unique(
            reachable_within_distance(
                [reference_fingerprint(text) for _, text in rows], 3
            ),
            axis=0,
        )
    )
    assert [id_counts[doc_id] for doc_id in (7, 8, 20, 21, None, 100)] == [
        1,
        0,
        2,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_connected_components_match_brute_force_with_skewed_segments(spark, distance):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(rng.choice([20, 64])), rng.choice([distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = np.unique(np.array(fingerprints, np.uint64).view(np.int64))

    edges_df = close_fingerprints(
        materialize(spark.createDataFrame(zip(nodes.tolist()), "node long")),
        distance,
        tile_side=4,
    )

    roots = label_components(
        *np.searchsorted(nodes, collect_tuples(edges_df)).T, len(nodes)
    )
    assert np.array_equal(
        roots, reachable_within_distance(nodes.view(np.uint64), distance).argmax(axis=1)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()
