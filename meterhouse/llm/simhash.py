"""Near-duplicate detection using SimHash fingerprints and a deletion-variant index.

For a Hamming distance of k, each fingerprint is split into only k // 2 + 1 segments, so two
fingerprints within that distance differ by at most one bit in some segment. Each distinct segment is
indexed once per bit, with that bit as a wildcard, and an equi-join on these variants finds segments
that differ by one bit. At most two segments share a variant, so the join has no hot keys.
Fingerprints with equal or paired segments are then verified as candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterhouse.llm.components import (
    EDGE_SCHEMA,
    Edges,
    build_spanning_edges,
    with_component_labels,
)
from meterhouse.llm.steps import (
    deduplicate_by_key,
    row_key,
    materialize,
    stores_result,
    to_utf8_bytes,
)
from meterhouse.llm.tiles import iter_tiles, assign_tiles, map_tiles
from meterhouse.operators.joins import broadcast_if_small, salted_join

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLES_PER_CHUNK = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed SimHash of a text: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_CHUNK
    ):
        bit_counts += (
            np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).view(np.int64).item()


def fingerprint_column(name: str, shingle_words: int = 3) -> Column:
    """Compute ``fingerprint`` for a text column, treating nulls as empty strings."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(name))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_side: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its IDs are null.

    Null, empty and blank texts have fingerprint zero and are matched normally. Long texts are not truncated.
    Duplicate rows are grouped and all returned. Other columns are ignored. Empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_side).selectExpr(
        "row_key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_side: int = 512
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``simhash_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by row content.
    """
    memberships = _assign_components(docs, shingle_words, max_distance, tile_side)
    key_stats = memberships.groupBy("row_key").agg(
        F.count("*").alias("rows"), F.expr("any(row_key = leader) AS leads")
    )
    # Most rows pass through. No text is shuffled as long as the duplicate keys fit in a broadcast.
    duplicate_keys = materialize(key_stats.filter("rows > 1 OR NOT leads"))
    keyed_docs = docs.select(F.struct("*").alias("document"), row_key("text"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "row_key", "left_anti"
    )
    if not duplicate_keys.filter("leads").isEmpty():
        duplicate_leaders = keyed_docs.join(
            broadcast_if_small(duplicate_keys.filter("leads")), "row_key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(deduplicate_by_key(duplicate_leaders))
    return deduplicated.select("document.*")


@stores_result
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return each document's ``row_key``, ``fingerprint`` and ``leader`` (the key of its component's first row)."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1} bits"
        )
    fingerprints = materialize(
        docs.select(
            row_key("text"), fingerprint_column("text", shingle_words).alias("node")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.expr("min(struct(row_key.doc_id IS NULL AS last, row_key)) AS label")
        )
    )
    edges = close_fingerprints(nodes.select("node"), max_distance, tile_side)
    leaders = with_component_labels(nodes, edges).selectExpr(
        "node", "leader.row_key AS leader"
    )
    return salted_join(
        fingerprints, leaders, ["node"], "row_key", "inner"
    ).withColumnRenamed("node", "fingerprint")


@stores_result
def close_fingerprints(
    nodes: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Return edges between the distinct ``node`` fingerprints that give the same components as all matching pairs."""
    node_segments = _split_fingerprints(nodes, max_distance // 2 + 1)
    segment_counts = materialize(
        node_segments.groupBy("first_bit", "last_bit", "segment").count()
    )
    exact_matches = segment_counts.filter("count > 1").selectExpr(
        "first_bit", "segment AS home", "segment"
    )
    segment_pairs = materialize(
        _find_one_bit_pairs(segment_counts).unionByName(exact_matches)
    )

    host_segments = segment_pairs.selectExpr("first_bit", "home AS segment")
    hosts = node_segments.join(
        host_segments, ["first_bit", "segment"], "left_semi"
    ).selectExpr("first_bit", "segment AS home", "node", "true AS is_host")
    probes = node_segments.join(segment_pairs, ["first_bit", "segment"]).selectExpr(
        "first_bit", "home", "node", "false AS is_host"
    )
    tiles = assign_tiles(
        materialize(hosts.unionByName(probes)), ["first_bit", "home"], "node", tile_side
    )
    return map_tiles(
        tiles.select("tile", "is_host", "node"),
        partial(_verify_candidates, max_distance),
        EDGE_SCHEMA,
    )


def _split_fingerprints(nodes: DataFrame, num_segments: int) -> DataFrame:
    """Split each fingerprint into segments, keeping each segment's bits in place and zeroing the rest."""
    bit_offsets = [
        FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ]
    segments = [
        F.struct(
            F.lit(start).alias("first_bit"),
            F.lit(end - 1).alias("last_bit"),
            F.expr(
                f"node & shiftleft(shiftrightunsigned(-1L, {FINGERPRINT_BITS - (end - start)}), {start})"
            ).alias("segment"),
        )
        for start, end in zip(bit_offsets, bit_offsets[1:])
    ]
    return nodes.select("node", F.inline(F.array(*segments)))


def _find_one_bit_pairs(segments: DataFrame) -> DataFrame:
    """Find segment pairs that differ in exactly one bit, which is 0 in ``home`` and 1 in ``segment``."""
    variants = segments.selectExpr(
        "*", "explode(sequence(first_bit, last_bit)) AS wildcard"
    ).selectExpr(
        "segment & ~shiftleft(1L, wildcard) AS variant",
        "wildcard",
        "first_bit",
        "bit_get(segment, wildcard) AS hidden",
    )
    zero_bit_variants = variants.filter("hidden = 0").select("variant", "wildcard")
    return (
        variants.filter("hidden = 1")
        # Force a sort-merge join: Spark uses the pre-explode size estimate and would broadcast far too many rows.
        .join(zero_bit_variants.hint("merge"), ["variant", "wildcard"]).selectExpr(
            "first_bit",
            "variant AS home",
            "variant | shiftleft(1L, wildcard) AS segment",
        )
    )


def _verify_candidates(
    max_distance: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    fingerprints = batch["node"].to_numpy()
    bits = fingerprints.view(np.uint64)

    def iter_matching_pairs() -> Iterator[Edges]:
        for probes, hosts in iter_tiles(batch):
            probe_idx, host_idx = np.nonzero(
                np.bitwise_count(bits[probes, None] ^ bits[hosts]) <= max_distance
            )
            yield fingerprints[probes][probe_idx], fingerprints[hosts][host_idx]

    return build_spanning_edges(iter_matching_pairs())
