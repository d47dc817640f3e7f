"""Pairwise comparison within buckets, using tiles whose size is bounded regardless of bucket skew.

Each bucket has two sides: host rows (``is_host`` is true) and the probe rows compared against them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.batches import sizes_to_offsets, columns_to_numpy, find_run_offsets
from meterhouse.llm.steps import BatchFunction, map_groups, materialize
from meterhouse.operators.joins import lookup_join


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, tile_side: int
) -> DataFrame:
    """Add a ``tile`` column so that each host-probe pair in a bucket appears in exactly one tile.

    ``df`` must be materialized and have ``is_host``. A tile holds up to roughly ``tile_side`` rows per side.
    Larger buckets are salted by ``id_col``, and each row is replicated once per salt of the other side.
    """
    salt_counts = df.groupBy(*bucket_cols).agg(
        F.ceil(F.count_if("is_host") / tile_side).alias("host_shares"),
        F.ceil(F.count_if(~F.col("is_host")) / tile_side).alias("guest_shares"),
    )
    oversized_buckets = materialize(
        salt_counts.filter("host_shares * guest_shares > 1")
    )
    return (
        lookup_join(df, oversized_buckets, bucket_cols, id_col, "left")
        .selectExpr(
            "*",
            f"pmod(xxhash64({id_col}), coalesce(IF(is_host, host_shares, guest_shares), 1)) AS own",
            "explode(sequence(0L, coalesce(IF(is_host, guest_shares, host_shares), 1) - 1)) AS other",
        )
        .selectExpr(
            *df.columns,
            f"xxhash64({', '.join(bucket_cols)}, IF(is_host, own, other), IF(is_host, other, own)) AS tile",
        )
    )


def map_tiles(tiled_df: DataFrame, compare: BatchFunction, schema: str) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles. Use ``iter_tiles`` to split a batch into its tiles."""
    return map_groups(tiled_df, "tile", compare, schema, "is_host")


def iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the (probe, host) row slices for each tile that has rows on both sides."""
    tile_ids, is_host = columns_to_numpy(batch, "tile", "is_host")
    tile_offsets = find_run_offsets(tile_ids)
    cumulative_hosts = sizes_to_offsets(is_host)
    starts, ends = tile_offsets[:-1], tile_offsets[1:]
    host_starts = ends - (cumulative_hosts[ends] - cumulative_hosts[starts])
    for start, host_start, end in zip(
        starts.tolist(), host_starts.tolist(), ends.tolist()
    ):
        if start < host_start < end:
            yield slice(start, host_start), slice(host_start, end)
