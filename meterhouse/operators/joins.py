"""Join helpers that broadcast only tables known to be small and use salting to handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.session import shuffle_partitions
from meterhouse.sources.scratch import materialize, row_count_upper_bound

BROADCAST_LIMIT_SETTING = "spark.meterhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Estimated in-memory row size: a hash table entry, a word per column or field, and an allowance per string.
_ROW_BYTES = 16
_COLUMN_BYTES = 8
_TEXT_BYTES = 64

# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 2048


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. It must only project, filter or group a stored table.

    The estimate is based on the row count. File size is unreliable because keys and codes compress
    to almost nothing.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    widths = (
        _COLUMN_BYTES * (1 + dtype.count(":")) + _TEXT_BYTES * dtype.count("string")
        for _, dtype in df.dtypes
    )
    row_width = _ROW_BYTES + sum(widths)
    return row_count_upper_bound(df) * row_width < limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the limit; otherwise Spark shuffles and splits skewed partitions."""
    return df.hint("broadcast") if is_broadcastable(df) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup``, a stored table with one row per join key.

    A small lookup table is broadcast to avoid a shuffle. A large one uses a salted join.
    """
    if is_broadcastable(lookup):
        return _join(df, lookup.hint("broadcast"), keys, how, nulls_match)
    return salted_join(df, lookup, keys, id_col, how, nulls_match)


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    id_col: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Inner join ``df`` to ``groups``, adding the group's columns to each row.

    The groups are materialized first, since their size is needed to decide whether to broadcast them.
    """
    return lookup_join(df, materialize(groups), keys, id_col, nulls_match=nulls_match)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts hot keys with a hash of ``id_col``.

    A key is hot if it has more rows than one salt's share. One pass with a fixed-size sketch finds and
    counts those keys. Each gets salts in proportion to its row count, and its lookup row is replicated per salt.
    """
    num_salts = min(
        shuffle_partitions(df.sparkSession) * _SALTS_PER_PARTITION, _MAX_SALTS
    )
    # Align the join key types, since equal values of different types hash differently.
    lookup = lookup.withColumns(
        {
            key: F.expr(f"CAST({key} AS {dtype})")
            for key, dtype in df.dtypes
            if key in keys
        }
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    row_count, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {num_salts}, {8 * num_salts})"
    ).first()
    shares = {
        hash_value: count * num_salts // row_count
        for hash_value, count in top_keys
        if count > 1
    }
    hot_salts = ", ".join(
        f"{hash_value}L, {min(4 * share, num_salts)}"
        for hash_value, share in shares.items()
        if share
    )
    salts_per_key = (
        f"coalesce(try_element_at(map({hot_salts}), {key_hash}), 1)"
        if hot_salts
        else "1"
    )
    salted = df.selectExpr("*", f"pmod(xxhash64({id_col}), {salts_per_key}) AS salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0L, {salts_per_key} - 1)) AS salt"
    )
    return _join(salted, replicated, [*keys, "salt"], how, nulls_match).drop("salt")


def _join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return df.join(lookup, list(keys), how)
    aliases = {key: f"matched_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
