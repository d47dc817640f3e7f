"""Duplicate row detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.columns import named
from meterhouse.operators.joins import join_groups
from meterhouse.sources.scratch import materialize, rebalance


def find_duplicates(
    df: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that match a row with a lower id on ``key_columns``, using null-safe equality.

    Each has ``original_id``, the lowest id in its group, and ``copies``, the group's size. Each of the
    ``extra_columns`` is returned along with the original row's value, as ``original_<column>``.

    Counting 8-byte fingerprints narrows the search to a few candidates, and only those are grouped
    by the full key. Both steps aggregate before the shuffle, so large groups don't cause skew.
    """
    df = df.selectExpr(
        id_column,
        *key_columns,
        *extra_columns,
        f"xxhash64({', '.join(key_columns)}) AS fingerprint",
    )
    duplicate_hashes_df = (
        df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    candidates_df = materialize(
        rebalance(
            join_groups(df, duplicate_hashes_df, ["fingerprint"], id_column).drop(
                "fingerprint"
            )
        )
    )
    original_value_aggs = {
        f"original_{column}": f"min_by({column}, {id_column})"
        for column in extra_columns
    }
    groups_df = candidates_df.groupBy(*key_columns).agg(
        *named(
            original_id=f"min({id_column})", copies="count(*)", **original_value_aggs
        )
    )
    return join_groups(
        candidates_df, groups_df, key_columns, id_column, nulls_match=True
    ).filter(f"{id_column} > original_id")
