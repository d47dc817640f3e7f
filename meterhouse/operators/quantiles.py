"""Exact quantiles per group, computed from value counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.columns import named


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's size ``n`` and, for each named percentile p, the value at rank ceiling(p * n / 100).

    Rows are pre-aggregated by value before the shuffle, so a group's cost depends on its number of
    distinct values, such as whole minutes or cents, rather than its row count.
    """
    return percentiles_of_counts(
        df.groupBy(*group_by, column).count(), group_by, column, percentiles
    )


def percentiles_of_counts(
    value_counts: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``exact_percentiles`` from pre-aggregated rows, each weighted by its ``count`` column."""
    partition = f"PARTITION BY {', '.join(group_by)}"
    cumulative = value_counts.select(
        "*",
        *named(
            n=f"sum(count) OVER ({partition})",
            reached=f"sum(count) OVER ({partition} ORDER BY {column})",
        ),
    )
    aggs = {
        name: f"min({column}) FILTER (WHERE reached * 100 >= n * {pct})"
        for name, pct in percentiles.items()
    }
    return cumulative.groupBy(*group_by).agg(*named(n="max(n)", **aggs))
