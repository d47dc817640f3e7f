"""Distributed row numbering that avoids sorting a whole table or skewed group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_small
from meterhouse.session import shuffle_partitions
from meterhouse.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.meterhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Ranges are hash-partitioned, so an even distribution needs several per task.
_RANGES_PER_TASK = 16
_MAX_RANGES = 20_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a single task to sort."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Add an exact 1-based row number as ``name``, partitioned by ``within`` and ordered by ``order_by``.

    Intended for inputs that are usually small, such as new members. Uses a plain window if they fit in one
    task, and ``number_in_ranges`` otherwise. ``count`` is the row count or an upper bound on it, if known.
    """
    count = df.count() if count is None else count
    if count > rows_per_task(df.sparkSession):
        return number_in_ranges(df, name, order_by, count, within)
    return df.selectExpr(
        "*", f"CAST(row_number() {_over_clause(within, order_by)} AS BIGINT) AS {name}"
    )


def number_in_ranges(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    count: int,
    within: Sequence[str] = (),
    range_col: str | None = None,
) -> DataFrame:
    """Number about ``count`` rows like ``number_rows``, but always distribute the work across tasks.

    ``range_col`` is one of the ``order_by`` columns, by default the last, and must hold non-null numbers or
    timestamps with few duplicates. Its values are bucketed into ranges of roughly equal size. Rows are
    numbered within their range, and only the range sizes go through a running sum to compute offsets.
    """
    num_ranges = min(
        (count // rows_per_task(df.sparkSession) + 1) * _RANGES_PER_TASK, _MAX_RANGES
    )
    range_col = range_col or order_by[-1]
    is_timestamp = dict(df.dtypes)[range_col].startswith("timestamp")
    numeric_df = df.selectExpr(
        "*",
        f"{f'unix_timestamp({range_col})' if is_timestamp else range_col} AS spread_value",
    )
    bounds = numeric_df.approxQuantile(
        "spread_value", [i / num_ranges for i in range(1, num_ranges)], 0.2 / num_ranges
    )
    bucketed = _with_range_no(numeric_df, "spread_value", bounds)

    range_order = [*order_by[: list(order_by).index(range_col)], "range_no"]
    range_key = [*within, *range_order]
    offsets = (
        bucketed.groupBy(*range_key)
        .count()
        .selectExpr(
            *(f"{column} AS offset_{column}" for column in range_key),
            f"sum(count) {_over_clause(within, range_order)} - count AS rows_before",
        )
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> offset_{column}" for column in range_key)
    )
    return (
        bucketed.selectExpr(
            "*", f"row_number() {_over_clause(range_key, order_by)} AS place_in_range"
        )
        .join(broadcast_if_small(materialize(offsets)), join_condition)
        .selectExpr(*df.columns, f"rows_before + place_in_range AS {name}")
    )


def range_boundaries(spark: SparkSession, column: str) -> str:
    """Build a SQL aggregate of bounds that split a numeric column about evenly, for ``materialize_numbered``."""
    num_ranges = min(shuffle_partitions(spark) * _RANGES_PER_TASK // 4, _MAX_RANGES)
    probabilities = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    return f"percentile_approx(CAST({column} AS DOUBLE), array({probabilities}), {5 * num_ranges})"


def materialize_numbered(
    df: DataFrame, name: str, order_by: Sequence[str], bounds: Sequence[float] | None
) -> DataFrame:
    """Materialize ``df`` and add ``name``, the exact row number by ``order_by``, evaluating the input only once.

    ``bounds`` are the ``range_boundaries`` of the first sort column. They affect partition balance, not the numbering.
    """
    bucketed = _with_range_no(df, order_by[0], bounds or [])
    numbered = materialize(
        bucketed.selectExpr(
            "*",
            f"row_number() {_over_clause(['range_no'], order_by)} AS place_in_range",
        )
    )
    sizes = dict(numbered.groupBy(F.col("range_no").cast("int")).count().collect())
    offsets = accumulate(
        (sizes.get(range_no, 0) for range_no in range(max(sizes, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[CAST(range_no AS INT)]"
    )
    return numbered.selectExpr(*df.columns, f"{offset_expr} + place_in_range AS {name}")


def first_rows(df: DataFrame, id_col: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest unique ids. Finds the cutoff from ids alone, then filters the scan."""
    if count < 1:
        raise ValueError(f"cannot take the first {count} rows")
    ids = df.select(id_col)
    if count <= rows_per_task(df.sparkSession):
        lowest_ids = ids.orderBy(id_col).limit(count)
    else:
        lowest_ids = number_in_ranges(ids, "place", [id_col], ids.count()).filter(
            f"place <= {count}"
        )
    cutoff_id = lowest_ids.selectExpr(f"max({id_col})").first()[0]
    return df.filter("false" if cutoff_id is None else f"{id_col} <= {cutoff_id}L")


def _with_range_no(df: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="range_no").transform(
        df
    )


def _over_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)})"
