"""Small helpers for building projections, predicates, aggregates and unions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_IN_LIST_SIZE = 5000


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def literal(value: str | int | None) -> str:
    """Format the value as an escaped SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return "NULL" if value is None else str(value)


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that checks that all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def is_in(value: str, numbers: Iterable[int]) -> str:
    """Build an ``IN`` predicate over ``numbers``, which may be empty."""
    return f"{value} IN ({', '.join(f'{number}L' for number in numbers) or 'NULL'})"


def pruning_predicate(value: str, keys: Collection[int]) -> str:
    """Build a pruning filter that matches at least ``keys``: an ``IN`` list for small sets, else a min/max range."""
    if len(keys) > _MAX_IN_LIST_SIZE:
        return f"{value} BETWEEN {min(keys)} AND {max(keys)}"
    return is_in(value, keys)


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first true condition, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return f"CASE {branches} ELSE {fallback} END"


def inline_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that explodes each input row into one row per record of expressions."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in record.items())
        for record in records
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
