"""Insert, upsert, delete and re-key operations for dimension members."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import wall_time
from meterhouse.functions.columns import named, inline_records
from meterhouse.model import AUDIT_COLUMNS, FACTS, Table, roles_of
from meterhouse.operators.joins import broadcast_if_small, lookup_join
from meterhouse.operators.numbering import number_rows
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import conform_to_schema


def find_missing_members(
    dimension: DataFrame, candidates: DataFrame, table: Table
) -> DataFrame:
    """Return the candidates whose natural key is not in the dimension."""
    return candidates.join(
        broadcast_if_small(dimension.select(table.natural_key)),
        table.natural_key,
        "left_anti",
    )


def build_new_members(
    dimension: DataFrame,
    missing: DataFrame,
    table: Table,
    now: datetime,
    order_by: Sequence[str],
    count: int | None = None,
) -> DataFrame:
    """Build dimension rows with audit timestamps and consecutive keys above the current max, in ``order_by`` order."""
    max_key = dimension.selectExpr(f"coalesce(max({table.key}), 0)").scalar()
    columns = {
        table.key: max_key + F.col("place"),
        **dict.fromkeys(AUDIT_COLUMNS, F.expr(wall_time(now))),
    }
    return conform_to_schema(
        number_rows(missing, "place", order_by, count=count).withColumns(columns), table
    )


def upsert(
    dimension: DataFrame,
    source: DataFrame,
    table: Table,
    update_cols: Sequence[str],
    now: datetime,
    source_count: int | None = None,
) -> DataFrame:
    """Upsert ``source``, which has one row per natural key and ``source_count`` rows if known, into the dimension.

    Matched rows update only ``update_cols``, and count as changed only if one of those columns differs.
    Unmatched source rows are inserted in natural-key order. Existing surrogate keys are preserved.
    """
    incoming = source.selectExpr(
        table.natural_key, f"struct({', '.join(update_cols)}) AS incoming"
    )
    changed = f"incoming IS NOT NULL AND NOT ({' AND '.join(f'incoming.{name} <=> {name}' for name in update_cols)})"
    updates = {
        **{name: f"incoming.{name}" for name in update_cols},
        "actualizacion_fecha": wall_time(now),
    }
    existing = dimension.join(
        broadcast_if_small(incoming), table.natural_key, "left"
    ).selectExpr(
        *(
            (
                f"IF({changed}, {updates[name]}, {name}) AS {name}"
                if name in updates
                else name
            )
            for name in table.columns
        )
    )
    missing = find_missing_members(dimension, source, table)
    return existing.unionByName(
        build_new_members(
            dimension, missing, table, now, [table.natural_key], source_count
        )
    )


def validate_deletes(requests: DataFrame, facts: DataFrame, table: Table) -> DataFrame:
    """Check whether each member in ``requests`` can be deleted without breaking referential integrity.

    Adds ``<role>_facts``, the number of facts that reference the member in each role, and ``deleted``,
    which is true only if no fact references it.
    """
    roles = roles_of(table)
    ref_counts = (
        facts.selectExpr(
            inline_records(
                {table.key: role.key, "role": str(index)}
                for index, role in enumerate(roles)
            )
        )
        .groupBy(table.key)
        .agg(
            *named(
                **{
                    role.name: f"count_if(role = {index})"
                    for index, role in enumerate(roles)
                }
            )
        )
    )
    count_exprs = {f"{role.name}_facts": f"coalesce({role.name}, 0)" for role in roles}
    return requests.join(ref_counts, table.key, "left").select(
        *requests.columns,
        *named(**count_exprs, deleted=f"{' + '.join(count_exprs.values())} = 0"),
    )


def rekey(
    dimension: DataFrame,
    facts: DataFrame,
    table: Table,
    mapping: DataFrame,
    now: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Return the dimension and facts with every ``old_key`` in ``mapping`` replaced by its ``new_key``.

    All keys change at once, so old and new keys may overlap. Unmapped members and orphaned foreign
    keys are unchanged. Changed members get ``now`` as their update timestamp, and changed facts as
    their ``rekeyed_at``. Raises ``ValueError`` unless each member ends up with exactly one unique key.
    """
    old_keys = dimension.selectExpr(f"{table.key} AS old_key")
    key_map = materialize(
        old_keys.join(
            mapping.selectExpr("old_key", "new_key", "true AS mapped"),
            "old_key",
            "left",
        ).selectExpr("old_key", "IF(mapped, new_key, old_key) AS new_key")
    )
    counts = key_map.select(
        *named(
            rows="count(*)",
            old="count(DISTINCT old_key)",
            new="count(DISTINCT new_key)",
        )
    ).first()
    if not counts.rows == counts.old == counts.new:
        raise ValueError(
            f"the mapping must leave each member of {table.name} with one key that no other has"
        )

    def remap_key(
        df: DataFrame, id_col: str, key: str, **audit_cols: Column
    ) -> DataFrame:
        joined = lookup_join(
            df, key_map.withColumnRenamed("old_key", key), [key], id_col, "left"
        )
        return joined.withColumns(
            {key: F.expr(f"coalesce(new_key, {key})"), **audit_cols}
        ).drop("new_key")

    for role in roles_of(table):
        rekeyed_at = F.expr(f"IF(new_key <> {role.key}, {wall_time(now)}, rekeyed_at)")
        facts = remap_key(facts, FACTS.key, role.key, rekeyed_at=rekeyed_at)
    updated_at = F.expr(
        f"IF(new_key <> {table.key}, {wall_time(now)}, actualizacion_fecha)"
    )
    return (
        remap_key(dimension, table.key, table.key, actualizacion_fecha=updated_at),
        facts,
    )
