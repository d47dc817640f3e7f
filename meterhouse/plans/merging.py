"""Merge one warehouse into another, remapping surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import wall_time
from meterhouse.functions.columns import literal, named, inline_records, union_all
from meterhouse.model import (
    AUDIT_COLUMNS,
    DIMENSIONS,
    FACTS,
    MERGE_LOG,
    PICKUP_TIME,
    QUARANTINED_FACTS,
    ROLES,
    Table,
)
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.members import find_missing_members
from meterhouse.operators.numbering import number_in_ranges, number_rows
from meterhouse.quality.constraints import find_orphans
from meterhouse.session import parallel_map
from meterhouse.sources.scratch import materialize, rebalance, row_count_upper_bound
from meterhouse.sources.warehouse import Warehouse
from meterhouse.star import StarSchema


def merge_into(source: Warehouse, target: Warehouse, now: datetime) -> DataFrame:
    """Merge the source's dimensions and facts into the target and return the surrogate key mapping.

    Dimension members are matched on natural key; existing target rows and keys never change. Facts get
    remapped foreign keys and new IDs, and orphan facts are quarantined. The target records a high-water
    mark per source folder, so subsequent merges process only new facts.

    The result has ``table_name``, ``old_key``, ``new_key`` and ``merge_action``: 'matched' or 'added'.
    """
    if source.folder == target.folder:
        raise ValueError("a warehouse cannot be merged into itself")
    # Read facts before dimensions so that a concurrent load into the source cannot produce false orphans.
    star = StarSchema(source.spark, source.folder)
    is_new = _unmerged_condition(source, target)
    facts = star.facts.filter(is_new)
    key_maps = dict(
        zip(
            DIMENSIONS,
            parallel_map(
                target.spark, partial(_merge_members, star, target, now), DIMENSIONS
            ),
        )
    )

    row_count, last_id = facts.selectExpr("count(*)", "max(viaje_id)").first()
    if row_count:
        source_expr = f"{literal(source.folder)} AS source_folder"
        appends = {
            FACTS: _remap_fact_keys(
                facts, row_count, key_maps, target.highest_key(FACTS)
            ),
            QUARANTINED_FACTS: rebalance(
                find_orphans(star).filter(is_new).selectExpr("*", source_expr)
            ),
            MERGE_LOG: target.spark.sql(f"SELECT {source_expr}, {last_id}L AS last_id"),
        }
        target.commit(appended=appends)
    return union_all(
        key_map.selectExpr(
            f"'{table.name}' AS table_name", "old_key", "new_key", "merge_action"
        )
        for table, key_map in key_maps.items()
    )


def member_usage(warehouse: Warehouse) -> DataFrame:
    """Return audit timestamps and foreign key reference counts per ``table_name`` and ``member_key``."""
    unpivot_keys = inline_records(
        {"table_name": f"'{role.dimension.name}'", "member_key": role.key}
        for role in ROLES
    )
    reference_counts = (
        warehouse.read(FACTS)
        .selectExpr(unpivot_keys)
        .groupBy("table_name", "member_key")
        .count()
    )
    members = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS member_key",
            *AUDIT_COLUMNS,
        )
        for table in DIMENSIONS
    )
    return members.join(
        reference_counts, ["table_name", "member_key"], "left"
    ).selectExpr(*members.columns, "coalesce(count, 0) AS fact_references")


def _unmerged_condition(source: Warehouse, target: Warehouse) -> str:
    merge_log = target.read(MERGE_LOG, missing_ok=True).filter(
        f"source_folder = {literal(source.folder)}"
    )
    last_id = merge_log.selectExpr("max(last_id)").first()[0]
    return "true" if last_id is None else f"viaje_id > {last_id}L"


def _merge_members(
    source: StarSchema, target: Warehouse, now: datetime, table: Table
) -> DataFrame:
    """Append missing dimension members to the target and return the old-to-new key mapping for all source members."""
    members = source.table(table)
    max_key = target.highest_key(table)
    missing_members = materialize(
        find_missing_members(target.read(table), members, table)
        .groupBy(table.natural_key)
        .agg(*named(member=f"min_by(struct({', '.join(table.columns)}), {table.key})"))
        .select("member.*")
    )
    if max_rows := row_count_upper_bound(missing_members):
        new_key = f"place + ({max_key}L)"
        updated_at = (
            f"IF({new_key} = {table.key}, actualizacion_fecha, {wall_time(now)})"
        )
        numbered_members = number_rows(
            missing_members, "place", [table.natural_key], count=max_rows
        )
        column_updates = {
            table.key: F.expr(new_key),
            "actualizacion_fecha": F.expr(updated_at),
        }
        target.append(table, numbered_members.withColumns(column_updates))

    new_keys = (
        target.read(table)
        .groupBy(table.natural_key)
        .agg(*named(new_key=f"min({table.key})"))
    )
    action = f"IF(new_key > {max_key}L, 'added', 'matched') AS merge_action"
    key_map = members.join(new_keys, table.natural_key)
    return materialize(
        key_map.selectExpr(
            table.natural_key, f"{table.key} AS old_key", "new_key", action
        )
    )


def _remap_fact_keys(
    facts: DataFrame, row_count: int, key_maps: Mapping[Table, DataFrame], max_key: int
) -> DataFrame:
    """Remap foreign keys to the target's surrogate keys and assign IDs above ``max_key``, dropping orphan facts."""
    facts = number_in_ranges(
        facts.drop(FACTS.partition_by), "place", [FACTS.key], row_count
    )
    for role in ROLES:
        partition_exprs = (
            [f"CAST(fecha_completa AS DATE) AS {FACTS.partition_by}"]
            if role is PICKUP_TIME
            else []
        )
        key_map = key_maps[role.dimension].selectExpr(
            f"old_key AS {role.key}", "new_key", *partition_exprs
        )
        facts = (
            lookup_join(facts, key_map, [role.key], FACTS.key)
            .drop(role.key)
            .withColumnRenamed("new_key", role.key)
        )
    return facts.withColumn(FACTS.key, F.col("place") + max_key).hint(
        "rebalance", FACTS.partition_by
    )
